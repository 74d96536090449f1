"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrame to DataFrame over a table of
documents (``doc_id``, ``text`` and, where needed, ``lang`` and ``source``),
embeddings or page addresses:

* ``fingerprints``  - compact text fingerprints whose agreement estimates similarity
* ``mixing``        - a mixture of sources with given weights
* ``packing``       - documents packed into training sequences of fixed length
* ``embeddings``    - groups of near-identical embedding vectors
* ``urls``          - allow and block rules on hosts and path prefixes
* ``licenses``      - licence notices inside documents
* ``token_counts``  - tokens of every line of a document
* ``neardup``       - groups of near-identical documents
* ``scoring``       - log-likelihood of documents under a recurrent language model
* ``language``      - the language of documents
* ``compression``   - embedding vectors as codebook entries
* ``whitening``     - embedding vectors along their principal components
* ``chat``          - chat records of many layouts as training text with a loss mask
* ``jobs``          - the operators applied to a folder of tables

Functions that run inside Spark tasks travel with the task, so executors need
the Python libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
