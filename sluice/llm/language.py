"""The language of texts, told by how well samples of each language help to compress them.

For every language a zstandard raw-content dictionary is made of labelled
texts. A text is encoded with each dictionary in blocks, so that all of it and
not only its beginning profits from the sample, and the language whose
dictionary gives the fewest bytes wins. Case does not matter. A narrow margin
between the two best languages marks the answer as unsure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_TEXTS = 64
SAMPLE_BYTES = 2048
LEVEL = 6
BLOCK = 4096
LEAST_MARGIN = 0.002
SHARPNESS = 100


def language_samples(
    labelled: DataFrame, texts: int = SAMPLE_TEXTS, size: int = SAMPLE_BYTES
) -> dict[str, bytes]:
    """Dictionary content for each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Takes the first ``size`` bytes of ``texts`` documents of each language, those
    with the smallest hashes of ``doc_id`` and text. Rows without text or
    language are left out. At most ``texts * size`` bytes a language reach the
    driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"))
    rows = (
        labelled.where("lang is not null and trim(text) <> ''")
        .select("lang", F.substring("text", 1, size).alias("text"), F.row_number().over(order).alias("place"))
        .where(F.col("place") <= texts)
        .orderBy("lang", "place")
        .collect()
    )
    samples: dict[str, list[bytes]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text.lower().encode()[:size])
    return {lang: b"\n".join(parts) for lang, parts in samples.items()}


def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_sure`` to ``docs``.

    ``score`` is the best language's share of all weights, where a language's
    weight falls by a factor e for every ``1 / SHARPNESS`` by which its encoding
    is longer than the shortest. ``lang_sure`` is false where the two shortest
    differ by less than ``LEAST_MARGIN``. Texts that are null or have no letter
    are ``und`` with score 0 and not sure, as is every text when there are no
    samples. Only ``text`` is looked at; existing columns of these names are
    replaced.
    """
    languages = sorted(samples)

    def judge(texts: pa.Array) -> pa.Array:
        compressors = _compressors(samples)
        found = [_judge(text, languages, compressors) for text in texts.to_pylist()]
        columns = list(zip(*found)) or [[], [], []]
        types = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["lang_pred", "score", "lang_sure"]
        )

    schema = "lang_pred string, score double, lang_sure boolean"
    verdict = F.arrow_udf(judge, schema)("text")
    return docs.drop("lang_pred", "score", "lang_sure").withColumn("_verdict", verdict).select(
        "*", "_verdict.*"
    ).drop("_verdict")


def _compressors(samples: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for lang in sorted(samples):
        content = zstandard.ZstdCompressionDict(
            samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        content.precompute_compress(level=LEVEL)
        made.append(
            zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)
        )
    return made


def _judge(text: str | None, languages: list[str], compressors: list) -> tuple[str, float, bool]:
    if not text or not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    content = text.lower().encode()
    blocks = [content[at : at + BLOCK] for at in range(0, len(content), BLOCK)]
    sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
    longer = np.sort(sizes / sizes.min() - 1)
    sure = len(sizes) == 1 or longer[1] >= LEAST_MARGIN
    return languages[int(sizes.argmin())], float(1 / np.exp(-SHARPNESS * longer).sum()), bool(sure)
