"""sluice: PySpark operators and jobs for plant sensor and equipment event data.

The library turns raw plant feeds (water-level readings, equipment status and
telemetry messages, a database change log, gate event streams and operator log
lines) into analysis-ready tables. Every operator is a plain function from
DataFrame to DataFrame built from Spark SQL expressions, so Catalyst can push
filters and column pruning down to the scan and keep the work inside
whole-stage code generation. Order-sensitive operators (running values, lag,
watermarks) take an explicit arrival-order column and are computed with a
segmented scan (see :mod:`sluice.operators.scan`) so that no single key and no
global prefix ever lands in one task.

Sub-packages:

* ``sources``   - readers and writers: tables, text, change log, Kafka, JDBC, files
* ``functions`` - column-expression helpers (JSON checks, strict numbers, tokens, time)
* ``operators`` - the DataFrame -> DataFrame operators
* ``plans``     - end-to-end jobs over the plant tables, each taking (spark, folder)
* ``streaming`` - Structured Streaming forms with checkpointed state
"""

__version__ = "0.1.0"
