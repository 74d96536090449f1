"""Validating message envelopes, unpivoting metrics and rewriting JSON bodies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.time import parse_local_time

# The parts of a status message the checks need, each kept as a VARIANT so
# its JSON type can be checked; other fields are skipped by the cast.
STATUS_ENVELOPE = "struct<EqpID:variant,Puttime:variant,Data:struct<EqpStatus:variant>>"


def parse_status_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the fields of an equipment status message and whether it is valid.

    A message is valid when its body is a JSON object with a string
    ``EqpID``, a string ``Puttime`` of the form ``yyyy-MM-dd HH:mm:ss`` naming
    a real time, and an object ``Data`` with a string ``EqpStatus``. Adds
    ``EqpID``,
    ``Puttime`` (the text), ``put_time`` (TIMESTAMP_NTZ), ``EqpStatus`` and
    ``valid``. The status is kept as written, case and spaces included.

    A string at ``$.EqpID`` already implies the body is an object, so no
    whole-document type check is needed. The body is parsed once per row and
    all checks run on the bound value (see :func:`sluice.functions.json.bind`). ``_body`` is not added here: it is
    only needed for output rows, see :func:`body_members`.
    """

    def fields(m: Column) -> Column:
        eqp, put_text, status = m["EqpID"], m["Puttime"], m["Data"]["EqpStatus"]
        put_time = parse_local_time(F.try_variant_get(put_text, "$", "string"))
        ok = J.is_string(eqp) & J.is_string(put_text) & J.is_string(status) & put_time.isNotNull()
        return F.when(ok, F.struct(
            F.try_variant_get(eqp, "$", "string").alias("EqpID"),
            F.try_variant_get(put_text, "$", "string").alias("Puttime"),
            put_time.alias("put_time"),
            F.try_variant_get(status, "$", "string").alias("EqpStatus"),
        ))

    envelope = F.try_variant_get(J.parse(F.col(value)), "$", STATUS_ENVELOPE)
    # Spark moves a filter on valid below a plain column and then parses twice, but not below explode.
    parsed = df.select("*", F.explode(F.array(J.bind(envelope, fields))).alias("_m"))
    return parsed.select(
        *df.columns,
        F.col("_m.EqpID").alias("EqpID"),
        F.col("_m.Puttime").alias("Puttime"),
        F.col("_m.put_time").alias("put_time"),
        F.col("_m.EqpStatus").alias("EqpStatus"),
        F.col("_m").isNotNull().alias("valid"),
    )


def _string_field(v: Column, path: str) -> tuple[Column, Column]:
    """The text at ``path`` and whether it is a JSON string there.

    Kept free of CASE branches so Spark evaluates each path once per row.
    """
    return F.try_variant_get(v, path, "string"), F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", F.lit(False)
    )


def body_members(value: Column) -> Column:
    """Top-level members of a JSON object body as ``map<string, variant>``."""
    return J.members(J.parse(value))


def rewrite_json(members: Column, drop: Sequence[str], put: Mapping[str, Column]) -> Column:
    """Serialise ``members`` without the ``drop`` keys, with ``put`` set as strings.

    Unknown fields survive with their JSON types. Keys being set are removed
    first, so each appears once.
    """
    removed = list(drop) + [k for k in put if k not in drop]
    kept = F.map_filter(members, lambda k, _: ~k.isin(removed))
    added = F.create_map(*[x for k, c in put.items() for x in (F.lit(k), c.cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


TELEMETRY_HEADER = ("EqpLetter", "EqpID", "EqpBlk", "EqpModel", "Puttime")


def parse_telemetry_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the header fields and metrics of a telemetry message and whether it is valid.

    Valid means a JSON object whose five header fields are present and not
    null and whose ``Data`` is an object with no null member. Header fields
    are taken as text (non-strings as their JSON text). Adds one column per
    header field, ``_metrics`` (``map<string, variant>``) and ``valid``.
    """
    parsed = df.select("*", F.explode(F.array(J.parse(F.col(value)))).alias("_v"))  # one parse, as above
    v = F.col("_v")
    header = {h: J.field(v, h) for h in TELEMETRY_HEADER}
    data = J.field(v, "Data")
    metrics = J.members(data)
    no_null_member = ~F.exists(F.map_values(metrics), lambda x: F.is_variant_null(x))
    valid = metrics.isNotNull() & no_null_member
    for h in header.values():
        valid = valid & J.present(h)
    return parsed.select(
        *df.columns,
        *[J.as_text(c).alias(h) for h, c in header.items()],
        metrics.alias("_metrics"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def unpivot_metrics(df: DataFrame, metrics: str = "_metrics") -> DataFrame:
    """One row per member of the ``metrics`` map: ``Col`` (its name) and ``Value``.

    Strings give their text, booleans ``true``/``false``, numbers their
    decimal text and objects or arrays their JSON text. An empty map gives no
    row. Adds ``_value`` (the member as a VARIANT) for typed follow-ups.
    """
    others = [c for c in df.columns if c != metrics]
    return df.select(*others, F.explode(metrics).alias("Col", "_value")).withColumn(
        "Value", J.as_text(F.col("_value"))
    )
