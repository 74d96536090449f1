"""Row-level operators on readings: projections, filters, routing, sharding and unions.

All of them are narrow (no shuffle) and stay inside whole-stage code
generation; the same code serves batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD_WARNING = "water level above threshold"


def project_field(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


def square_values(df: DataFrame, col: str, out: str = "square") -> DataFrame:
    """Add ``col * col`` as a 64-bit integer, so 32-bit levels cannot wrap."""
    c = F.col(col).cast("long")
    return df.withColumn(out, c * c)


def filter_by_key(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null keys never match."""
    return df.where(F.col(col) == F.lit(value))


def expand_by_rule(
    df: DataFrame, key: str, rules: Mapping[str, Sequence[Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Emit zero or more values per row, chosen by the row's ``key``.

    ``rules`` maps a key value to the expressions to emit, in order; rows
    whose key matches no rule emit nothing. Values are cast to text. Output
    columns: ``keep``, ``pos`` (0-based) and ``value``.
    """
    choice = None
    for match, exprs in rules.items():
        arr = F.array(*[e.cast("string") for e in exprs])
        cond = F.col(key) == F.lit(match)
        choice = F.when(cond, arr) if choice is None else choice.when(cond, arr)
    choice = choice.otherwise(F.array().cast("array<string>"))
    return df.select(*keep, F.posexplode(choice).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def route_rows(
    df: DataFrame, key: str, routes: Mapping[str, str], default: str = "main", out: str = "route"
) -> DataFrame:
    """Tag every row with exactly one route: the first rule whose value equals ``key``.

    ``routes`` maps a route name to the key value it takes; other rows, null
    keys included, go to ``default``. Write each route with
    ``write.partitionBy(out)`` or one filter per route.
    """
    r = None
    for name, value in routes.items():
        cond = F.col(key) == F.lit(value)
        r = F.when(cond, F.lit(name)) if r is None else r.when(cond, F.lit(name))
    return df.withColumn(out, r.otherwise(F.lit(default)) if r is not None else F.lit(default))


def threshold_alerts(
    df: DataFrame, col: str, limit: int = 10, message: str = THRESHOLD_WARNING
) -> tuple[DataFrame, DataFrame]:
    """Split into (every row unchanged, one alert per row with ``col > limit``).

    The split is not exclusive: alerting rows stay in the main output. Null
    values never alert.
    """
    alerts = df.where(F.col(col) > F.lit(limit)).withColumn("message", F.lit(message))
    return df, alerts


def shard_by_modulo(df: DataFrame, col: str, n: int, out: str = "shard") -> DataFrame:
    """Add the shard ``col mod n``, taken non-negative; null values give a null shard."""
    return df.withColumn(out, F.pmod(F.col(col), F.lit(n)).cast("int"))


def replicate_to_shards(df: DataFrame, n: int, out: str = "shard") -> DataFrame:
    """Repeat every row once per shard ``0 .. n - 1`` (a fan-out to ``n`` consumers)."""
    return df.withColumn(out, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_map(
    left: DataFrame,
    right: DataFrame,
    left_exprs: Sequence[Column],
    right_exprs: Sequence[Column],
) -> DataFrame:
    """Map two differently typed inputs to one schema, each with its own projection."""
    return left.select(*left_exprs).unionByName(right.select(*right_exprs))
