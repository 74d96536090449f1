"""Allow and block rules on hosts and path prefixes, applied by a sorted sweep.

A host is written backwards, label by label (``net.example.blog.``), so the
addresses under a host share a prefix and lie next to each other in sorted
order. Rules and addresses are sorted together. Sweeping over them, the last
rule host seen at each depth (number of labels) forms the stack of rule hosts
that can still be open; an address checks which entries of the stack are
prefixes of its own key. That is a sort-merge range join of addresses with
nested intervals.

Addresses are dealt evenly over slices and each slice gets a copy of the rules,
so neither a host nor a domain with most of the addresses lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.coalesce(found, F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def apply_url_rules(pages: DataFrame, rules: DataFrame, slices: int | None = None) -> DataFrame:
    """Judge every address by the longest rule that fits it.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule fits its host and all subdomains where the path starts
    with the rule's. Of several the one with the longest host and path together
    wins, then the longer host, then the verdict that sorts last. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (host and path of the winner or
    null) and ``verdict``, which is ``allow`` where no rule fits. A null url, or
    one without ``://``, has an empty host and path. Rules with a null host, path
    or verdict are ignored. The rules of one host travel together in an array, so
    a host should have no more than some thousands.
    """
    spark = pages.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stacked = (
        rules.dropna(subset=["host", "path", "verdict"])
        .select(
            host_key(F.translate("host", _UPPER, _LOWER)).alias("key"),
            F.struct(
                (F.length("host") + F.length("path")).alias("size"),
                F.length("host").alias("host_size"),
                F.col("verdict"),
                F.col("path"),
                F.concat("host", "path").alias("rule"),
            ).alias("rule"),
        )
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
        .withColumn("depth", F.size(F.split("key", r"\.", -1)))
    )
    depths = [row.depth for row in stacked.select("depth").distinct().orderBy("depth").collect()]
    addresses = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    addresses = addresses.withColumn("key", host_key(F.col("host"))).withColumn(
        "slice", F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(slices))
    )
    opened = stacked.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    events = addresses.withColumn("is_page", F.lit(True)).unionByName(
        opened.withColumn("is_page", F.lit(False)), allowMissingColumns=True
    )
    sweep = (
        Window.partitionBy("slice")
        .orderBy("key", "is_page")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    entry = F.struct("key", "rules")
    stack = [F.last(F.when(F.col("depth") == d, entry), ignorenulls=True).over(sweep) for d in depths]
    fitting = F.flatten(
        F.transform(
            F.filter("stack", lambda e: F.startswith(F.col("key"), e["key"])),
            lambda e: F.filter(e["rules"], lambda r: F.startswith(F.col("path"), r["path"])),
        )
    )
    if not depths:
        return addresses.select(
            "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(DEFAULT_VERDICT).alias("verdict")
        )
    return (
        events.withColumn("stack", F.array(*stack))
        .where("is_page")
        .withColumn("best", F.array_max(fitting))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        )
    )
