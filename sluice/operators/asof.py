"""As-of join: the latest earlier row of another table, however long ago it was.

No interval bounds the distance in time, so neither a join on the key, which pairs
every row of a busy key with every other, nor time buckets would do. Both tables are
merged into one feed instead, and the segmented scan carries the latest right row
along it, also across segments in which a key has no right row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.scan import Scan, Segmentation, running


def join_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    tie: str | None = None,
    segments: Segmentation | None = None,
) -> DataFrame:
    """Each ``left`` row with the ``values`` of the latest ``right`` row at or before it.

    Both sides have ``key`` and the integral ``time``; of right rows at one time the one
    with the greatest ``tie`` counts. ``values`` are null where there is no such row and
    replace columns of the same name. Left rows without ``key`` are dropped.
    """
    kept = [c for c in left.columns if c not in values]
    rank = F.col(tie) if tie else F.lit(0)
    seen = right.select(
        key, time, F.lit(0).alias("_side"), rank.alias("_tie"), F.struct(*values).alias("_seen")
    )
    asking = left.select(key, time, F.lit(1).alias("_side"), F.struct(*kept).alias("_left"))
    feed = seen.unionByName(asking, allowMissingColumns=True)
    found = running(feed, [Scan("last", "_seen", "_found")], [time, "_side", "_tie"], [key], segments)
    return found.where("_side = 1").select("_left.*", *[F.col("_found")[v].alias(v) for v in values])
