"""Which of many similar licence notices a document states, from the exact stretch that fits best.

Notices of one family share clauses, and versions differ in a few words. So each notice
is laid over the stretch of the text that holds most of its word triples, and only
notices that explain something no better fitting one does are kept.

All is joined and swept in Spark: a text meets the notices in single triples, and the best
stretch comes from a sweep over the places where a triple enters and leaves a moving
stretch. No stretch is compared word by word.

Only the places of triples that some notice has are shuffled, once for each text, as numbers.
Which notices a triple belongs to is looked up afterwards, and all else stays within the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import join_narrow, stored

# Texts that repeat a doc_id are told apart by their hash.
DOCUMENT = ["doc_id", "_text"]
PAIR = [*DOCUMENT, "notice_id"]
# Triples of texts, counted for each notice that has them, that one task sorts.
HITS_PER_TASK = 500_000


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased once they are cut out."""
    return F.transform(F.array_remove(F.split(text, r"[^\p{L}\p{Nd}]+"), ""), lambda w: F.lower(w))


def _triples(words: str) -> Column:
    """All neighbouring words in threes, in order."""
    places = F.sequence(F.lit(1), F.size(words) - 2)
    threes = F.transform(places, lambda at: F.array_join(F.slice(F.col(words), at, 3), " "))
    return F.when(F.size(words) >= 3, threes).otherwise(F.array().cast("array<string>"))


def _best_stretch(hits: DataFrame, least: float) -> DataFrame:
    """The triples in the first stretch of a text, as long as the notice, with most of them.

    A triple at ``at`` counts for the stretches that begin behind its previous place and
    reach ``at``. Adding up where those ranges begin and end gives the count of each stretch.
    """
    placed = hits.withColumn("before", F.lag("at").over(Window.partitionBy(*PAIR, "triple").orderBy("at")))
    # A stretch holds no more triples than the whole text, so most notices are out here.
    in_text = F.count_if(F.col("before").isNull()).over(Window.partitionBy(*PAIR))
    likely = placed.withColumn("share", in_text / F.col("notice_triples")).where(F.col("share") >= least)

    first = F.greatest(F.coalesce(F.col("before") + 1, F.lit(0)), F.col("at") - F.col("notice_words") + 3)
    last = F.least("at", F.greatest(F.col("text_words") - F.col("notice_words"), F.lit(0)))
    ranges = likely.select(*PAIR, "notice_triples", "triple", first.alias("first"), last.alias("last"))
    edges = F.array(
        F.struct(F.col("first").alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("start"), F.lit(-1).alias("change")),
    )
    changes = ranges.where("first <= last").select("*", F.inline(edges))
    up_to = Window.partitionBy(*PAIR).orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.withColumn("held", F.sum("change").over(up_to))
    best = F.max(F.struct("held", (-F.col("start")).alias("back"))).over(Window.partitionBy(*PAIR))
    counted = held.withColumn("best", -best["back"]).where("change = 1 and best between first and last")
    return counted.groupBy(*PAIR, "notice_triples").agg(F.collect_list("triple").alias("hits"))


def _explaining(candidates: Column) -> Column:
    """Of candidates in order, those with a hit that no candidate kept before contains."""
    kept = F.filter(candidates, lambda _: F.lit(False))

    def take(so_far: Column, one: Column) -> Column:
        covered = F.flatten(F.transform(so_far, lambda k: k["wanted"]))
        new = F.size(F.array_except(one["hits"], covered)) > 0
        return F.when(new, F.concat(so_far, F.array(one))).otherwise(so_far)

    return F.aggregate(candidates, kept, take)


def stated_notices(docs: DataFrame, notices: DataFrame, least: float = 0.75) -> DataFrame:
    """The notices that each text states: ``doc_id``, ``notice_id``, ``licence``, ``found``.

    ``notices`` has a unique ``notice_id``, ``licence`` and ``text``. ``found`` is the share
    of the notice's distinct word triples in the stretch that holds most of them, at least
    ``least``. Those that fit best come first, and one whose hits are all part of notices
    before it is left out. Null texts and texts of fewer than three words state nothing, and
    such notices are never found. Rows that repeat ``doc_id`` and text count once.
    """
    words = notices.select("notice_id", "licence", _words(F.col("text")).alias("words"))
    distinct = words.select(
        "notice_id", "licence", F.size("words").alias("notice_words"), F.array_distinct(_triples("words")).alias("wanted")
    )
    size = F.size("wanted").alias("notice_triples")
    listed = stored(distinct.select("notice_id", "licence", "notice_words", size, F.explode("wanted").alias("phrase")), "notices")
    numbers = listed.groupBy("phrase").agg(F.count("*").alias("notices")).withColumn("triple", F.monotonically_increasing_id())
    numbers = stored(numbers, "notice_triples")
    wanted = stored(join_narrow(listed, numbers, "phrase").drop("phrase", "notices"), "wanted_triples")

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("_text"), _words(F.col("text")).alias("words"))
    places = texts.select(*DOCUMENT, F.size("words").alias("text_words"), F.posexplode(_triples("words")).alias("at", "phrase"))
    places = stored(join_narrow(places, numbers, "phrase").drop("phrase"), "notice_places")
    tasks = 1 + (places.agg(F.sum("notices")).first()[0] or 0) // HITS_PER_TASK
    places = places.drop("notices").repartition(tasks, *DOCUMENT)
    fitting = _best_stretch(join_narrow(places, wanted.drop("licence"), "triple"), least)

    found = F.size("hits") / F.col("notice_triples")
    known = wanted.groupBy("notice_id", "licence").agg(F.collect_list("triple").alias("wanted"))
    candidates = join_narrow(fitting.where(found >= least), known, "notice_id")
    ranked = F.struct(
        (F.col("notice_triples") - 2 * F.size("hits")).alias("surplus"), (-found).alias("share"), "notice_id", "licence",
        found.alias("found"), "hits", "wanted",
    )
    kept = candidates.groupBy(*DOCUMENT).agg(_explaining(F.array_sort(F.collect_list(ranked))).alias("kept"))
    return kept.select("doc_id", F.explode("kept").alias("k")).select("doc_id", "k.notice_id", "k.licence", "k.found")
