"""From raw documents to packed training sequences, in four stages.

1. Texts whose language cannot be told are dropped.
2. Of every group of near-duplicate documents one stays.
3. Sources are mixed by weight; a document may be taken twice.
4. The mixture is tokenized and packed into sequences.

Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.language import identify_language, language_samples
from sluice.llm.mixing import mix_sources
from sluice.llm.neardup import near_duplicates
from sluice.llm.packing import pack, token_pieces
from sluice.llm.tables import join_narrow, stored
from sluice.llm.words import word_count
from sluice.sources.tables import read_table


def _set_aside(docs: DataFrame, needed: list[str]) -> DataFrame:
    """``docs`` with all but the ``needed`` columns renamed, so that an operator's own columns can't replace them."""
    return docs.toDF(*[c if c in needed else f"_own_{c}" for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null, has no letter or fits two languages about equally well."""
    aside = _set_aside(docs, ["text"])
    judged = identify_language(aside, language_samples(docs))
    return judged.where("lang_sure").select(aside.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares at least 80 % of its five-word shingles.

    The one with the smallest ``doc_id`` stays. Rows are judged by their texts: of
    rows that repeat a ``doc_id`` those with different texts stay, and of equal ones
    one. Rows without a ``doc_id`` all stay.
    """
    # a name for each pair of id and text, the same whenever the table is read
    aside = _set_aside(docs, ["doc_id", "text"])
    named = aside.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, percent=80)
    rows = stored(named.where("_row is not null").groupBy("_row", "doc_id").count(), "rows")
    members = stored(
        groups.where("doc_id is not null")
        .select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
        .distinct()
        .join(rows, "_row"),
        "members",
    )
    first = members.groupBy("_group").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    dropped = stored(members.join(first.select("first._row"), "_row", "left_anti").select("_row"), "dropped")
    kept = join_narrow(named, dropped, "_row", "left_anti")
    repeated = stored(rows.where("count > 1").select("_row"), "repeated")
    once = join_narrow(kept, repeated, "_row", "left_anti")
    again = join_narrow(kept, repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return once.union(again).select(aside.columns).toDF(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take 150 % of the words there are, with source weights 5, 2 and 1 in turn.

    A document taken twice is returned twice.
    """
    aside = _set_aside(docs, ["doc_id", "source", "text"])
    mixed = mix_sources(aside.withColumn("_words", word_count("text")), "_words").where("copies > 0")
    taken = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(aside.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of all documents in sequences of 2048 tokens."""
    pieces = token_pieces(docs, os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack(stored(pieces, "pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
