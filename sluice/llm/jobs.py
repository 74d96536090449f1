"""The operators applied to a folder of tables; each job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.chat import digest_conversations, format_turns
from sluice.llm.compression import compress_vectors
from sluice.llm.embeddings import embedding_groups
from sluice.llm.fingerprints import (
    fingerprint,
    fingerprint_text,
    likeness,
    with_next_document,
)
from sluice.llm.language import identify_language, language_samples
from sluice.llm.licenses import NOTICES, find_notices
from sluice.llm.line_tokens import line_tokens
from sluice.llm.mixing import mix_sources
from sluice.llm.neardup import near_duplicates
from sluice.llm.packing import pack, token_pieces
from sluice.llm.scoring import score_documents
from sluice.llm.stated_licences import stated_notices
from sluice.llm.tables import stored
from sluice.llm.token_counts import line_token_counts
from sluice.llm.urls import apply_url_rules
from sluice.llm.whitening import whiten_vectors
from sluice.llm.words import word_count
from sluice.sources.tables import read_table

# Hosts and path prefixes that decide whether a page enters the corpus.
PAGE_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
    AS rules (host, path, verdict)
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture with source weights 5, 2, 1 in turn takes from each document."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix_sources(sizes, "size").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "source",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None, name: str = "byte_bpe_50k"
) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of the vocabulary files, by default the
    environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, folder, "documents")
    pieces = token_pieces(docs, tokenizers or os.environ["TOKENIZER_DIR"], name)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(checked, "pieces"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    samples = language_samples(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of at least 0.9."""
    return embedding_groups(read_table(spark, folder, "embeddings"), cosine=0.9)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page address with the verdict of the rules in ``PAGE_RULES``."""
    rules = spark.sql(f"SELECT * FROM {PAGE_RULES}")
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each.

    In the edited copy the last half of the code points is replaced by the first
    ones of the next document. The estimated likeness to the edited copy and to
    the next document tell how well fingerprints separate edits from other texts.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = docs.withColumn("print", fingerprint(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
        F.substring("next_text", F.lit(1), half),
    )
    return (
        with_next_document(docs, ["text", "print"])
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("edited_print", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint_text(F.col("print")).alias("fingerprint"),
            fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence or reserve all rights, with the place and the match."""
    return find_notices(read_table(spark, folder, "documents"), spark.sql(f"SELECT * FROM {NOTICES}"))


def document_line_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None, name: str = "byte_bpe_50k"
) -> DataFrame:
    """Tokens of every line of every document; ``tokenizers`` is TOKENIZER_DIR by default."""
    docs = read_table(spark, folder, "documents")
    return line_token_counts(docs, tokenizers or os.environ["TOKENIZER_DIR"], name)


def manual_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that each manual states, versions told apart."""
    return stated_notices(read_table(spark, folder, "manuals"), read_table(spark, folder, "notice_texts"))


def merged_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every line of every document under the stored merges."""
    return line_tokens(read_table(spark, folder, "documents"), read_table(spark, folder, "token_merges"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector as eight codebook entries, with the error that this leaves."""
    return compress_vectors(read_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector along the first sixteen principal components, with unit variance."""
    whitened = whiten_vectors(read_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, and digest what can be read back of each."""
    records = conversations.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    return digest_conversations(format_turns(records), "conv_id", ["turn", "place"])
