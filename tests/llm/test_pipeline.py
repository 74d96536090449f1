"""The corpus pipeline on a small table made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_documents import words


def test_pipeline_packs_what_the_stages_keep(spark, tmp_path):
    rows = [(k, " ".join(words(k, 80, "abcde" if k % 2 else "vwxyz")), "a" if k % 2 else "b", f"s{k % 3}", 0) for k in range(40)]
    rows += [(100, rows[0][1], "b", "s1", 0), (101, None, "a", "s1", 0), rows[3], (None, rows[5][1] + " end", "a", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage = dict(corpus_pipeline.STAGES)
    told = stage["language"](spark, docs, str(tmp_path))
    assert told.columns == docs.columns and told.count() == len(rows) - 1
    single = stage["near_duplicates"](spark, told, str(tmp_path))
    assert sorted(r.doc_id for r in single.collect() if r.doc_id is not None) == list(range(40))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= {*range(40), None} and len(packed) > 40
    empty = docs.limit(0)
    for _, apply in corpus_pipeline.STAGES:
        empty = apply(spark, empty, str(tmp_path))
        assert empty.count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    a, b, c = (" ".join(words(k, 60)) for k in (1, 2, 3))
    rows = [(7, a), (5, a), (7, b), (8, c), (8, c), (9, a + " end"), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, a), (7, b), (8, c), (None, a), (None, a)], key=str)


def test_columns_that_operators_also_make_come_through(spark, tmp_path):
    own = ["score", "lang_pred", "lang_sure", "target", "copies", "source_size", "_words", "_row", "size"]
    rows = [(k, " ".join(words(k, 80, "abcde" if k % 2 else "vwxyz")), "a" if k % 2 else "b", f"s{k % 2}") for k in range(30)]
    docs = spark.createDataFrame(
        [(*r, *[f"{c} {r[0]}" for c in own]) for r in rows],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in own),
    )
    found = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
        assert all(r[c] == f"{c} {r.doc_id}" for r in found.collect() for c in own)
    assert found.count() >= 30
