"""Stated licence notices and line tokens against plain readings of the same rules. Notices here are made up."""

from __future__ import annotations

import os
import re

import pytest

from sluice.llm import jobs
from sluice.llm.line_tokens import line_tokens
from sluice.llm.stated_licences import stated_notices
from tests.conftest import duck_for

NOTICE = "notice_id long, licence string, text string"
TEXT = "doc_id long, text string, notice_id string"
WORD = re.compile(r"[^\W_]+")


def triples(text):
    words = [w.lower() for w in WORD.findall(text or "")]
    return len(words), list(zip(words, words[1:], words[2:]))


def stated(text, notices):
    """Every stretch of the text tried in turn."""
    size, found = triples(text)
    candidates = []
    for notice_id, licence, notice in notices:
        length, wanted = triples(notice)
        wanted = set(wanted)
        best = set()
        for start in range(max(size - length, 0) + 1 if wanted & set(found) else 0):
            hits = wanted & set(found[start : start + length - 2])
            best = hits if len(hits) > len(best) else best
        if wanted and len(best) / len(wanted) >= 0.75:
            candidates.append((len(wanted) - 2 * len(best), -len(best) / len(wanted), notice_id, licence, best, wanted))
    covered, kept = set(), set()
    for _, share, notice_id, licence, hits, wanted in sorted(candidates, key=lambda c: c[:3]):
        if hits - covered:
            kept.add((notice_id, licence, round(-share, 9)))
            covered |= wanted
    return kept


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_manuals_state_what_trying_every_stretch_finds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    tables = duck_for(folder)
    notices = tables.execute("SELECT notice_id, licence, text FROM notice_texts").fetchall()
    expected = {
        (doc_id, *row)
        for doc_id, text in tables.execute("SELECT doc_id, text FROM manuals").fetchall()
        for row in stated(text, notices)
    }
    rows = jobs.manual_licences(spark, folder).collect()
    assert expected and len(rows) == len(expected)
    assert {(r.doc_id, r.notice_id, r.licence, round(r.found, 9)) for r in rows} == expected


def test_versions_repeats_and_odd_texts(spark):
    one, two = "Shared under the Fen Terms, version 1.", "Shared under the Fen Terms, version 2."
    notices = [(1, "Fen 1", one), (2, "Fen 2", two), (3, "short", "Fen terms"), (4, "none", None)]
    texts = [
        (1, f"so it is\n# SHARED under the\n# Fen terms; version 2!", "x"), (2, f"{one} And {two}", None),
        (3, "shared under the Fen", "x"), (4, None, "x"), (5, "", "x"), (6, one * 400, "x"),
        (7, one, "x"), (7, one, "x"), (7, two, "x"), (None, one, "x"),
    ]
    found = stated_notices(spark.createDataFrame(texts, TEXT), spark.createDataFrame(notices, NOTICE))
    assert sorted(((r.doc_id or 0, r.notice_id) for r in found.collect())) == [
        (0, 1), (1, 2), (2, 1), (2, 2), (6, 1), (7, 1), (7, 2)
    ]
    none = stated_notices(spark.createDataFrame([], TEXT), spark.createDataFrame(notices, NOTICE))
    assert none.count() == 0


def test_places_in_texts_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.stated_licences.HITS_PER_TASK", 2, raising=False)
    one, two = "Shared under the Fen Terms, version 1.", "Shared under the Fen Terms, version 2."
    notices = spark.createDataFrame([(1, "Fen 1", one), (2, "Fen 2", two)], NOTICE)
    found = stated_notices(spark.createDataFrame([(k, (one, two)[k % 2], None) for k in range(9)], TEXT), notices)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(doc_id") == 1
    assert sorted((r.doc_id, r.notice_id) for r in found.collect()) == [(k, 1 + k % 2) for k in range(9)]


def joined(text, ranks):
    """The rule step by step: the least rank first, the leftmost pair of it."""
    tokens = list(text)
    while True:
        fitting = [(ranks[pair], k) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]
        if not fitting:
            return tokens
        _, k = min(fitting)
        tokens[k : k + 2] = [tokens[k] + tokens[k + 1]]


def by_line(text, ranks):
    lines = [[] for _ in re.findall(r"[^\n]*\n|[^\n]+", text)]
    at = 0
    for token in joined(text, ranks):
        lines[text[:at].count("\n")].append(token)
        at += len(token)
    return lines


def test_lines_hold_the_tokens_that_begin_in_them(spark):
    merges = [(1, "a", "b"), (2, "\n", "\n"), (4, "b", "\n"), (7, "ab", "ab"), (9, "\n\n", "a"), (11, "a", "a")]
    ranks = {(left, right): rank for rank, left, right in merges}
    texts = ["abab\n\nab\n", "aaab\n\n\n\naab", "\n", "b\nb", "é\u0000ab😀\r\nab", "", None, "aaaaa", "abab\n\nab\n"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, tokens string")
    found = line_tokens(docs, spark.createDataFrame(merges, "merge_rank long, left string, right string")).collect()
    assert sorted((r.doc_id, r.line_no, r.tokens) for r in found) == [
        (k, n, tokens) for k, t in enumerate(texts) if t for n, tokens in enumerate(by_line(t, ranks), 1)
    ]


def test_short_documents_match_step_by_step_joining(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables = duck_for(folder)
    ranks = {(a, b): rank for rank, a, b in tables.execute("SELECT merge_rank, \"left\", \"right\" FROM token_merges").fetchall()}
    texts = dict(tables.execute("SELECT doc_id, text FROM documents WHERE text <> ''").fetchall())
    lines = {}
    for r in sorted(jobs.merged_line_tokens(spark, folder).collect(), key=lambda r: (r.doc_id, r.line_no)):
        lines.setdefault(r.doc_id, []).append(r.tokens)
    assert {k: "".join(t for line in found for t in line) for k, found in lines.items()} == texts
    short = [k for k, text in texts.items() if len(text) < 1500]
    assert short and all(lines[k] == by_line(texts[k], ranks) for k in short)
