"""Operators on documents against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import fingerprints, gru, language, licenses, mixing, neardup, packing, scoring, token_counts
from sluice.llm.words import word_count

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, size string"
NAME = "byte_bpe_50k"


def words(seed: int, count: int, of: str = "abcdefgh") -> list[str]:
    picked = random.Random(seed)
    return ["".join(picked.choices(of, k=4)) for _ in range(count)]


def documents():
    """Near copies, exact and repeated rows, null and empty fields, one long text, clashing columns."""
    base = words(1, 120)
    edited = [*base[:60], "changed", *base[61:]]
    rows = [
        (7, " ".join(base), "x", "s1"),
        (3, " ".join(edited), "x", "s1"),
        (9, " ".join(base).upper(), None, "s2"),
        (9, " ".join(base).upper(), None, "s2"),
        (4, " ".join(words(2, 90)), "x", None),
        (5, None, "x", "s1"),
        (6, "", "x", "s2"),
        (8, " \n\t", None, None),
        (10, "one", "x", "s3"),
        (11, "One", "x", "s3"),
        (12, " ".join(words(3, 6000)), "x", "s1"),
        (None, " ".join(words(4, 50)), "x", "s1"),
        (13, "Ünï 😀 <|endoftext|> \n\nlast", "x", "s2"),
    ]
    return [(*r, "kept", "7") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    w = (text or "").split()
    w = [x.lower() if x.isascii() else x for x in w]
    return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r for r in neardup.near_duplicates(docs, 2, 80).collect()}
    assert {k: r.component_id for k, r in found.items()} == {
        7: 3, 3: 3, 9: 3, 4: 4, 5: 5, 6: 6, 8: 8, 10: 10, 11: 10, 12: 12, None: None, 13: 13,
    }
    assert {k for k, r in found.items() if not r.kept} == {7, 9, 11}
    assert all(found[r[0]].n_shingles == len(shingles(r[1], 2)) for r in documents())
    assert neardup.near_duplicates(docs, 2, 80).count() == len(documents())
    assert neardup.near_duplicates(empty).count() == 0


def linked_groups(texts):
    """The smallest text number each text reaches, from all pairs."""
    sets = [shingles(t, 2) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_large_groups_of_near_copies_match_brute_force(spark):
    base = words(5, 100)
    picked = random.Random(6)
    texts = []
    for _ in range(60):
        text = list(base)
        for at in picked.sample(range(100), picked.randint(1, 9)):
            text[at] = "".join(picked.choices("xyz", k=6))
        texts.append(" ".join(text))
    group = linked_groups(texts)
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group


def test_rare_shingles_lose_no_link(spark, monkeypatch):
    """With one leader round more is left to the comparison by rare shingles."""
    monkeypatch.setattr(neardup, "LEADER_ROUNDS", 1)
    base = words(7, 100)
    picked = random.Random(8)
    texts = []
    for _ in range(80):
        text = base[: picked.randint(75, 100)]
        for at in picked.sample(range(75), picked.randint(2, 8)):
            text[at] = picked.choice(["left", "right", "".join(picked.choices("xyz", k=6))])
        texts.append(" ".join(text))
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == linked_groups(texts)


def test_fingerprints_estimate_similarity(docs, empty):
    rows = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("print"))
    pairs = rows.alias("a").crossJoin(rows.alias("b")).select(
        F.col("a.text").alias("a"), F.col("b.text").alias("b"),
        fingerprints.likeness(F.col("a.print"), F.col("b.print")).alias("near"),
    )
    for r in pairs.collect():
        a, b = (shingles((t or "").lower(), 5) for t in (r.a, r.b))
        true = len(a & b) / len(a | b) if a | b else 1
        assert abs(r.near - true) < 0.15, (r.a, r.b)
    assert fingerprints.with_next_document(empty, ["text"]).count() == 0


def test_next_document_crosses_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SEGMENT_ROWS", 3)
    ids = [k * k for k in range(40)]
    docs = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_document(docs, ["text"]).collect()}
    assert found == {k: f"t{ids[n - 1]}" for n, k in enumerate(ids)}


def test_distant_clusters_of_ids_make_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SEGMENT_ROWS", 10)
    monkeypatch.setattr(fingerprints, "QUANTILES", 16)
    ids = [*range(-500, 0), *range(2**50, 2**50 + 500), None, 2**63 - 1]
    docs = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string")
    placed = docs.withColumn("_place", F.coalesce("doc_id", F.lit(-(2**63))))
    ranges = placed.groupBy(fingerprints._id_range(placed).alias("range")).agg(
        F.count("*").alias("rows"), F.min("_place").alias("low"), F.max("_place").alias("high")
    ).orderBy("range").collect()
    assert len(ranges) > 16 and max(r.rows for r in ranges) <= 80
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_document(docs, ["text"]).collect()}
    order = sorted(ids, key=lambda k: -(2**63) if k is None else k)
    assert found == {k: f"t{order[n - 1]}" for n, k in enumerate(order)}


def test_mixture_meets_targets(spark, docs, empty):
    rows = [(k, f"s{k % 5}", 10 + k % 7) for k in range(3000)] + [(9000, None, 500), (9001, "s1", None)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sized, "size").collect()
    assert len(mixed) == len(rows) and {r.copies for r in mixed} <= {0, 1, 2}
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.copies * (r["size"] or 0)
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert all(target[s] - 520 <= taken[s] <= target[s] + 20 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] or 0 for r in rows))
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mixing.mix_sources(sized, "size").collect()), key=str)
    counted = docs.drop("size").withColumn("size", word_count("text"))
    assert mixing.mix_sources(counted, "size").count() == len(documents())
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1)), "size").count() == 0


def test_packing_is_a_round_trip(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(docs, folder, NAME, capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    encode = Tokenizer.from_file(os.path.join(folder, NAME + ".json")).encode
    wanted = {
        r[0]: b"".join(i.to_bytes(4, "little") for i in [*encode(r[1] or "").ids, 0])
        for r in documents()
        if r[0] != 9
    }
    joined = {}
    for r in sorted((r for r in rows if r.doc_id != 9), key=lambda r: r.piece):
        joined[r.doc_id] = joined.get(r.doc_id, b"") + bytes(r.ids)
    assert joined == wanted
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.02 + 1
    assert packing.pack(packing.token_pieces(empty, folder, NAME)).count() == 0


def test_line_tokens_add_up(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(os.path.join(folder, NAME + ".json")).encode
    found = token_counts.line_token_counts(docs.where("doc_id <> 9"), folder, NAME)
    sums = {r.doc_id: (r.tokens, r.chars) for r in found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("tokens"), F.sum("n_chars").alias("chars")).collect()}
    assert sums == {r[0]: (len(encode(r[1] or "").ids), len(r[1] or "")) for r in documents() if r[0] not in (9, None)}
    assert token_counts.line_token_counts(empty, folder, NAME).count() == 0


def test_language_is_told_for_held_out_texts(spark, empty):
    letters = {"aa": "abcde", "bb": "vwxyz", "cc": "klmno"}
    picked = random.Random(2)
    known = {lang: list(map("".join, zip(words(0, 50, of), words(1, 50, of)))) for lang, of in letters.items()}
    rows = [
        (k, " ".join(picked.choices(known[lang], k=60)), lang) for lang in letters for k in range(40)
    ]
    samples = language.language_samples(spark.createDataFrame(rows[::2], "doc_id long, text string, lang string"))
    odd = [(1, None, None), (2, "12 34!", None), (3, "", "aa")]
    found = language.identify_language(spark.createDataFrame(rows[1::2] + odd, "doc_id long, text string, lang string"), samples)
    rows = found.collect()
    told = [r for r in rows if r.lang_pred != "und"]
    assert len(told) == 60
    assert [r for r in told if not (r.lang == r.lang_pred and r.lang_sure and 0 < r.score <= 1)] == []
    assert all(r.score == 0 and not r.lang_sure for r in rows if r.lang_pred == "und")
    assert language.language_samples(empty) == {}
    assert language.identify_language(found, {}).where("lang_pred <> 'und'").count() == 0


def test_scores_match_counts_and_beat_unigrams(spark, empty, monkeypatch):
    monkeypatch.setattr(scoring, "CARRIED_WORDS", 30)
    picked = random.Random(8)
    rows = []
    for k in range(300):
        side = picked.choice(["a", "b"])
        rows.append((k, " ".join(f"{side}{picked.randint(1, 20)}" for _ in range(60)), k % 5 == 1))
    rows += [(900, None, True), (901, "never Seen", None), (None, "a1", False)]
    found = scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    tokens = {r[0]: [*(r[1] or "").lower().split(), ""] for r in rows}
    counts = Counter(w for r in rows if not r[2] for w in tokens[r[0]])
    total = sum(counts.values())
    scale = math.log10(total + 0.5 * (len(counts) + 1))
    better = 0
    for r in found.collect():
        own = tokens[r.doc_id]
        assert r.n_tokens == len(own) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - scale for w in own))
        better += r.held_out and r.score > r.base_score
    assert better > 50
    assert scoring.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_every_training_document_shapes_the_model(spark):
    texts = [" ".join(words(k, 12, "ab")) for k in range(9000)]

    def scores(changed):
        # another order of the same words leaves all counts as they are
        rows = [(k, " ".join(reversed(t.split())) if k == changed else t, k < 20) for k, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
        found = scoring.score_documents(docs).where("held_out").orderBy("doc_id")
        return [r.score for r in found.collect()]

    before = scores(None)
    assert before == scores(None)
    assert before != scores(8999)


def test_notices_are_found_in_long_texts(spark, docs, empty):
    known = spark.sql(f"SELECT * FROM {licenses.NOTICES}")
    filler = " ".join(words(9, 700))
    rows = [
        (1, f"{filler}\nReleased under the MIT License.\n{filler}"),
        (2, f"{filler} this work is LICENSED under the GNU general public license, version 3. {filler}"),
        (3, f"{filler} released it under another license"),
        (4, None),
    ]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "GPL-3.0")}
    assert licenses.find_notices(docs, known).count() == 0
    assert licenses.find_notices(empty, known).count() == 0


def test_network_learns_along_the_slope_from_whole_rows():
    drawn = np.random.default_rng(1)
    texts = [drawn.integers(0, 129, size, np.int32) for size in range(1, gru.WINDOW)]
    model = gru.initial_weights(np.bincount(np.concatenate(texts), minlength=129)[:128] + 0.5, 3.0)
    values = gru.packed(model)
    slope = np.zeros_like(values)
    words, owner = gru.lanes(texts, least=len(texts))
    _, _, before, gates = next(gru._windows(model, words, owner))
    assert all(step.flags.c_contiguous for gate in gates for step in gate)  # short parts of rows take twice as long
    used, errors = owner >= 0, np.zeros_like(before)
    errors[used] = gru._predict(model, before[used], words[used], gru.unpacked(slope, model))[1]
    gru._through_time(model, gru.unpacked(slope, model), errors, before, gates, words, owner)
    down, up = (gru.log_likelihood(gru.unpacked(values + k * slope, model), texts).sum() for k in (1e-4, -1e-4))
    assert up - down == pytest.approx(2e-4 * np.square(slope, dtype=float).sum(), rel=0.02)
