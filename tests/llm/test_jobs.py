"""The jobs on a folder of tables against brute force, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from sluice.llm import jobs, licenses
from tests.llm.test_documents import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# two invented languages with fifty words each
SPOKEN = {lang: list(map("".join, zip(words(0, 50, of), words(1, 50, of)))) for lang, of in (("aa", "abcde"), ("bb", "vwxyz"))}


def made_up_documents() -> list[tuple]:
    """Texts of two languages from five sources of unequal size, then odd rows."""
    rows = []
    for k in range(240):
        lang = ("aa", "bb")[k % 2]
        text = " ".join(random.Random(k % 97).choices(SPOKEN[lang], k=20 + k % 9))
        rows.append((k * k, text, lang, f"s{min(k % 16, 4)}"))
    odd = [
        (-5, None, "aa", "s0"),
        (-4, "", None, None),
        (-3, "12 34\n\n", "bb", "S"),
        (-2, "Ünï 😀 <|endoftext|>\r\n\nlast word\n", None, None),
        (-1, "\n".join(random.Random(5).choices(SPOKEN["aa"], k=20000)), "aa", "s1"),
    ]
    return rows + odd


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    rows = [(*r, "kept", -1, True) for r in made_up_documents()]
    schema = "doc_id long, text string, lang string, source string, score string, size int, held_out boolean"
    spark.createDataFrame(rows, schema).write.parquet(str(path / "documents.parquet"))
    return str(path)


def remainder(doc_id: int, by: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % by


def test_edited_texts_take_their_end_from_the_next_document(spark, folder):
    rows = sorted(((r[0], r[1] or "") for r in made_up_documents()), reverse=True)
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, folder).collect()}
    assert len(found) == len(rows)
    prints = {}
    for (doc_id, text), (next_id, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (row.near_next == 1) == (row.fingerprint == found[next_id].fingerprint)


def wanted_targets(sizes: dict) -> dict:
    """Weights 5, 2, 1 in turn share 150 %; what a source can't give is shared again until all fit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full, budget = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = (budget - sum(full.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * level > 2 * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in open_}
        full |= {s: 2 * sizes[s] for s in over}


def test_mixture_targets_match_repeated_sharing(spark, folder):
    documents = made_up_documents()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in documents}
    sizes, taken, longest = Counter(), Counter(), Counter()
    for doc_id, _, _, source in documents:
        sizes[source] += size[doc_id]
        longest[source] = max(longest[source], size[doc_id])
    targets = wanted_targets(sizes)
    found = jobs.source_mixture(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in found} == size
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= max(longest.values()) for s in sizes)


def test_pieces_hold_the_ids_of_their_document(spark, folder):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    found = jobs.packed_sequences(spark, folder)
    assert found.columns[:2] == ["doc_id", "piece"]
    pieces: dict[int, list] = {}
    for r in found.orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for doc_id, text, *_ in made_up_documents():
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        own = pieces.pop(doc_id)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        for r in own:
            part = b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(part)
    assert not pieces


def test_tokens_count_for_the_line_of_their_first_byte(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {(r.doc_id, r.line): (r.n_chars, r.n_tokens) for r in jobs.document_line_tokens(spark, folder).collect()}
    wanted = {}
    for doc_id, text, *_ in made_up_documents():
        lines = re.findall(r"[^\n]*\n|[^\n]+$", text or "") or [""]
        line_of = [n for n, line in enumerate(lines) for _ in line]
        # characters of several tokens give each of them the same span
        tokens = Counter(line_of[start] for start, _ in tokenizer.encode(text or "").offsets)
        wanted |= {(doc_id, n): (len(line), tokens[n]) for n, line in enumerate(lines)}
    assert found == wanted


def test_scores_leave_out_held_out_documents(spark, folder):
    tokens = {r[0]: [*WORD.findall((r[1] or "").translate({k: k + 32 for k in range(65, 91)})), ""] for r in made_up_documents()}
    counts = Counter(w for doc_id, own in tokens.items() if remainder(doc_id, 5) != 1 for w in own)
    total = sum(counts.values())
    scale = math.log10(total + 0.5 * (len(counts) + 1))
    found = jobs.document_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(tokens)
    for r in found:
        own = tokens[r.doc_id]
        assert r.held_out == (remainder(r.doc_id, 5) == 1)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - scale for w in own))
        assert r.score < 0


def test_languages_are_learned_from_the_other_documents(spark, folder):
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert len(found) == len(made_up_documents())
    wrong = []
    for doc_id, text, lang, _ in made_up_documents():
        r = found[doc_id]
        assert r.held_out == (remainder(doc_id, 3) == 1) and 0 <= r.score <= 1
        if not any(map(str.isalpha, text or "")):
            assert r.lang_pred == "und"
        elif lang and r.lang_pred != lang:
            wrong.append(doc_id)
    assert not wrong


def test_edited_notices_are_found_as_a_full_scan_would(spark):
    known = spark.sql(f"SELECT * FROM {licenses.NOTICES}")
    notices = [(r.notice, r.telling) for r in known.collect()]

    def pairs(text):
        found = [w for w in re.split(r"[^\w]+", text.lower()) if w]
        return set(zip(found, found[1:]))

    picked = random.Random(4)
    rows, wanted = [], set()
    for k in range(400):
        notice, _ = notices[k % len(notices)]
        text = notice.split()
        for _ in range(k // len(notices) % 3):
            text[picked.randrange(len(text))] = "other"
        rows.append((k, " ".join([*words(k, picked.randrange(90)), *text, *words(k + 1, picked.randrange(90))])))
        own = pairs(rows[-1][1])
        wanted |= {
            (k, n) for n, telling in notices
            if len(pairs(n) & own) >= 0.8 * len(pairs(n)) and all(pairs(t) <= own for t in telling)
        }
    rows += [(1000, rows[0][1]), (1001, None), (None, rows[0][1])]
    wanted |= {(other, n) for other in (1000, None) for k, n in wanted if k == 0}
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), known)
    found = {(r.doc_id, r.notice) for r in found.collect()}
    assert found <= wanted
    assert len(found) >= 0.98 * len(wanted)


def test_related_licences_are_told_apart(spark):
    """File headers in common wordings, each with the one licence it states."""
    header = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or any later version."
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        header.format("", "2"): "GPL-2.0",
        header.format("", "3"): "GPL-3.0",
        header.format("Lesser ", "2.1"): "LGPL-2.1",
        header.format("Lesser ", "3"): "LGPL-3.0",
        header.format("Affero ", "3"): "AGPL-3.0",
        "Licensed under the MIT license": "MIT",
        "released under the MIT License": "MIT",
        "licensed under CC BY 4.0": "CC-BY-4.0",
        "licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This text is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "The general public may license version 2 of this work.": None,
    }
    filler = " ".join(words(3, 40))
    rows = [(k, f"{filler}\n{text}\n{filler}") for k, text in enumerate(texts)]
    known = spark.sql(f"SELECT * FROM {licenses.NOTICES}")
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), known)
    stated = {(r.doc_id, r.license) for r in found.collect()}
    assert stated == {(k, licence) for k, licence in enumerate(texts.values()) if licence}
