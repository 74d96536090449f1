"""Embedding groups and URL rules against brute force, on rows made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from sluice.llm import embeddings
from sluice.llm.urls import apply_url_rules


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 8)
    random = np.random.default_rng(1)
    centres = random.standard_normal((12, 16))
    rows = [(k, (centres[k % 12] + random.standard_normal(16) * 0.12).tolist()) for k in range(200)]
    rows += [(500, rows[0][1]), (501, [2 * x for x in rows[0][1]]), (502, None), (503, []), (504, [0.0] * 16)]
    rows += [(505, [float("nan")] * 16), (506, [None] * 16), (507, [1.0, 2.0]), (None, rows[1][1])]
    good = [(k, np.array(v) / np.linalg.norm(v)) for k, v in rows if v and len(v) == 16 and k not in (504, 505, 506)]
    links, group = {k: 0 for k, _ in rows}, {k: k for k, _ in rows}
    for k, x in good:
        for j, y in good:
            if k is not j and x @ y >= 0.9:
                links[k] += 1
                if k is not None and j is not None and group[k] != group[j]:
                    low, high = sorted((group[k], group[j]))
                    group = {n: low if g == high else g for n, g in group.items()}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.embedding_groups(table).collect()}
    assert {k: r.n_links for k, r in found.items()} == links
    assert all(r.component_id == group[k] and r.kept == (k == group[k]) for k, r in found.items() if k is not None)
    assert embeddings.embedding_groups(table.limit(0)).count() == 0


def test_pairs_just_above_the_threshold_share_a_bucket():
    random = np.random.default_rng(2)
    one, other = random.standard_normal((2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = random.uniform(0.9, 0.92, (4000, 1))
    other = cosine * one + np.sqrt(1 - cosine**2) * other
    shared = (embeddings._bucket_keys(one) == embeddings._bucket_keys(other)).any(axis=1)
    assert shared.mean() > 0.99


RULES = [("net", "/", "block"), ("a.net", "/x", "allow"), ("b.a.net", "/", "block"), ("com", "/x/y", "block"),
         ("net", "/x", "allow"), (None, "/", "block")]
URLS = ["http://a.net/x/1?q", "http://c.b.a.net/x", "HTTPS://A.NET", "http://a-b.net/#f", "http://xa.net/x", "x.com/x/y",
        "http://m.com/x/yz", None, "", "://net/", "http://ba.net/z", "ftp://a.net/x#://com/x/y", "http://com/x/y"]


@pytest.mark.parametrize("rules", [RULES, []])
def test_the_longest_rule_decides(spark, rules):
    pages = spark.createDataFrame([(k, u, "path") for k, u in enumerate(URLS)], "page_id long, url string, path string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = apply_url_rules(pages, table, slices=3).collect()
    assert len(found) == len(URLS)
    for r in found:
        rest = (URLS[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
                if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert (r.host, r.path, r.verdict, r.rule) == (host, path, best[2], best[3])
    assert apply_url_rules(pages.limit(0), table).count() == 0
