"""Licence notices inside documents, found with MinHash bands over text windows.

Texts and notices are compared by hashed pairs of neighbouring words. Windows of
``WINDOW`` pairs, one starting every ``STRIDE`` pairs, cover a text, so any
``PASSAGE`` pairs in a row lie inside one window; notices are cut into passages
of at most that length. Each of ``BANDS`` hash functions gives a window and a
passage one minimum, and one common minimum retrieves the notice. A window that
holds a passage of four pairs has one with probability 0.996, of two pairs with
0.9, and passages that short lie in two or three windows. A text must meet half
of a notice's passages, as single ones can be common phrases.

What is retrieved is verified exactly: enough of the notice's pairs must occur in
the text around the window.

Everything is a SQL expression. Windows meet the passages in a broadcast join;
the passages take as many rows as the list of notices needs, whatever the
number of documents.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import join_narrow, stored

WINDOW = 8
STRIDE = 4
PASSAGE = WINDOW - STRIDE + 1
BANDS = 8

# Notices by which texts state their licence, with SPDX identifiers where there are any, and
# the phrases that tell a notice from those of related licences and other versions.
NOTICES = """
    VALUES ('MIT', 'Released under the MIT License.', array('MIT License')),
           ('MIT', 'Licensed under the MIT License.', array('MIT License')),
           ('MIT', 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software', array()),
           ('Apache-2.0', 'Licensed under the Apache License, Version 2.0.', array('Apache License', 'Version 2.0')),
           ('GPL-2.0', 'This work is licensed under the GNU General Public License, version 2.', array('GNU General', 'version 2')),
           ('GPL-3.0', 'This work is licensed under the GNU General Public License, version 3.', array('GNU General', 'version 3')),
           ('GPL-2.0', 'under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License', array('GNU General', 'version 2')),
           ('GPL-3.0', 'under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License', array('GNU General', 'version 3')),
           ('LGPL-2.1', 'under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License', array('Lesser General', 'version 2.1')),
           ('LGPL-3.0', 'under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License', array('Lesser General', 'version 3')),
           ('AGPL-3.0', 'under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License', array('Affero General', 'version 3')),
           ('CC-BY-4.0', 'Licensed under CC BY 4.0.', array('CC BY 4.0')),
           ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0.', array('BY-NC 4.0')),
           ('CC-BY-SA-4.0', 'Licensed under CC BY-SA 4.0.', array('BY-SA 4.0')),
           ('CC-BY-4.0', 'licensed under a Creative Commons Attribution 4.0 International License', array('Attribution 4.0')),
           ('CC-BY-NC-4.0', 'licensed under a Creative Commons Attribution-NonCommercial 4.0 International License', array('Attribution-NonCommercial 4.0')),
           ('CC-BY-SA-4.0', 'licensed under a Creative Commons Attribution-ShareAlike 4.0 International License', array('Attribution-ShareAlike 4.0')),
           ('MPL-2.0', 'Mozilla Public License, v. 2.0', array('Mozilla Public', 'v. 2.0')),
           ('BSD', 'Redistribution and use in source and binary forms, with or without modification, are permitted', array()),
           ('Unlicense', 'This is free and unencumbered software released into the public domain.', array()),
           ('all-rights-reserved', 'All rights reserved.', array())
    AS notices (license, notice, telling)
"""


def find_notices(docs: DataFrame, notices: DataFrame, least: float = 0.8) -> DataFrame:
    """Find the notices of ``notices`` (``license``, ``notice``, ``telling``) in whole texts.

    Returns one row per document and notice found: ``doc_id``, ``license``,
    ``notice``, ``word`` (number of words before the first window that shows it)
    and ``containment`` (largest share of the notice's word pairs found in one
    place, at least ``least``). All word pairs of the phrases in ``telling`` must stand
    there too, so that a notice of another version is not taken for this one; null
    asks for none. Case and punctuation do not matter. Null texts and
    texts or notices of fewer than two words match nothing. Documents without
    ``doc_id`` are reported together under a null one.
    """
    telling = F.flatten(F.transform(F.coalesce("telling", F.array()), _pairs))
    known = notices.dropna(subset=["license", "notice"]).select(
        "license", "notice", _pairs(F.col("notice")).alias("wanted"), telling.alias("telling")
    )
    known = known.where(F.size("wanted") > 0)
    passages = (
        known.select("license", "notice", _minima(F.col("wanted"), PASSAGE, PASSAGE).alias("minima"))
        .select("license", "notice", (F.size("minima") / BANDS).cast("int").alias("passages"), F.posexplode("minima").alias("at", "minimum"))
        .select("license", "notice", "passages", (F.col("at") % F.col("passages")).alias("passage"), "minimum")
        .distinct()
    )
    windows = (
        docs.select("doc_id", _minima(_pairs(F.col("text")), STRIDE, WINDOW).alias("minima"))
        .select("doc_id", (F.size("minima") / BANDS).cast("int").alias("windows"), "minima")
        # the outer form does not compute the minima once more to leave out empty texts
        .select("doc_id", "windows", F.posexplode_outer("minima").alias("at", "minimum"))
        .select("doc_id", (F.col("at") % F.col("windows")).alias("window"), "minimum")
    )
    found = stored(
        windows.join(F.broadcast(passages), "minimum")
        .groupBy("doc_id", "license", "notice", "passages")
        .agg(F.collect_set("window").alias("windows"), F.count_distinct("passage").alias("met"))
        # a text that holds most of a notice meets most of its passages, not just "of the"
        .where(2 * F.col("met") >= F.col("passages"))
        .select("doc_id", "license", "notice", F.explode("windows").alias("window")),
        "windows",
    )
    places = found.withColumnRenamed("doc_id", "_doc_id")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    texts = join_narrow(docs.select("doc_id", "text"), places, same, "left_semi")
    near = join_narrow(texts.select("doc_id", _pairs(F.col("text")).alias("pairs")), places, same)
    first = F.greatest(F.lit(1), F.col("window") * STRIDE + 1 - F.size("wanted"))
    around = F.slice("pairs", first, 2 * F.size("wanted") + WINDOW)
    wanted = F.array_distinct("wanted")
    return (
        near.join(F.broadcast(known), ["license", "notice"])
        .withColumn("containment", F.size(F.array_intersect(wanted, around)) / F.size(wanted))
        .where((F.col("containment") >= least) & (F.size(F.array_except("telling", around)) == 0))
        .groupBy("doc_id", "license", "notice")
        .agg(F.min(F.col("window") * STRIDE).alias("word"), F.max("containment").alias("containment"))
    )


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)),
        ),
    )


def _minima(pairs: Column, stride: int, width: int) -> Column:
    """For every band in turn, one pair of each window of ``width`` pairs.

    Two bands share a mask: the pairs that come first and last once their bits
    are mixed with it.
    """
    random = Random(9)
    masks = [random.getrandbits(63) for _ in range(BANDS // 2)]

    def windows(mixed: Column) -> Column:
        last = F.greatest(F.size(mixed) - (width - stride), F.lit(1)) - 1
        starts = F.sequence(F.lit(0), last, F.lit(stride))
        return F.concat(
            *[
                F.transform(starts, lambda at: end(*[F.get(mixed, at + k) for k in range(width)]))
                for end in (F.least, F.greatest)
            ]
        )

    return _let(
        pairs,
        lambda p: F.when(
            F.size(p) > 0,
            F.flatten(
                F.array(*[_let(F.transform(p, lambda h: h.bitwiseXOR(F.lit(m))), windows) for m in masks])
            ),
        ),
    )
