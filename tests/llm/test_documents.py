"""Copies, shared lines, licences, leaks and near copies against brute force over small rows."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import frame, odd_rows, words

from shredkit.llm import contamination, copies, cuckoo, licenses, lines, similar
from shredkit.llm.components import components

PLAIN = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_copies(spark):
    rows = odd_rows() + [(20 + i, ["Abc É", "aBC É", "abc é", "x" * 300 + "1", "x" * 300 + "2"][i % 5], None, None) for i in range(20)]
    groups = defaultdict(list)
    for i, text, _, _ in rows:
        groups[(text or "").translate(PLAIN)].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    found = copies.exact_copies(frame(spark, rows), digest_all=True).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found) == expected
    plain = copies.exact_copies(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in plain) == Counter((a, b, d) for a, b, _, d, _ in expected.elements())
    assert copies.exact_copies(frame(spark, [])).count() == 0


def without_shared(texts, least):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(PLAIN)
    count = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    return ["\n".join(x for x in (t or "").split("\n") if not key(x) or count[key(x)] < least) for t in texts]


def test_shared_lines_and_their_return(spark):
    r = random.Random(5)
    texts = ["\n".join(r.choice(["Menu ", "\tmenu", "", "É", "é", words(r.randint(0, 9), 4), words(i, 5)]) for _ in range(6))
             for i in range(60)] + [t for _, t, _, _ in odd_rows()]
    docs = frame(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    counts = lines.line_counts(docs)

    def kept(frame_, counts_, at_once=1 << 20):
        found = lines.drop_lines(frame_, lines.shard_filters(counts_, 5, 3), 3, at_once).orderBy("doc_id").collect()
        assert all(r.n_lines == (r_text or "").count("\n") + 1 for r, r_text in zip(found, texts))
        return [r.text or "" for r in found]

    before = without_shared(texts, 5)
    assert kept(docs, counts) == kept(docs, counts, at_once=1) == before
    more = frame(spark, [(100 + i, words(i, 5), None, None) for i in range(60) for _ in range(5)])
    added = lines.changed_counts(counts, added=more)
    assert kept(docs, added) != before
    back = lines.changed_counts(added, removed=more)
    assert kept(docs, back) == before
    filters = lines.shard_filters(counts, 5, 3)
    grown = lines.changed_filters(filters, counts, added, 5, 3)
    shrunk = lines.changed_filters(grown, added, back, 5, 3)
    assert [r.text or "" for r in lines.drop_lines(docs, shrunk, 3).orderBy("doc_id").collect()] == before


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (20_000, 2)).astype(np.uint64)
    table = cuckoo.build(keys[:10_000])
    assert cuckoo.holds(table, keys[:10_000]).all() and cuckoo.holds(table, keys[10_000:]).sum() <= 2
    cuckoo.remove(table, keys[:5000])
    assert cuckoo.holds(table, keys[:5000]).sum() <= 2 and cuckoo.holds(table, keys[5000:10_000]).all()


def test_licenses(spark):
    bsd = ". ".join(licenses.SENTENCES[s][0].capitalize() for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = {
        1: ("Text.\nReleased under the MIT License.\nMore", ["MIT"]), 2: (bsd + ".", ["BSD-2-Clause"]),
        3: (bsd + ". " + licenses.SENTENCES["bsd-names"][0] + ".", ["BSD-3-Clause"]),
        4: ("a | b | c\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        5: ("Unless required by applicable law.", []), 6: (None, []), 7: ("", []),
        8: (licenses.SENTENCES["isc-grant"][0].replace(" for ", "\nfor "), ["ISC"]),
    }
    found = licenses.scan(frame(spark, [(i, t, None, None) for i, (t, _) in texts.items()])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: names for i, (_, names) in texts.items()}
    assert licenses.scan(frame(spark, odd_rows())).count() == len(odd_rows())
    assert all(any(h in s for h in licenses.HINTS) for known in licenses.SENTENCES.values() for s in known)


GPL = """Copyright (C) 2020 A. Writer

This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,"""
MIT = """Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR"""
APACHE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""


def test_licenses_across_colons_and_semicolons(spark):
    notices = [(GPL.format(":", ",", 3), ["GPL-3.0"]), (GPL.format(";", ";", 2), ["GPL-2.0"]), (MIT, ["MIT"]),
               (MIT.replace("conditions:\n\n", "conditions: "), ["MIT"]), (APACHE, ["Apache-2.0"]),
               ("License: " + GPL.format(";", ";", 2).split("\n\n")[1], ["GPL-2.0"])]
    notices += [("/*\n * " + text.replace("\n", "\n * ") + "\n */\nint a;", names) for text, names in notices]
    spdx = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "ISC": "ISC", "BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause",
            "GPL-2.0-only": "GPL-2.0", "GPL-3.0-or-later": "GPL-3.0", "GPL-2.0+": "GPL-2.0", "MPL-2.0": "MPL-2.0",
            "Unlicense": "Unlicense", "CC-BY-SA-4.0": "CC-BY-SA-4.0"}
    notices += [(f"#!/bin/sh\n# SPDX-License-Identifier: {code}\nset -e", [name]) for code, name in spdx.items()]
    notices += [("Written at: MIT\nLicense terms follow", []), ("License: MIT License", ["MIT"])]
    found = licenses.scan(frame(spark, [(i, text, None, None) for i, (text, _) in enumerate(notices)])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: names for i, (_, names) in enumerate(notices)}


BSD = """Copyright (c) 2020, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
LESSER = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
AFFERO = """Example is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as
published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version."""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:

The copyright notices in the Software and this entire statement"""
ZLIB = """This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented"""
WAIVER = """To the extent possible under law, A. Writer has waived all
copyright and related or neighboring rights to A Made-up Work."""
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file,"""


def test_licenses_in_their_own_words(spark):
    notices = [(BSD, ["BSD-2-Clause"]), (LESSER, ["LGPL-2.1"]), (AFFERO, ["AGPL-3.0"]), (BOOST, ["BSL-1.0"]), (ZLIB, ["Zlib"]),
               (WAIVER, ["CC0-1.0"]), (MOZILLA, ["MPL-2.0"]), ("All rights reserved.", ["all-rights-reserved"])]
    notices += [(BSD + BSD_NAMES.format(holder), ["BSD-3-Clause"]) for holder in ("the copyright holder", "Example Inc.", "A. Writer")]
    notices += [(" * " + text.replace("\n", "\n * "), names) for text, names in notices]
    spdx = {"MIT OR Apache-2.0": ["Apache-2.0", "MIT"], "AGPL-3.0-only": ["AGPL-3.0"], "BSL-1.0": ["BSL-1.0"],
            "(MIT AND Zlib) OR LGPL-2.1-or-later": ["LGPL-2.1", "MIT", "Zlib"],
            "GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause": ["BSD-3-Clause", "GPL-2.0"]}
    notices += [(f"/* SPDX-License-Identifier: {text} */\nint mit and isc;", names) for text, names in spdx.items()]
    found = licenses.scan(frame(spark, [(i, text, None, None) for i, (text, _) in enumerate(notices)])).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: names for i, (_, names) in enumerate(notices)}


def test_leaks_find_reordered_items(spark):
    item = words(77, 60).split()
    turned = " ".join(item[40:] + item[20:40] + item[:20])
    docs = frame(spark, [(1, words(5, 90) + " " + " ".join(item).upper() + ". " + words(6, 9), None, None),
                         (2, words(7, 50) + " " + turned, None, None), (3, words(8, 400), None, None),
                         (4, " ".join(item[:20]), None, None)] + [(i, t, x, y) for i, t, x, y in odd_rows() if i not in (1, 2, 3)])
    benchmark = spark.createDataFrame([(11, " ".join(item)), (12, None), (13, "too short"), (None, "")], "item_id long, text string")
    for at_once in (1 << 20, 50):
        found = contamination.leaks(docs, benchmark, at_once=at_once).collect()
        assert sorted((r.doc_id, r.item) for r in found) == [(1, "11"), (2, "11")]
        assert all(r.covered == 1 for r in found)
    assert contamination.leaks(docs, benchmark.limit(0)).count() == 0


def similar_by_pairs(rows, least=0.8):
    sets = []
    for _, text, _, _ in rows:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets.append(frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None)
    texts = sorted({s for s in sets if s}, key=sorted)
    alike = {a: [b for b in texts if a != b and len(a & b) >= least * len(a | b)] for a in texts}
    label, found = {}, []
    for text in texts:
        waiting = [text]
        while waiting:
            at = waiting.pop()
            if at not in label:
                label[at] = text
                waiting += alike[at]
    for (i, _, _, _), s in zip(rows, sets):
        ids = [j for (j, _, _, _), o in zip(rows, sets) if s and o and label[o] == label[s] and j is not None]
        found.append((i, min(ids, default=i), len(alike[s]) if s else 0))
    return Counter(found)


@pytest.mark.parametrize("limits", [{}, {"block": 3, "splits": 1}, {"block": 2, "splits": 0}])
def test_similar_texts(spark, limits):
    r, rows = random.Random(2), odd_rows()
    for group in range(12):
        base = words(100 + group, 80).split()
        for copy in range(r.randint(1, 9)):
            own = list(base)
            for _ in range(r.randint(0, 4)):
                own[r.randrange(len(own))] = words(r.random(), 1)
            rows.append((1000 + len(rows), " ".join(own), None, None))
    found = similar.similarity_classes(frame(spark, rows), **limits).collect()
    assert Counter((x.doc_id, x.class_id, x.n_links) for x in found) == similar_by_pairs(rows)


def test_similar_texts_of_shared_passages(spark):
    r, rows = random.Random(4), []
    passages = [words(500 + i, 20) for i in range(36)]
    for pair in range(400):
        text = " ".join(passages[i] for i in sorted(r.sample(range(36), 12))).split()
        rows += [(2 * pair, " ".join(text), None, None), (2 * pair + 1, " ".join(text[:196]), None, None)]
    expected = similar_by_pairs(rows)
    found = Counter((x.doc_id, x.class_id, x.n_links)
                    for x in similar.similarity_classes(frame(spark, rows), block=25).collect())
    assert sum(n for (_, _, links), n in expected.items() if links) >= 780
    assert (expected - found).total() <= 2  # one pair


def test_similar_empty_table(spark):
    assert similar.similarity_classes(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain.union(spark.createDataFrame([(900, 901), (901, 900), (950, 950)], "a long, b long"))).collect()
    sizes = Counter(r.component for r in found)
    assert sorted(sizes.values()) == [2, 301]


def test_similar_texts_of_one_large_group(spark):
    r, rows = random.Random(6), []
    base = words(900, 120).split()
    for i in range(160):  # copies that drift apart, so that not all are similar to any one of them
        own = list(base)
        for at in r.sample(range(len(own)), r.choice([0, 1, 1, 2, 2, 3])):
            own[at] = words((i, at).__repr__(), 1)
        rows.append((i, " ".join(own), None, None))
    rows += [(500 + i, words(950 + i, 60), None, None) for i in range(20)]
    for limits in ({"block": 20}, {"block": 20, "splits": 0}):
        found = similar.similarity_classes(frame(spark, rows), **limits).collect()
        assert Counter((x.doc_id, x.class_id, x.n_links) for x in found) == similar_by_pairs(rows)
