"""Licence scan by sentence rules.

A text is cut into sentences, each is normalised to its words, and those that a licence is known to contain become
identifiers.  Where a notice names a holder, a program or a work, its known sentence begins or ends beside that name.
A licence is found where the identifiers of its rule follow one another, whatever stands between them.
All of this happens in one pass of built-in expressions over each row; nothing is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm.tables import free_name, read

#: Known sentences: identifier, and the words in lower case without punctuation.
SENTENCES = {
    "apache2-named": ["licensed under the apache license version 2 0",
                      "licensed under the apache license version 2 0 the license",
                      "this project is licensed under the apache license version 2 0"],
    "apache2-terms": ["you may not use this file except in compliance with the license",
                      "licensed under the apache license version 2 0 the license you may not use this file except in "
                      "compliance with the license"],
    "apache2-disclaimer": ["unless required by applicable law or agreed to in writing software distributed under the "
                           "license is distributed on an as is basis without warranties or conditions of any kind either "
                           "express or implied"],
    "mit-named": ["released under the mit license", "licensed under the mit license", "mit license",
                  "this project is licensed under the mit license",
                  "this project is licensed under the terms of the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
                  "of the software and to permit persons to whom the software is furnished to do so subject to the "
                  "following conditions the above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the software"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided "
                  "that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the "
                   "following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                   "the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-advertising": ["all advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement"],
    "bsd-names": ["may be used to endorse or promote products derived from this software without specific prior written "
                  "permission"],
    "gpl3-named": ["this work is licensed under the gnu general public license version 3",
                   "licensed under the gnu general public license version 3"],
    "gpl2-named": ["this work is licensed under the gnu general public license version 2",
                   "licensed under the gnu general public license version 2"],
    "mpl2-terms": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense-terms": ["this is free and unencumbered software released into the public domain"],
    "boost-named": ["distributed under the boost software license version 1 0"],
    "boost-grant": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
                    "and accompanying documentation covered by this license the software to use reproduce display distribute "
                    "execute and transmit the software and to prepare derivative works of the software and to permit third "
                    "parties to whom the software is furnished to do so all subject to the following"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications and "
                   "to alter it and redistribute it freely subject to the following restrictions"],
    "cc0-named": ["cc0 1 0 universal", "licensed under cc0 1 0", "this work is licensed under cc0 1 0"],
    "cc0-waiver": ["has waived all copyright and related or neighboring rights"],
    "rights-reserved": ["all rights reserved"],
}
#: The notices of the GNU licences differ in name and version only.
_GNU = {"gpl2": ("general", "2"), "gpl3": ("general", "3"), "lgpl2": ("library general", "2"), "lgpl21": ("lesser general", "2 1"),
        "lgpl3": ("lesser general", "3"), "agpl3": ("affero general", "3")}
for _code, (_name, _version) in _GNU.items():
    SENTENCES[f"{_code}-grant"] = [
        f"is free software you can redistribute it and or modify it under the terms of the gnu {_name} public license as "
        f"published by the free software foundation {_which}"
        for _which in (f"either version {_version} of the license or at your option any later version",
                       f"version {_version} of the license", f"version {_version}")]
_CREATIVE_COMMONS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial",
                     "by-nd": "attribution noderivatives", "by-nc-sa": "attribution noncommercial sharealike",
                     "by-nc-nd": "attribution noncommercial noderivatives"}
for _code, _name in _CREATIVE_COMMONS.items():
    _short = f"cc {_code.replace('-', ' ')} 4 0"
    SENTENCES[f"cc-{_code}-named"] = [
        f"licensed under {_short}", f"this work is licensed under {_short}",
        f"this work is licensed under a creative commons {_name} 4 0 international license"]
#: Names in SPDX lines of the sentences that name a licence.
_SPDX = {"apache2-named": ["apache 2 0"], "mit-named": ["mit"], "isc-named": ["isc"], "bsd2-named": ["bsd 2 clause"],
         "bsd3-named": ["bsd 3 clause"], "mpl2-named": ["mpl 2 0"], "unlicense-named": ["unlicense"],
         "bsd4-named": ["bsd 4 clause"], "boost-named": ["bsl 1 0"], "zlib-named": ["zlib"], "cc0-named": ["cc0 1 0"],
         **{f"{code}-named": [f"{name}{end}" for end in ("", " only", " or later")] for code, name in (
             ("lgpl2", "lgpl 2 0"), ("lgpl21", "lgpl 2 1"), ("lgpl3", "lgpl 3 0"), ("agpl3", "agpl 3 0"))},
         **{f"gpl{n}-named": [f"gpl {n} 0", f"gpl {n} 0 only", f"gpl {n} 0 or later"] for n in (2, 3)},
         **{f"cc-{code}-named": [f"cc {code.replace('-', ' ')} 4 0"] for code in _CREATIVE_COMMONS}}
for _identifier, _names in _SPDX.items():
    SENTENCES.setdefault(_identifier, []).extend(f"spdx license identifier {_name}" for _name in _names)

#: A licence and the sentences that must follow one another for it; any of its rules is enough.
RULES = [
    ("Apache-2.0", ["apache2-named"]), ("Apache-2.0", ["apache2-terms", "apache2-disclaimer"]),
    ("MIT", ["mit-named"]), ("MIT", ["mit-grant"]), ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]), ("BSD-4-Clause", ["bsd4-named"]),
    *[(name, [f"{code}-{kind}"]) for code, name in (
        ("gpl2", "GPL-2.0"), ("gpl3", "GPL-3.0"), ("lgpl2", "LGPL-2.0"), ("lgpl21", "LGPL-2.1"), ("lgpl3", "LGPL-3.0"),
        ("agpl3", "AGPL-3.0")) for kind in ("named", "grant")],
    ("BSL-1.0", ["boost-named"]), ("BSL-1.0", ["boost-grant"]), ("Zlib", ["zlib-named"]), ("Zlib", ["zlib-grant"]),
    ("CC0-1.0", ["cc0-named"]), ("CC0-1.0", ["cc0-waiver"]),
    ("MPL-2.0", ["mpl2-terms"]), ("Unlicense", ["unlicense-terms"]), ("ISC", ["isc-named"]), ("BSD-2-Clause", ["bsd2-named"]),
    ("BSD-3-Clause", ["bsd3-named"]), ("MPL-2.0", ["mpl2-named"]), ("Unlicense", ["unlicense-named"]), ("all-rights-reserved", ["rights-reserved"]),
    *[(f"CC-{code.upper()}-4.0", [f"cc-{code}-named"]) for code in _CREATIVE_COMMONS],
]
#: Licences that give way when the other one, whose text holds theirs, is found too.
CONTAINED = [("BSD-2-Clause", "BSD-3-Clause"), ("BSD-2-Clause", "BSD-4-Clause"),
             *[("all-rights-reserved", f"BSD-{n}-Clause") for n in (2, 3, 4)]]
#: Every known sentence holds one of these, so texts without any need no closer look.
HINTS = ["licens", "permission", "redistribut", "domain", "reserved", "waived", "advertising", "cc0"]

#: Phrases at which a known sentence begins or ends because a name stands beside them, and how they are written then.
BESIDE_NAMES = [
    (r"\bis\W+free\W+software(?=\W+you\W+can)", ". is free software"),
    (r"\bmay\W+(?:not\W+)?be\W+used\W+to\W+endorse\b", ". may be used to endorse"),
    (r"\bhas\W+waived\W+all\W+copyright\b", ". has waived all copyright"),
    (r"\bor\W+neighbou?ring\W+rights\W+to\b", "or neighboring rights. to"),
    (r"\bv\.\s+(?=\d)", "v "),
]
_SPDX_LINE = "spdx-license-identifier:"


def _plain_notices(text: Column) -> Column:
    """A lower-case text whose known sentences stand apart from names, with one SPDX line for each licence of an expression.

    Exceptions, which follow `with`, are left out.
    """
    for phrase, spelling in BESIDE_NAMES:
        text = F.regexp_replace(text, phrase, spelling)
    # \G goes on where the match before ended, so only lines that begin as SPDX lines are changed.
    inside = rf"({_SPDX_LINE}|\G(?!\A))([^\n]*?)[ \t]+"
    alone = F.regexp_replace(text, inside + r"with[ \t]+[\w.-]+", "$1$2")
    return F.regexp_replace(alone, inside + r"(?:and|or)[ \t]+", f"$1$2. {_SPDX_LINE} ")


#: A known sentence runs over at most so many parts that : or ; separate.
_PARTS = 3


def _constant(value: dict | list, kind: str) -> Column:
    """A table as one small expression, which the optimizer turns into a literal."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _identifiers(text: Column, breaks: str) -> Column:
    """Identifiers of the known sentences of a lower-case text, in order; `breaks`: what ends a sentence.

    A known sentence may also begin or end at : or ; and may run across them, even if a blank line follows.
    """
    known = _constant({s: name for name, spellings in SENTENCES.items() for s in spellings}, "map<string, string>")
    parted = F.regexp_replace(text, r"[;:]+(?=\s|$)[^\p{L}\p{N}]*", "\u0002")
    ended = F.regexp_replace(parted, breaks, "\u0001")
    plain = F.regexp_replace(ended, r"[^\p{L}\p{N}\x01\x02]+", " ")
    sentences = F.transform(F.split(plain, "\u0001"), lambda s: F.transform(F.split(s, "\u0002"), lambda part: F.trim(part)))

    def first_known(parts: Column, at: Column) -> Column:
        return F.coalesce(*[F.try_element_at(known, F.array_join(F.slice(parts, at + 1, n), " ")) for n in range(1, _PARTS + 1)])

    found = F.transform(sentences, lambda parts: F.transform(parts, lambda _, at: first_known(parts, at)))
    return F.array_compact(F.flatten(found))


def _licenses(identifiers: Column) -> Column:
    line = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    rules = _constant([{"name": name, "rule": f" {'  '.join(rule)} "} for name, rule in RULES], "array<struct<name: string, rule: string>>")
    return F.filter(rules, lambda r: F.contains(line, r["rule"]))["name"]


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `licenses` (names in order of the alphabet) and `license_sentences` (identifiers in order) to every row.

    Sentences end at . ! ? before white space and at lines without letters and digits or, for single-line notices, at
    any line break.
    Texts without a known licence, null and empty ones have empty lists.  Columns of those names that are already
    there are replaced.
    """
    low = F.lower(F.col(text))
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains(low, F.lit(hint))
    none = F.array().cast("array<string>")
    found = documents.drop("license_sentences", "licenses")
    notices, by = free_name(found, "notices"), free_name(found, "by")
    found = found.withColumn(notices, F.when(hinted, _plain_notices(low)))
    wrapped = _identifiers(F.col(notices), r"[.!?]+(?=\s|$)|\n[^\p{L}\p{N}\x02]*\n")
    lines = _identifiers(F.col(notices), r"[.!?]+(?=\s|$)|\n")
    found = found.withColumn(by, F.when(F.col(notices).isNotNull(), F.struct(wrapped.alias("wrapped"), lines.alias("lines"))))
    wrapped, lines = F.col(by)["wrapped"], F.col(by)["lines"]
    names = F.array_sort(F.array_union(_licenses(wrapped), _licenses(lines)))
    for name, longer in CONTAINED:
        names = F.when(F.array_contains(names, longer), F.array_remove(names, name)).otherwise(names)
    longest = F.when(F.size(wrapped) >= F.size(lines), wrapped).otherwise(lines)
    return (found.withColumn("licenses", F.coalesce(F.when(F.col(by).isNotNull(), names), none))
            .withColumn("license_sentences", F.coalesce(longest, none)).drop(notices, by))


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document's text names or holds."""
    return scan(read(spark, folder, "documents")).select("doc_id", "licenses", "license_sentences")
