"""Licence notices in documents, found by patience alignment with known notices.

Words that occur once in both the notice and a passage are anchors. The
longest run of anchors in the same order in both is kept, and the gaps
between them are aligned in the same way. The share of the notice's words
that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Up to two numbers; 1 to 31 before a month and a year is a day.
VERSION = re.compile(r"(?:(?:either|version|v) )*\bv?(\d\d?(?: (?!(?:[1-9]|[12]\d|3[01]) [a-z]+ \d{4})\d\d?)?)\b")
LEAST_COVERAGE = 0.8
#: Creative Commons licences and the ways their names are spelled.
CREATIVE_COMMONS = {
    "CC-BY": [""],
    "CC-BY-SA": ["-ShareAlike", "-Share Alike"],
    "CC-BY-ND": ["-NoDerivatives", "-NoDerivs", "-No Derivative Works"],
    "CC-BY-NC": ["-NonCommercial", "-Non-Commercial"],
    "CC-BY-NC-SA": ["-NonCommercial-ShareAlike", "-NonCommercial-Share Alike", "-Non-Commercial-ShareAlike", "-Non-Commercial-Share Alike"],
    "CC-BY-NC-ND": ["-NonCommercial-NoDerivatives", "-NonCommercial-NoDerivs", "-NonCommercial-No Derivative Works",
                    "-Non-Commercial-NoDerivatives", "-Non-Commercial-NoDerivs", "-Non-Commercial-No Derivative Works"],
}
#: Short notices by SPDX family; the version, where a notice has one, is read from the document.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "or the MIT License", "and the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "Apache": ["Licensed under the Apache License, Version", "or the Apache License, Version", "and the Apache License, Version",
               "Apache License Version January http www apache org licenses Terms and Conditions for Use, Reproduction, and Distribution"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "EPL": ["Licensed under the Eclipse Public License, version",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "CC0": ["Licensed under CC0", "Released under CC0", "CC0 1.0 Universal",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"],
    "BSL": ["Distributed under the Boost Software License, Version"],
    "GFDL": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License, Version"],
} | {
    name: [notice for kind in kinds for notice in (
        f"This work is licensed under the GNU {kind}General Public License, version",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
        "Public License as published by the Free Software Foundation")]
    for name, kinds in {"GPL": [""], "LGPL": ["Lesser ", "Library "], "AGPL": ["Affero "]}.items()
} | {
    name: [f"Licensed under {name.replace('-', ' ')}",
           *(f"This work is licensed under a Creative Commons Attribution{kind} License" for kind in kinds)]
    for name, kinds in CREATIVE_COMMONS.items()
}
for name, kind in {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}.items():  # the head of the full text
    NOTICES[name].append(f"GNU {kind}General Public License Version June Copyright Free Software Foundation Inc")
#: Licences without a version: numbers after their notices belong to the text.
UNVERSIONED = frozenset(["MIT", "BSD", "ISC", "Unlicense", "Zlib"])
#: Words that tell licences of like wording apart: a passage must have the same of them as the notice.
TELLING = frozenset("""affero alike apache boost cc0 commercial derivative eclipse isc lesser mit mozilla nc nd
noncommercial noderivatives noderivs sa sharealike""".split())
#: A notice must show one of its own words; these alone don't make one.
COMMON = frozenset("""a all an and are as be by charge code conditions copy following for form forms free from general has
in into is it license licensed met no modification of or permitted program provided public released person software source subject terms that
the this to under use version with without work you can redistribute modify published deal any""".split())
FOUND = "array<struct<licence:string,coverage:double,first_word:int,version:string>>"


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words in ``a`` and ``b``, ascending in both."""
    pairs, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        kept = longest_increasing(anchors)
        if kept:
            pairs += kept
            edges = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
            open_parts += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that also ascends in its second number."""
    tops, piles, before = [], [], {}
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        before[pair] = piles[pile - 1] if pile else None
        tops[pile:pile + 1], piles[pile:pile + 1] = [pair[1]], [pair]
    kept, pair = [], piles[-1] if piles else None
    while pair is not None:
        kept.append(pair)
        pair = before[pair]
    return kept[::-1]


def version_in(words: list[str], at_start: bool = False) -> str | None:
    """The first version number among the words, or the one they start with; years are none."""
    found = (VERSION.match if at_start else VERSION.search)(" ".join(words))
    return found and found[1].replace(" ", ".")


class NoticeScanner:
    """Finds the best alignment of every licence's notices in a text."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices = [(name, WORD.findall(text.lower())) for name, texts in notices.items() for text in texts]
        self.places: dict[str, list[tuple[int, int]]] = {}  # of each telling word: notice, first place in it
        for n, (_, words) in enumerate(self.notices):
            for word in set(words) - COMMON:
                self.places.setdefault(word, []).append((n, words.index(word)))

    def scan(self, text: str | None) -> list[dict]:
        """Licences and versions with a notice covered to four fifths, best passage each; of notices in one place only the longest.

        Notices without a version count only where the text names no version of that licence.
        """
        words = WORD.findall((text or "").lower())
        searched = [0] * len(self.notices)  # where the last passage aligned with a notice ended
        found: list[tuple[int, float, int, str]] = []
        for i, word in enumerate(words):
            for n, place in self.places.get(word, ()):
                name, notice = self.notices[n]
                begin = max(searched[n], i - place - len(notice) // 4)
                end = i - place + len(notice) + len(notice) // 4 + 1
                if i < searched[n]:
                    continue
                passage = set(words[begin:end])
                if sum(w in passage for w in notice) < LEAST_COVERAGE * len(notice):
                    continue
                pairs = patience(notice, words[begin:end])
                if len(pairs) >= LEAST_COVERAGE * len(notice):
                    first, last = begin + pairs[0][1], begin + pairs[-1][1]
                    if TELLING.intersection(notice) != TELLING.intersection(words[first:last + 1]):
                        continue
                    searched[n] = last + 1
                    found.append((len(pairs), len(pairs) / len(notice), first, last, name))
        best: dict[tuple[str, str | None], dict] = {}
        taken: list[tuple[int, int]] = []
        for _, coverage, first, last, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if any(first <= b and a <= last for a, b in taken):
                continue
            taken.append((first, last))
            version = None if name in UNVERSIONED else (
                version_in(words[first:last + 1]) or version_in(words[last + 1:last + 6], at_start=True))
            best.setdefault((name, version), {"licence": name, "coverage": coverage, "first_word": first, "version": version})
        versioned = {name for name, version in best if version}
        return sorted((f for (name, version), f in best.items() if version or name not in versioned),
                      key=lambda f: (f["licence"], f["version"] or ""))


def licences_of(text: str = "text", notices: dict[str, list[str]] | None = None) -> Column:
    """Column expression: the licences whose notices a text holds; null and empty texts hold none."""
    scanner = NoticeScanner(notices or NOTICES)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("version", pa.string())]))
        for texts in batches:
            yield pa.array([scanner.scan(t.as_py()) for t in texts], kind)

    return found(F.col(text))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in whole documents: ``doc_id, licence, coverage, first_word, version``, one row per licence and version."""
    documents = read_table(spark, root, "documents")
    return documents.select("doc_id", licences_of().alias("found")).select("doc_id", F.inline("found"))
