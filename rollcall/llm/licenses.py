"""License notices in text, found by patience alignment with templates.

Words that occur once in both the text and a template anchor the alignment. The
longest run of anchors in the same order in both is kept, and the gaps between them
are aligned in the same way, where further words may now be unique. The share of a
template's words that are aligned is its coverage; changed names, years, wording and
line breaks only lower it a little. The words that name a license, its variant and
its version must stand in the text as they do in the template, so that "CC BY-ND 4.0"
isn't taken for "CC BY 4.0".
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.decontamination import words_of

#: Creative Commons licenses by their short name.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike"}

CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: GNU licenses: SPDX identifier, name, version and what their header calls the work.
GNU = (("AGPL-3.0", "GNU Affero General Public License", "3", "program"),
       ("GPL-2.0", "GNU General Public License", "2", "program"),
       ("GPL-3.0", "GNU General Public License", "3", "program"),
       ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "library"),
       ("LGPL-3.0", "GNU Lesser General Public License", "3", "library"))


def _gnu_header(name: str, version: str, work: str) -> str:
    return f"""This {work} is free software: you can redistribute it and/or modify it under the terms of the [{name}]
        as published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any
        later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more
        details."""


BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

#: Notices by SPDX identifier: one-line forms, headers of source files and short licenses. Those
#: that the SPDX list has no identifier for are named LicenseRef-... Brackets hold identifying words.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("Apache-2.0", "Licensed under the [Apache License 2.0]."),
    ("Apache-2.0", "Licensed under [Apache 2.0]."),
    ("Apache-2.0", """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License."""),
    ("BSD-2-Clause", "Licensed under the [BSD 2-Clause License]."),
    ("BSD-2-Clause", "Licensed under the [2-Clause BSD License]."),
    ("BSD-2-Clause", BSD_TERMS),
    ("BSD-3-Clause", "Licensed under the [BSD 3-Clause License]."),
    ("BSD-3-Clause", "Licensed under the [3-Clause BSD License]."),
    ("BSD-3-Clause", BSD_TERMS + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to [endorse or promote products derived from this software] without specific prior written permission."""),
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]."),
    ("BSL-1.0", "Licensed under the [Boost Software License 1.0]."),
    *((f"CC-{short}-{version}", f"Licensed under [CC {short} {version}].") for short in CREATIVE_COMMONS for version in CC_VERSIONS),
    *((f"CC-{short}-{version}", f"Licensed under a [Creative Commons {name} {version}] {kind} License.")
      for short, name in CREATIVE_COMMONS.items() for version in CC_VERSIONS
      for kind in ["International" if version == "4.0" else "Unported"]),
    ("CC0-1.0", "Licensed under [CC0 1.0]."),
    ("CC0-1.0", """To the extent possible under law, the author has [waived all copyright and related or neighboring rights] to
        this work."""),
    *((f"EPL-{version}", f"{start} under the terms of the [Eclipse Public License {mark}{version}].")
      for version in ("1.0", "2.0") for start in ("Licensed", "Made available") for mark in ("", "v", "v. ")),
    *((spdx, f"Licensed under [{spdx.split('-')[0]}{gap}{version}].") for spdx, _, version, _ in GNU for gap in ("v", " v", " ")),
    *((spdx, f"{start} under the [{name}, version {version}].") for spdx, name, version, _ in GNU
      for start in ("Licensed", "This work is licensed")),
    *((spdx, _gnu_header(name, version, work)) for spdx, name, version, work in GNU),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the [MIT License]."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software."""),
    ("MPL-2.0", "Licensed under the [Mozilla Public License 2.0]."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is [free and unencumbered software released into the public domain]."),
    ("Unlicense", "Released under the [Unlicense]."),
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]."),
    ("LicenseRef-BSD", "Released under the [BSD License]."),
)

#: The tags that source files carry.
TEMPLATES += tuple((name, f"[SPDX-License-Identifier: {name}]")
                   for name in dict.fromkeys(name for name, _ in TEMPLATES) if not name.startswith("LicenseRef"))

LEAST_COVERAGE = 0.8

#: A template is looked for around its words of at least this many letters.
TELLING_LETTERS = 5


#: What stands for the notice of a text without one.
NONE = (None, 0.0, 0, 0)

FIELDS = ("license", "coverage", "first_word", "end_word")
KINDS = (pa.string(), pa.float64(), pa.int64(), pa.int64())


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, which rise in the first number, that rises in the second too."""
    tops: list[int] = []  # the smallest end of a rising run, by its length
    ends: list[int] = []  # the pair with that end
    before = [-1] * len(pairs)
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[k] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Positions of aligned words in ``text`` and ``template``, in order."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        counts, other = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: k for k, w in enumerate(template[b:b_end], b) if other[w] == 1}
        anchors = _in_order([(k, place[w]) for k, w in enumerate(text[a:a_end], a) if w in place and counts[w] == 1])
        found += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
    return sorted(found)


class Scanner:
    """Looks for all templates in lists of words."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates: list[tuple[str, list[bytes], list[tuple[int, int]]]] = []  # with places of identifying words
        self.telling: dict[bytes, list[tuple[int, int]]] = {}  # where a word first stands in which template
        for t, (name, text) in enumerate(templates):
            words, phrases = [], []
            for k, part in enumerate(re.split(r"[\[\]]", text)):
                more = words_of(part.encode())
                if k % 2:
                    phrases.append((len(words), len(words) + len(more)))
                words += more
            self.templates.append((name, words, phrases))
            for word in {words[phrases[0][0]]} if phrases else {w for w in words if len(w) >= TELLING_LETTERS}:
                self.telling.setdefault(word, []).append((t, phrases[0][0] if phrases else words.index(word)))

    def _places(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Templates and where they may start: exactly, if they have identifying words, else roughly."""
        places = set()
        for k, word in enumerate(words):
            for t, at in self.telling.get(word, ()):
                _, template, phrases = self.templates[t]
                if not phrases:
                    room = len(template) // 4 + 2
                    places.add((t, (k - at) // room * room))
                elif words[k:k + phrases[0][1] - at] == template[at:phrases[0][1]]:
                    places.add((t, k - at))
        return sorted(places)

    def _aligned(self, words: list[bytes], t: int, start: int) -> list[tuple[int, int]]:
        """Positions of aligned words in ``words`` and template ``t`` around ``start``; none if it can't be covered."""
        _, template, phrases = self.templates[t]
        room = len(template) // 4 + 2
        first = max(0, start - room)
        if not phrases:
            part = words[first:start + len(template) + 2 * room]
            held = set(part)
            if sum(w in held for w in template) / len(template) < self.least:
                return []
            return [(first + a, b) for a, b in align(part, template)]
        # The first identifying words are fixed; what is before them is aligned backwards, so that the nearest words count.
        (a, b), *others = phrases
        before = align(words[first:start + a][::-1], template[:a][::-1])
        after = align(words[start + b:start + len(template) + room], template[b:])
        pairs = [*((start + a - 1 - p, a - 1 - q) for p, q in reversed(before)), *((start + k, k) for k in range(a, b)),
                 *((start + b + p, b + q) for p, q in after)]
        place = {q: p for p, q in pairs}
        whole = all(c in place and words[place[c]:place[c] + d - c] == template[c:d] for c, d in others)
        return pairs if whole else []

    def notices(self, words: list[bytes]) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first word and end of every notice, the one with the most aligned words first.

        A notice that mostly consists of a better one's words isn't one of its own. Only
        identifying words count for that, so "under the MIT License or the Apache License,
        Version 2.0" holds two.
        """
        found = set()
        for t, start in self._places(words):
            name, template, phrases = self.templates[t]
            pairs = self._aligned(words, t, start)
            coverage = len(pairs) / len(template)
            if coverage >= self.least:
                own = tuple(p for p, q in pairs if not phrases or any(a <= q < b for a, b in phrases))
                found.add((-len(pairs), -coverage, pairs[0][0], name, pairs[-1][0] + 1, own, tuple(p for p, _ in pairs)))
        kept, taken = [], set()
        for _, coverage, first, name, end, own, places in sorted(found):
            if 2 * sum(p in taken for p in own) <= len(own):
                kept.append((name, -coverage, first, end))
                taken.update(places)
        return kept

    def best(self, words: list[bytes]) -> tuple[str | None, float, int, int]:
        """The first of ``notices``; None and zeros if there is none."""
        return next(iter(self.notices(words)), NONE)


def _scan(templates: tuple[tuple[str, str], ...], least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        for batch in batches:
            found = [scanner.notices(words_of(x)) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            best = zip(*(f[0] if f else NONE for f in found)) if found else [()] * len(FIELDS)
            notices = pa.array([[dict(zip(FIELDS, n)) for n in f] for f in found],
                               pa.list_(pa.struct(list(zip(FIELDS, KINDS)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(best, KINDS)), notices],
                                             ["doc_id", *FIELDS, "notices"])
    return run


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each row of ``docs`` with all license ``notices`` in its text and the best one's ``license``.

    The best notice is the one with the most aligned words, then the better covered,
    then the earlier; ``notices`` is in this order. ``coverage`` is the aligned share of the template and
    ``first_word`` and ``end_word`` (excluded) tell where it lies. Without a notice,
    and for null and empty texts, ``license`` is null, the numbers are 0 and ``notices`` is empty. Only
    ``doc_id`` and ``text`` are read; repeated rows get a row each. Words of a template
    in brackets must stand in the text unchanged and next to each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan(templates, least_coverage),
        f"doc_id {kind}, license string, coverage double, first_word long, end_word long, "
        "notices array<struct<license: string, coverage: double, first_word: long, end_word: long>>")
