"""Finding licence texts and notices by their word bigrams.

Every line, every paragraph and the whole of a text is normalised and compared with licence
templates by the Dice coefficient of their word bigrams, and so is every run of words that begins
and ends with bigrams of a template, for notices within a line or spread over paragraphs. The sizes of the two bigram sets bound
the coefficient, so most templates are ruled out before any comparison.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from statline.llm.columns import attach, texts

#: Wordings of each licence: its text, or the notices that stand for it.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    "ISC": (
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "BSD": (
        "Released under the BSD License.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
        to this software to the public domain worldwide. This software is distributed without any warranty.""",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "All rights reserved": ("All rights reserved.",),
}
_WORD = re.compile(r"[^\W_]+")
_GAP = re.compile(r"\n[^\S\n]*\n\s*")
MATCHES = "array<struct<license: string, dice: double, start: bigint, end: bigint>>"
_MATCH_TYPE = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, without case and punctuation."""
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class Scanner:
    """The templates, ready to be compared with many texts."""

    def __init__(self, templates: dict[str, tuple[str, ...]], threshold: float) -> None:
        self.threshold = threshold
        self.templates = [(name, bigrams(text)) for name, wordings in templates.items() for text in wordings]
        self.known = frozenset().union(*[pairs for _, pairs in self.templates])
        self.holders = {pair: [i for i, (_, pairs) in enumerate(self.templates) if pair in pairs] for pair in self.known}

    def best(self, pairs: set[tuple[str, str]]) -> tuple[float, str] | None:
        """The template most like a set of bigrams, if it reaches the threshold; ties go by name."""
        shared = len(self.known.intersection(pairs))
        if not shared:
            return None
        found = []
        for name, template in self.templates:
            # No coefficient exceeds what full overlap would give for these sizes.
            most = 2 * min(len(template), shared) / (len(template) + len(pairs))
            if most >= self.threshold and (score := dice(pairs, template)) >= self.threshold:
                found.append((-score, name))
        return (-min(found)[0], min(found)[1]) if found else None

    def segments(self, text: str) -> Iterator[tuple[int, int, set]]:
        """The whole text, its paragraphs and its lines, each with its bigrams."""
        lines, at = [], 0
        for line in text.split("\n"):
            lines.append((at, at + len(line), bigrams(line)))
            at += len(line) + 1
        if not any(not self.known.isdisjoint(pairs) for _, _, pairs in lines):
            return
        yield 0, len(text), bigrams(text)
        at = 0
        for gap in [*_GAP.finditer(text), None]:
            end = gap.start() if gap else len(text)
            yield at, end, bigrams(text[at:end])
            at = gap.end() if gap else end
        yield from lines

    def windows(self, text: str) -> Iterator[tuple[tuple[float, str], int, int]]:
        """From each bigram of a template, the run of words most like the template, if it reaches the threshold."""
        words = [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(text)]
        pairs = [(a[0], b[0]) for a, b in zip(words, words[1:])]
        places = defaultdict(list)
        for at, pair in enumerate(pairs):
            for i in self.holders.get(pair, ()):
                places[i].append(at)
        for i, hits in places.items():
            name, template = self.templates[i]
            least = self.threshold * len(template) / (2 - self.threshold)  # shared bigrams at least
            if len({pairs[at] for at in hits}) < least:
                continue
            for k, first in enumerate(hits):
                seen, shared, best, after = set(), 0, (0.0, 0), first
                for last in (hits[i] for i in range(k, len(hits))):
                    if last > first and pairs[last] == pairs[first]:
                        break  # from here on, a run that begins later is shorter and has the same bigrams
                    seen.update(pairs[after : last + 1])
                    after, shared = last + 1, len(seen & template)
                    if self.threshold * (len(template) + len(seen)) > 2 * len(template):
                        break
                    best = max(best, (2 * shared / (len(template) + len(seen)), last))
                if best[0] >= self.threshold:
                    yield (best[0], name), words[first][1], words[best[1] + 1][2]

    def scan(self, text: str) -> list[dict]:
        """Matches in order of their start; of overlapping segments the most similar one counts."""
        proposed = [(best, start, end) for start, end, pairs in self.segments(text) if (best := self.best(pairs))]
        proposed += self.windows(text)
        found: list[tuple[int, int, float, str]] = []  # in order, without overlaps
        for (score, name), start, end in sorted(proposed, key=lambda p: (-p[0][0], p[1] - p[2], p[1])):
            at = bisect_left(found, (start,))
            if (at == 0 or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0]):
                found.insert(at, (start, end, score, name))
        return [{"license": name, "dice": score, "start": start, "end": end} for start, end, score, name in found]


def scan(df: DataFrame, text: str = "text", threshold: float = 0.7, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Add matches: each licence found with its Dice coefficient and place (code points, end exclusive).

    Whole texts are searched. NULL and empty texts have no matches. Every row stays.
    """

    def start():
        scanner = Scanner(templates, threshold)
        return lambda batch: [pa.array([scanner.scan(t) for t in texts(batch, text)], _MATCH_TYPE)]

    return attach(df, f"matches {MATCHES}", start)
