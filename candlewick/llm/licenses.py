"""License notices in texts: fingerprints find candidates, alignment measures them.

The templates' word triples are hashed and winnowed, and an inverted index maps
the kept fingerprints to templates and places. Every triple of a text is looked
up in it. Hits that suggest the same template at about the same offset are one
candidate, which a banded alignment compares with the template word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.text import byte_values, chunks, mix, prefix_sums, separators, span_hashes, text_numbers, utf8, words

#: Notices by SPDX identifier: the short forms and the openings that files carry.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}

#: Words per fingerprint, and fingerprints of which the smallest is kept.
GRAM, WINNOW = 3, 3
#: Words by which a text may drift from the template, and the share of it that must match.
BAND, COVERAGE = 12, 0.8
LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

RESULT = ("array<struct<license:string,coverage:double,start:int,end:int,text:string>>")


def _hashed(data: np.ndarray, offsets: np.ndarray):
    found = words(data, offsets, separators(LETTERS))
    return found, span_hashes(prefix_sums(data, byte_values(True)), found.start, found.end)


def _grams(hashed: np.ndarray) -> np.ndarray:
    n = max(0, len(hashed) - GRAM + 1)
    return mix(sum((hashed[k:k + n] * np.uint64(2 * k + 3) for k in range(GRAM)), np.zeros(n, np.uint64)))


def winnow(grams: np.ndarray, window: int = WINNOW) -> list[int]:
    """Places of the smallest hash of each ``window`` neighbours, the last of equals."""
    last = max(0, len(grams) - window)
    return sorted({max(range(k, min(k + window, len(grams))), key=lambda p: (-int(grams[p]), p))
                   for k in range(last + 1 if len(grams) else 0)})


def align(template: np.ndarray, text: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order, and the span of text that matches them.

    Word i of the template is compared with words i to i + 2 * band of ``text``.
    """
    width = 2 * band + 1
    # Each cell: words matched, minus the first matched word, last matched word; the greatest wins.
    none = (0, 0, -1)
    row = [none] * (width + 1)
    for i, word in enumerate(template):
        new = [none] * (width + 1)
        for d in range(width):
            best = max(row[d + 1], new[d - 1] if d else none, key=lambda c: (c[0], c[1], -c[2]))
            if i + d < len(text) and text[i + d] == word:
                matched, begin, _ = row[d]
                taken = (matched + 1, begin if matched else -(i + d), i + d)
                best = max(best, taken, key=lambda c: (c[0], c[1], -c[2]))
            new[d] = best
        row = new
    matched, begin, end = max(row, key=lambda c: (c[0], c[1], -c[2]))
    return matched, -begin, end + 1


@dataclass
class TemplateIndex:
    """Winnowed fingerprints of all templates, each with its template and place."""

    templates: dict[str, list[str]]

    def __post_init__(self):
        self.names = [name for name, texts in self.templates.items() for _ in texts]
        data, offsets = utf8(pa.array([t for texts in self.templates.values() for t in texts], pa.string()))
        found, hashed = _hashed(data, offsets)
        self.words = [hashed[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        entries = [(int(g[p]), k, p) for k, w in enumerate(self.words) for g in [_grams(w)] for p in winnow(g)]
        entries.sort()
        self.prints = np.array([e[0] for e in entries], np.uint64)
        self.places = [e[1:] for e in entries]
        self.known = np.zeros(1 << 20, bool)
        self.known[self.prints >> np.uint64(44)] = True

    def candidates(self, grams: np.ndarray, at: np.ndarray) -> list[tuple[int, int]]:
        """Template and likely first word for the hits ``at`` of one text."""
        starts: dict[int, list[int]] = {}
        for p in at.tolist():
            k = int(np.searchsorted(self.prints, grams[p]))
            while k < len(self.prints) and self.prints[k] == grams[p]:
                template, place = self.places[k]
                starts.setdefault(template, []).append(p - place)
                k += 1
        out = []
        for template, found in starts.items():
            last = None
            for start in sorted(found):
                if last is None or start - last > BAND:
                    out.append((template, start))
                    last = start
        return out

    def scan(self, column: pa.Array, coverage: float) -> list[list[dict]]:
        """Notices in each text; of overlapping ones the one with most words matched stays."""
        data, offsets = utf8(column)
        out: list[list[dict]] = []
        for i, j in chunks(offsets):
            part = data[offsets[i]:offsets[j]]
            found, hashed = _hashed(part, offsets[i:j + 1] - offsets[i])
            grams, text = _grams(hashed), text_numbers(found.first)
            hits = np.flatnonzero(self.known[grams >> np.uint64(44)])
            hits = hits[np.isin(grams[hits], self.prints)]
            rows: list[list[dict]] = [[] for _ in range(j - i)]
            for at in np.split(hits, np.flatnonzero(np.diff(text[hits])) + 1) if len(hits) else []:
                k, matches = text[at[0]], []
                first, last = found.first[k], found.first[k + 1]
                for template, start in self.candidates(grams, at):
                    low = max(first, start - BAND)
                    own = self.words[template]
                    # Words missing before the text's first keep their place, so the band stays centred.
                    missing = low - (start - BAND)
                    near = np.concatenate([np.zeros(missing, np.uint64), hashed[low:min(last, start + len(own) + BAND)]])
                    matched, a, b = align(own, near)
                    if matched >= coverage * len(own):
                        low -= missing
                        matches.append((matched, matched / len(own), low + a, low + b, template))
                taken: list[tuple[int, int]] = []
                for _, share, a, b, template in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[4])):
                    if all(b <= c or a >= d for c, d in taken):
                        taken.append((a, b))
                        begin, end = int(found.start[a]), int(found.end[b - 1])
                        rows[k].append({"license": self.names[template], "coverage": share, "start": int(a - first),
                                        "end": int(b - first), "text": part[begin:end].tobytes().decode()})
            out += [sorted(r, key=lambda m: m["start"]) for r in rows]
        return out


def license_notices(text: Column, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> Column:
    """License notices in each whole text: license, coverage (share of the template's words
    matched in order), start and end word and the matched text. Null and empty texts have none.
    """
    index = TemplateIndex(templates or TEMPLATES)

    @F.arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        fields = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()),
                            ("end", pa.int32()), ("text", pa.string())])
        return pa.array(index.scan(column, coverage), pa.list_(fields))
    return scan.asNondeterministic()(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per notice found in ``docs``: doc_id, license, coverage, start, end, text."""
    return docs.select("doc_id", F.explode(license_notices(F.col("text").cast("string"))).alias("notice")).select(
        "doc_id", "notice.*")


ship_with_tasks(__name__)
