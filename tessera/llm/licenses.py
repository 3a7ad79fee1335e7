"""Finds license notices in texts by patience alignment with known notices.

Words are lower-cased and freed of punctuation. Where words of a notice stand close together, that
stretch is aligned with the notice: words that occur once in both are anchors, the longest run of
anchors in the same order holds, and the gaps between them are aligned in the same way. Coverage is
the share of the notice's words that found their place; those of the license's name and version must
all be there, side by side. Of notices found at overlapping places, the
one with the most words in place, less those missing, is kept. Null and blank texts hold none.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.session import table

#: Names of licenses as notices give them, by license.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPL-3.0", "AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0"],
    "Artistic-1.0": ["Artistic License", "Artistic-1.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "New BSD", "Modified BSD"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "BSL-1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0", "CC0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, version 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL-2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2", "GFDL-1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3", "GFDL-1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL-2.0", "GPLv2", "GPL-2.0-only", "GPL-2.0-or-later"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL-3.0", "GPLv3", "GPL-3.0-only", "GPL-3.0-or-later"],
    "ISC": ["ISC"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1", "LGPLv2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPL-3.0", "LGPLv3", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "MIT": ["MIT", "Expat"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["Zlib", "zlib/libpng"],
}
for _kind, _words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", f"CC-{_kind}-{_version}", f"Creative Commons {_words} {_version}"]
#: Sentences around a name.
SENTENCES = ["Licensed under {}.", "Licensed under the {}.", "Released under the {} License.", "Distributed under the terms of the {}.",
             "This work is licensed under the {}.", "This work is subject to the terms of the {}.", "SPDX-License-Identifier: {}"]
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software "
        "Foundation, either version {} of the License, or (at your option) any later version.")
#: Usual file headers and short texts: license, words that must stand together, text.
HEADERS = [
    ("Apache-2.0", "Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
     "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
     "the above copyright notice and this permission notice appear in all copies."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3", "GNU Affero General Public License Version 3, 19 November 2007"),
    *[(f"{short}-{version}{'' if '.' in version else '.0'}", f"{name} as published", _GNU.format(name, version))
      for short, name, versions in (("GPL", "GNU General Public License", "2 3"), ("LGPL", "GNU Lesser General Public License", "2.1 3"),
                                    ("AGPL", "GNU Affero General Public License", "3")) for version in versions.split()],
]
#: Whole texts that differ little from those of other licenses, by the title that tells them apart.
TITLES = {f"{short}-{version}": f"GNU {kind}General Public License Version {version.removesuffix('.0')}"
          for short, kind, version in (("GPL", "", "1.0"), ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"))}


@cache
def known_notices() -> list[tuple[str, str, str]]:
    """License, words that must stand together, and text of each known notice: sentences, file headers and whole texts."""
    sentences = [(license, name, s.format(name)) for license, names in NAMES.items() for name in names for s in SENTENCES]
    texts = [(f.stem, TITLES.get(f.stem, ""), f.read_text()) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    return [*sentences, *HEADERS, *texts]


COVERAGE = 0.8
#: Words of a notice this far apart in a text still belong together.
GAP = 6
EDGES = ".,;:!?\"'()[]<>*&%$#"


def words_of(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


def align(a: list[str], b: list[str], at: int = 0, bt: int = 0) -> list[tuple[int, int]]:
    """Places of equal words in both lists, rising in both."""
    head = tail = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    if head or tail:
        ends = len(a) - tail, len(b) - tail
        return [*((at + i, bt + i) for i in range(head)), *align(a[head:ends[0]], b[head:ends[1]], at + head, bt + head),
                *((at + ends[0] + i, bt + ends[1] + i) for i in range(tail))]
    once = {w for w, n in Counter(a).items() if n == 1} & {w for w, n in Counter(b).items() if n == 1}
    place = {w: i for i, w in enumerate(b) if w in once}
    pairs = [(i, place[w]) for i, w in enumerate(a) if w in once]
    # Longest rising run: tails[k] is the lowest end of a run of k + 1 anchors.
    tails, ends, back = [], [], {}
    for k, (_, j) in enumerate(pairs):
        n = bisect_left(tails, j)
        tails[n:n + 1], ends[n:n + 1] = [j], [k]
        back[k] = ends[n - 1] if n else None
    run, k = [], ends[-1] if ends else None
    while k is not None:
        run.append(pairs[k])
        k = back[k]
    out, i, j = [], 0, 0
    if not run:
        return []
    for x, y in run[::-1]:
        out += [*align(a[i:x], b[j:y], at + i, bt + j), (at + x, bt + y)]
        i, j = x + 1, y + 1
    return out + align(a[i:], b[j:], at + i, bt + j)


class Notices:
    """Known notices, ready to look for."""

    def __init__(self, notices: list[tuple[str, str, str]], coverage: float):
        self.known = []
        for license, name, text in notices:
            notice, name = [w for w in words_of(text) if w], words_of(name)
            at = next(i for i in range(len(notice)) if notice[i:i + len(name)] == name)
            self.known.append((license, notice, frozenset(notice), frozenset(name), range(at, at + len(name))))
        self.coverage = coverage

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, coverage, first word and end, by place."""
        # Comment marks and other words without letters or digits do not part a notice.
        every = words_of(text)
        at = [i for i, w in enumerate(every) if w.strip("/-=")]
        words = [every[i] for i in at]
        present, found = set(words), []
        for license, notice, own, name, named in self.known:
            if not name <= present or len(own & present) < self.coverage * len(own):
                continue
            places = [i for i, w in enumerate(words) if w in own]
            cuts = [0, *(k for k in range(1, len(places)) if places[k] - places[k - 1] > GAP), len(places)]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                # Common words may lead far away from the notice: long stretches are aligned piece by piece.
                for start in range(lo, hi, max(1, len(notice) // 2)):
                    if min(hi, start + len(notice) * 3 // 2) - start < self.coverage * len(notice):
                        continue
                    first = places[start]
                    last = places[min(hi, start + len(notice) * 3 // 2) - 1] + 1
                    pairs = align(words[first:last], notice)
                    # The name and version must be there whole, with no other word inside.
                    of_name = [i for i, j in pairs if j in named]
                    if len(pairs) >= self.coverage * len(notice) and len(of_name) == len(named) and (not named or of_name[-1] - of_name[0] < len(named)):
                        found.append((2 * len(pairs) - len(notice), len(pairs) / len(notice), license, at[first + pairs[0][0]], at[first + pairs[-1][0]] + 1))
        kept = []
        for _, share, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[4] - f[3], f[2])):
            if all(end <= s or e <= start for _, _, s, e in kept):
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda f: f[2])


def find_notices(docs: DataFrame, notices: list[tuple[str, str, str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Columns doc_id, license, coverage, first_word and end_word: one row for each notice in a document."""
    kind = dict(docs.dtypes)["doc_id"]
    notices = known_notices() if notices is None else notices

    def scan(batches):
        known = Notices(notices, coverage)
        for b in batches:
            texts = b.column("text").to_pylist()
            rows = [(i, *f) for i, text in enumerate(texts) if text for f in known.find(text)]
            cols = list(zip(*rows, strict=True)) or [[]] * 5
            ids = b.column("doc_id").take(pa.array(cols[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cols[1], pa.string()), pa.array(cols[2], pa.float64()),
                                              pa.array(cols[3], pa.int64()), pa.array(cols[4], pa.int64())],
                                             ["doc_id", "license", "coverage", "first_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, license string, coverage double, first_word long, end_word long")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the documents."""
    return find_notices(table(spark, root, "documents"))
