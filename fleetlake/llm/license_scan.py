"""Find licence notices in documents by patience alignment with templates.

Words that stand once in the text and once in the template are anchors. Their
longest increasing run is kept, and the gaps between kept anchors are aligned in
the same way. Coverage is the share of the template's words that were aligned.
Templates are short notices, the headers that licences advise, and full texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9]+")
COVERAGE = 0.8
RUN = 4  # words in a row that a long wording is recognised by
GAP = 10  # foreign words that may stand between two words of a notice
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


class Template(NamedTuple):
    """``key`` is a word that a short notice must hold, since the rest could
    name another licence. Long wordings do without."""

    license: str
    key: str
    text: str


def _gnu(license: str, name: str, version: str) -> list[Template]:
    """A short notice, and the headers with and without later versions."""
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    return [Template(license, "gnu", text) for text in (
        f"This work is licensed under the GNU {name}, version {version}.",
        f"{free} version {version} as published by the Free Software Foundation.",
        f"{free} as published by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version.")]


def _creative_commons(code: str, name: str) -> list[Template]:
    license, key = f"CC-{code}-4.0", "cc" if code == "BY" else code.split("-")[-1].lower()
    return [Template(license, key, f"Licensed under CC {code} 4.0."),
            Template(license, "creative", f"This work is licensed under a Creative Commons {name} 4.0 International License.")]


# Near relatives are listed too: the better fit decides between them.
TEMPLATES = [
    Template("MIT", "mit", "Released under the MIT License."),
    Template("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", "", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
             "except in compliance with the License. You may obtain a copy of the License at "
             "http://www.apache.org/licenses/LICENSE-2.0"),
    *_gnu("GPL-2.0", "General Public License", "2"),
    *_gnu("GPL-3.0", "General Public License", "3"),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3"),
    *_gnu("AGPL-3.0", "Affero General Public License", "3"),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("BSD-2-Clause", "bsd", "Released under the 2-Clause BSD License."),
    Template("BSD-3-Clause", "bsd", "Released under the 3-Clause BSD License."),
    Template("MPL-2.0", "mozilla", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    Template("MPL-2.0", "", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
             "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *[Template(path.stem, "", path.read_text(encoding="utf-8"))
      for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))],
]


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of (text place, template place) that rises in both; the
    pairs come sorted by text place."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for i, (_, place) in enumerate(pairs):
        k = bisect_left(tops, place)
        back.append(piles[k - 1] if k else -1)
        tops[k:k + 1], piles[k:k + 1] = [place], [i]
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = back[i]
    return run[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned places of two word lists, by text place."""
    aligned, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        counts, own = Counter(text[a:b]), Counter(template[c:d])
        places = {template[k]: k for k in range(c, d)}
        anchors = _increasing([(i, places[text[i]]) for i in range(a, b)
                               if counts[text[i]] == 1 and own.get(text[i]) == 1])
        for i, k in anchors:
            aligned.append((i, k))
            gaps.append((a, i, c, k))
            a, c = i + 1, k + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(aligned)


@cache
def _prepared(templates: tuple[Template, ...]) -> tuple[list[list[str]], dict, dict]:
    """The words of each template, and where to start an alignment: template and
    place by key word, and by run of words that stands once in the template."""
    own = [WORD.findall(t.text.lower()) for t in templates]
    keys, runs = defaultdict(list), defaultdict(list)
    for n, (t, words) in enumerate(zip(templates, own)):
        if t.key:
            keys[t.key].append((n, words.index(t.key)))
            continue
        every = list(zip(*(words[j:] for j in range(RUN))))
        counts = Counter(every)
        for k, run in enumerate(every):
            if counts[run] == 1:
                runs[run].append((n, k))
    return own, dict(keys), dict(runs)


def _grow(text: list[str], at: int, end: int, template: list[str], step: int) -> list[tuple[int, int]]:
    """Distances from ``at`` of aligned words, in the text and in the template,
    in the direction of ``step``.

    The part of the text that is looked at grows until its last words match no
    more, at most to ``end``. What stands behind a wide gap is not of the notice.
    """
    size = 2 * len(template) + GAP
    while template:
        part = text[at + 1:min(at + 1 + size, end)] if step > 0 else text[max(at - size, end):at][::-1]
        run, a, c = [], 0, 0
        for i, k in align(part, template):
            if i + 1 - a > 2 * (k + 1 - c) + GAP:
                break
            a, c = i + 1, k + 1
            run.append((a, c))
        if len(part) < size or a < size - GAP:
            return run
        size *= 2
    return []


def _starts(words: list[str], templates: list[Template]) -> dict[int, list[tuple[int, int, int, int]]]:
    """By template: text place, template place, and the part of the text in which
    the notice lies. A run that comes again belongs to another copy.

    A long text of which COVERAGE is left has far more runs in common with the
    template than one for each 20 words; with fewer, or
    with too few of the template's words anywhere, it is not aligned.
    """
    own, keys, runs = _prepared(tuple(templates))
    starts = defaultdict(list)
    for i, w in enumerate(words):
        if w in keys:
            for n, k in keys[w]:
                starts[n].append((i, k, 0, len(words)))
    places = defaultdict(lambda: defaultdict(list))
    for i, run in enumerate(zip(*(words[j:] for j in range(RUN)))):
        if run in runs:
            for n, k in runs[run]:
                places[n][k].append(i)
    for n, by_place in places.items():
        if len(by_place) > len(own[n]) // 20 and (Counter(own[n]) & Counter(words)).total() >= COVERAGE * len(own[n]):
            starts[n] = sorted((i, k, before + 1, after) for k, at in by_place.items()
                               for before, i, after in zip([-1, *at], at, [*at[1:], len(words)]))
    return starts


def scan(text: str | None, templates: list[Template]) -> list[tuple[str, float, int, int]]:
    """Notices in a text as (license, coverage, first word, word after the last).

    Alignment starts at every place of a key word or common run of words, so a
    notice that stands several times in a text is found every time. Of notices
    that overlap, the one with more aligned words counts, then the better covered.
    """
    words = WORD.findall((text or "").lower())
    found = []
    for n, starts in _starts(words, templates).items():
        own = _prepared(tuple(templates))[0][n]
        known: set[tuple[int, int]] = set()
        for at, k, first, end in starts:
            if (at, k) in known:
                continue
            left = _grow(words, at, first, own[:k][::-1], -1)
            right = _grow(words, at, end, own[k + 1:], 1)
            known.update((at - i, k - j) for i, j in left)
            known.update((at + i, k + j) for i, j in right)
            aligned = len(left) + 1 + len(right)
            if aligned / len(own) >= COVERAGE:
                start, stop = at - (left[-1][0] if left else 0), at + (right[-1][0] if right else 0) + 1
                found.append((aligned, templates[n].license, aligned / len(own), start, stop))
    kept, taken = [], bytearray(len(words))
    for _, name, coverage, start, end in sorted(found, key=lambda f: (-f[0], -f[2], f[3], f[1])):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            kept.append((name, coverage, start, end))
    return sorted(kept, key=lambda k: k[2])


def licenses(text: Column, templates: list[Template] = TEMPLATES) -> Column:
    """The notices of every text, in order; null and empty texts have none."""
    @F.pandas_udf(FOUND)
    def notices(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "start", "end")
        return pd.Series([[dict(zip(names, f)) for f in scan(t, templates)] for t in texts], dtype=object)

    return notices(text)
