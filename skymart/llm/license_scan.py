"""Licenses in texts: full license texts, their usual headers and short notices, with coverage and place.

Templates are cut into runs of `RUN` words. Of every `WINDOW` runs in a row only the one with the least
hash goes into an index from run to template and place (winnowing), so any stretch of a template that is
`WINDOW` + `RUN` - 1 words long has an indexed run. Runs found in a text pick candidates, and an alignment
of the template's words with the text around the runs decides. Where several templates fit the same
place, the one that explains most words of it is reported.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import map_texts, read_table, whole_text

WORD = re.compile(rb"[a-z0-9]+")
RUN, WINDOW = 3, 2

#: How far the alignment may reach beyond the place that the found runs point to, in words.
BAND = 8

#: Full license texts, one file for each, named by SPDX.
TEXTS = Path(__file__).parent / "licenses"

#: Standard notices, by the SPDX name of their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
}

#: Words that tell versions and variants of a license apart, beside numbers. A notice must have the same ones.
TELLING = frozenset(b"affero lesser library later nc nd sa noncommercial noderivatives noderivs sharealike".split())

GNU = {
    "GPL": ("General", ("1", "2", "3")),
    "LGPL": ("Lesser General", ("2.1", "3")),
    "LGPL-": ("Library General", ("2",)),
    "AGPL": ("Affero General", ("3",)),
    "GFDL": ("Free Documentation", ("1.1", "1.2", "1.3")),
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def usual_notices() -> list[tuple[str, str]]:
    """License names and the notices and file headers that stand for them."""
    found = [
        *NOTICES.items(),
        ("MIT", "Licensed under the MIT License"),
        ("ISC", "Licensed under the ISC License"),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
        ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
        ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
         "in compliance with the License. You may obtain a copy of the License at"),
        ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
         "MPL was not distributed with this file, You can obtain one at"),
    ]
    for short, (kind, versions) in GNU.items():
        for version in versions:
            name = f"{short.rstrip('-')}-{version if '.' in version else version + '.0'}"
            called = f"GNU {kind} {'License' if short == 'GFDL' else 'Public License'}"
            header = f"is free software; you can redistribute it and/or modify it under the terms of the {called}"
            for text in (f"licensed under the {called}, version {version}", f"licensed under the {called} v{version}"):
                found += [(f"{name}-only", text), (f"{name}-or-later", f"{text} or later")]
                found.append((f"{name}-or-later", f"{text} or any later version"))
            found += [
                (f"{name}-only", f"{header} version {version} as published by the Free Software Foundation"),
                (f"{name}-only", f"{header} as published by the Free Software Foundation, version {version} of the License"),
                (f"{name}-or-later", f"{header} as published by the Free Software Foundation; either version {version} "
                 "of the License, or (at your option) any later version"),
            ]
    for short, kind in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            found += [
                (f"CC-{short}-{version}", f"Licensed under CC {short} {version}"),
                (f"CC-{short}-{version}", f"licensed under a Creative Commons {kind} {version} {scope} License"),
            ]
    return found


def license_texts() -> list[tuple[str, str]]:
    """License names and their full texts, without places to fill in."""
    return [(path.stem, re.sub(r"<[^<>]*>", " ", path.read_text("utf-8"))) for path in sorted(TEXTS.glob("*.txt"))]


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.lower().encode())


def winnowed(words: list[bytes]) -> dict[int, tuple[bytes, ...]]:
    """The indexed runs of a template by their places."""
    runs = [tuple(words[i : i + RUN]) for i in range(max(1, len(words) - RUN + 1))]
    ranks = [(xxhash.xxh64_intdigest(b" ".join(run)), i) for i, run in enumerate(runs)]
    picked = {min(ranks[i : i + WINDOW])[1] for i in range(max(1, len(ranks) - WINDOW + 1))}
    return {i: runs[i] for i in picked}


def _common(template: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """The most template words found in order, and the earliest end of a stretch that has them.

    The bits of one number hold a row of the usual table for longest common subsequences (Hyyrö 2004);
    the sum runs over its top bit when one more word is found.
    """
    masks: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(template):
        masks[word] |= 1 << i
    full = (1 << len(template)) - 1
    row, matched, end = full, 0, 0
    for at, word in enumerate(words, 1):
        if hits := row & masks.get(word, 0):
            total = row + hits
            if total > full:
                matched, end = matched + 1, at
            row = (total | (row - hits)) & full
    return matched, end


def align(
    template: list[bytes], words: list[bytes], low: int, high: int | None = None, after: int = 0
) -> tuple[int, int, int]:
    """The most template words found in order near places `low` to `high`: their number, the first place and the end.

    Of equally good alignments, the one with the earliest last and then the latest first word is taken.
    """
    begin = max(after, low - BAND)
    near = words[begin : max(begin, (low if high is None else high) + len(template) + BAND)]
    matched, end = _common(template, near)
    back = _common(template[::-1], near[:end][::-1])[1]
    return matched, begin + end - back, begin + end


def telling(words: list[bytes]) -> list[bytes]:
    return [word for word in words if word in TELLING or word.strip(b"v").isdigit()]


def like(words: list[bytes], template: list[bytes]) -> bool:
    """Whether a stretch of text uses the telling words about as often as a full license text does.

    Licenses that share most of their wording differ in these, so a text without a template of its own is
    not taken for a relative.
    """
    found, expected = Counter(words), Counter(template)
    return all(max(found[w], expected[w]) < 4 or 2 * min(found[w], expected[w]) >= max(found[w], expected[w]) for w in TELLING)


class LicenseIndex:
    """Templates by their winnowed runs. It holds only the templates, so it is small and goes to every task.

    Notices must agree in the words that tell versions and variants apart. Full texts must have about as many
    of each.
    """

    def __init__(
        self,
        notices: Mapping[str, str] | Iterable[tuple[str, str]],
        coverage: float,
        texts: Iterable[tuple[str, str]] = (),
    ):
        pairs = list(notices.items() if isinstance(notices, Mapping) else notices)
        self.notices = len(pairs)
        self.templates = [(name, words_of(text)) for name, text in [*pairs, *texts]]
        self.coverage = coverage

    @cached_property
    def runs(self) -> list[dict[int, tuple[bytes, ...]]]:
        return [winnowed(words) for _, words in self.templates]

    @cached_property
    def places(self) -> dict[tuple[bytes, ...], list[tuple[int, int]]]:
        found = defaultdict(list)
        for number, runs in enumerate(self.runs):
            for place, run in runs.items():
                found[run].append((number, place))
        return dict(found)

    def candidates(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Templates, and the least and greatest place where the runs found in the text let them begin.

        With a fifth of the words lost, each in up to `RUN` runs, a tenth of the indexed runs is left.
        """
        places, begins = self.places, defaultdict(list)
        for at, run in enumerate(zip(*(words[k:] for k in range(RUN)))):
            for number, place in places.get(run, ()):
                begins[number].append(at - place)
        found = []
        for number, starts in begins.items():
            least, reach = len(self.runs[number]) / 10, len(self.templates[number][1]) // 2
            if len(starts) < least:
                continue
            starts.sort()
            first = 0
            for i in range(1, len(starts) + 1):
                if i == len(starts) or starts[i] - starts[first] > reach:
                    if i - first >= least / 2:  # a stretch may be cut in two here
                        found.append((number, starts[first], starts[i - 1]))
                    first = i
        return found

    def scan(self, text: bytes) -> tuple[list[dict]]:
        """Licenses with at least the wanted coverage; of those that overlap, the one that fits best."""
        low = text.lower()
        words = WORD.findall(low)
        found = set()
        for number, least, most in self.candidates(words):
            name, template = self.templates[number]
            end = 0
            while True:  # copies may follow each other closely
                matched, first, end = align(template, words, least, most, end)
                if matched < max(1, self.coverage * len(template)):
                    break
                near = words[first:end]
                if like(near, template) if number >= self.notices else telling(near) == telling(template):
                    found.add((len(template) - 2 * matched, name, first, end, matched / len(template)))
        kept: list[tuple[int, int, str, float]] = []  # by place, without overlaps
        for _, name, first, end, coverage in sorted(found):
            place = bisect(kept, (first,))
            if (place == 0 or kept[place - 1][1] <= first) and (place == len(kept) or end <= kept[place][0]):
                kept.insert(place, (first, end, name, coverage))
        if not kept:
            return ([],)
        spans, licenses, byte, points = [m.span() for m in WORD.finditer(low)], [], 0, 0
        for first, end, name, coverage in kept:
            start, stop = spans[first][0], spans[end - 1][1]
            points += len(text[byte:start].decode())
            size, byte = len(text[start:stop].decode()), stop
            licenses.append(dict(license=name, coverage=coverage, start=points, stop=points + size))
            points += size
        return (licenses,)


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: Mapping[str, str] | None = None,
    coverage: float = 0.8,
) -> DataFrame:
    """One row per row of `docs`: `doc_id` and `licenses`, each with its coverage and span in code points.

    A license counts when at least `coverage` of a template's words are found in order. Templates are the full
    license texts, their headers and usual notices, or only `notices` when given. A null text has none. Repeated rows get equal results, and an empty table gives an empty result.
    """
    index = LicenseIndex(notices, coverage) if notices else LicenseIndex(usual_notices(), coverage, license_texts())
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    kind = "array<struct<license: string, coverage: double, start: bigint, stop: bigint>>"
    return map_texts(rows, index.scan, f"licenses {kind}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named or given in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
