"""License notices in made-up texts."""

import random
import re
import time

import pytest

from skymart.llm.license_scan import NOTICES, LicenseIndex, align, find_licenses, license_texts, usual_notices


@pytest.fixture(scope="module")
def standard():
    return LicenseIndex(usual_notices(), 0.8, license_texts())


def test_every_notice_is_found_where_it_stands(spark):
    rows = [(i, f"é ünder the\n{notice}. End", "x") for i, notice in enumerate(NOTICES.values())]
    rows += [(50, None, "x"), (51, "the and of under the", "x"), (None, "Licensed under", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(docs).collect()}
    for i, (name, notice) in enumerate(NOTICES.items()):
        found = next(x for x in got[i] if x["license"] == name)
        assert found["coverage"] == 1.0
        assert rows[i][1][found["start"] : found["stop"]] == notice
    assert got[50] == got[51] == got[None] == []
    assert find_licenses(docs.limit(0)).count() == 0


def test_changed_notices_have_partial_coverage():
    index = LicenseIndex(NOTICES, 0.8)
    text = "licensed, under the APACHE software license * version 2.0; twice: Licensed under the Apache License, Version 2.0"
    found = index.scan(text.encode())[0]
    assert [f["license"] for f in found] == ["Apache-2.0", "Apache-2.0"]
    assert text[found[1]["start"] : found[1]["stop"]] == NOTICES["Apache-2.0"]


def test_alignment_counts_words_in_order():
    template = [b"a", b"b", b"c", b"d"]
    assert align(template, [b"x", b"a", b"b", b"x", b"d"], 1) == (3, 1, 5)
    assert align(template, [b"d", b"c"], 0)[0] == 1


def test_full_license_texts_are_told_apart(standard):
    for name, text in license_texts():
        found = standard.scan(f"Some words before.\n{text}\nAnd some after.".encode())[0]
        assert [f["license"] for f in found] == [name]
        assert found[0]["coverage"] == 1.0 and found[0]["stop"] - found[0]["start"] > 0.9 * len(text.strip())


@pytest.mark.parametrize(
    "text, name",
    [
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
         "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
         "option) any later version.", "GPL-3.0-or-later"),
        ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
         "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
         "(at your option) any later version.", "LGPL-2.1-or-later"),
    ],
)
def test_file_headers_are_found(standard, text, name):
    assert [f["license"] for f in standard.scan(text.encode())[0]] == [name]


@pytest.mark.parametrize(
    "text, names",
    [
        ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0-only"]),
        ("Licensed under CC BY 4.0. Licensed under CC BY 4.0", ["CC-BY-4.0", "CC-BY-4.0"]),
        ("Licensed under CC BY-NC-ND 3.0", ["CC-BY-NC-ND-3.0"]),
        ("This work is licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0-only"]),
    ],
)
def test_versions_and_variants_are_told_apart(standard, text, names):
    assert [f["license"] for f in standard.scan(text.encode())[0]] == names
    few = LicenseIndex(NOTICES, 0.8).scan(text.encode())[0]
    assert {f["license"] for f in few} <= set(names)


def test_texts_without_a_template_are_not_given_a_relatives_name(standard):
    """Texts of two relatives, made from the stored ones by their telling words."""
    texts = dict(license_texts())
    affero = re.sub(r"GNU\s+General Public", "GNU Affero General Public", texts["GPL-3.0-only"], flags=re.I)
    attribution = re.sub(r"[- ]?Share-?Alike", "", texts["CC-BY-SA-4.0"], flags=re.I)
    for text, relative in ((affero, "GPL-3.0-only"), (attribution, "CC-BY-SA-4.0")):
        assert relative not in {f["license"] for f in standard.scan(text.encode())[0]}


def plain_common(template, words):
    row = [0] * (len(words) + 1)
    for a in template:
        last = row
        row = [0]
        for i, b in enumerate(words):
            row.append(last[i] + 1 if a == b else max(row[i], last[i + 1]))
    return row[-1]


def test_alignment_finds_as_many_words_as_the_plain_table():
    rng = random.Random(2)
    for _ in range(300):
        template, words = ([b"%d" % rng.randrange(6) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        matched, first, end = align(template, words, 0, len(words))
        assert matched == plain_common(template, words) == plain_common(template, words[first:end])


def test_many_notices_take_time_in_proportion(standard):
    notice = "é Released under the MIT License. "
    start = time.monotonic()
    found = standard.scan((notice * 30_000).encode())[0]
    assert time.monotonic() - start < 30
    assert len(found) == 30_000 and [found[-1]["start"], found[-1]["stop"]] == [29_999 * len(notice) + 2, 30_000 * len(notice) - 2]
