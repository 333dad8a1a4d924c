"""Runs of repeating words against a search over all periods and places."""

import random

from skymart.llm.periodic_runs import LEAST_REPEATS, LEAST_WORDS, Run, find_runs, periodic_runs, strongest


def plain_runs(words):
    """Every maximal repeating stretch, keeping the smallest period of each."""
    found = {}
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.setdefault((start, stop + period - start), Run(start, stop + period - start, period))
            start = stop + 1
    return set(found.values())


def made_up_words(rng):
    """Random words with repeated stretches and stretches within them, made up for this test."""
    words = []
    while len(words) < rng.randrange(1, 160):
        part = [rng.choice("ab"[: rng.randrange(1, 3)] + "cdefg") for _ in range(rng.randrange(1, 7))]
        part = (part * rng.randrange(1, 7) + [rng.choice("abc")] * rng.randrange(3)) * rng.randrange(1, 6)
        words += part[: rng.randrange(1, len(part) + 1)]
    return [w.encode() for w in words]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    several = 0
    for _ in range(3000):
        words = made_up_words(rng)
        runs = [*find_runs(words)]
        assert len(runs) == len(set(runs)) and set(runs) == plain_runs(words), words
        several += len(runs) > 1
    assert several > 500


def test_short_alphabet():
    for n in range(15):
        for bits in range(2**n):
            words = [b"ab"[bits >> i & 1 :][:1] for i in range(n)]
            assert set(find_runs(words)) == plain_runs(words)


def test_long_repetitive_texts():
    """Texts in which almost every word ends many repeats."""
    assert [*find_runs([b"a"] * 300_000)] == [Run(0, 300_000, 1)]
    words = ([b"a"] * 30_000 + [b"b"]) * 5
    runs = set(find_runs(words))
    assert runs == {Run(0, len(words), 30_001), *(Run(i * 30_001, 30_000, 1) for i in range(5))}


def test_ties_go_to_the_first_and_shortest():
    assert strongest([Run(4, 8, 2), Run(0, 12, 3), Run(0, 8, 2)]) == Run(0, 8, 2)
    assert strongest([Run(0, 4 * 10**15, 10**15), Run(9, 4 * 10**15 + 1, 10**15)]).start == 9
    assert strongest([]) is None


def test_texts(spark):
    texts = ["so it goes " * 4 + "on", "a a a a a", "", None, "x " * 7, "x " * 7]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    assert got[0]["collapsed"] == "so it goes on" and [tuple(r) for r in got[0]["runs"]] == [(0, 12, 3)]
    assert got[1]["collapsed"] == "a a a a a" and got[1]["strongest"] is None
    assert got[2]["collapsed"] == got[3]["collapsed"] == "" and got[3]["runs"] == []
    assert got[4]["collapsed"] == got[5]["collapsed"] == "x" and tuple(got[4]["strongest"]) == (0, 7, 1)
    assert periodic_runs(docs.limit(0)).count() == 0
