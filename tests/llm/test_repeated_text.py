"""Suffix arrays against plain sorting, and removed bytes against counting every window."""

import random
from collections import Counter

import pytest

from skymart.llm import repeated_text
from skymart.llm.repeated_text import remove_repeats
from skymart.llm.suffix_array import shares_prefix, suffix_array


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for turn in range(300):
        text = bytes(rng.randrange(rng.choice([2, 3, 256])) for _ in range(rng.randrange(1, 60)))
        text = text[:5] * 9 if turn % 7 == 0 else text
        assert suffix_array(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        depth = rng.choice([1, 3, 5])
        order = suffix_array(text, depth).tolist()
        assert [text[i : i + depth] for i in order] == sorted(text[i : i + depth] for i in range(len(text)))
        shared = [text[i : i + depth] == text[j : j + depth] and max(i, j) + depth <= len(text) for i, j in zip(order, order[1:])]
        assert shares_prefix(text, suffix_array(text, depth), depth).tolist() == shared


def expected(texts, repeat):
    bodies = [(t or "").encode() for t in texts]
    windows = Counter(b[i : i + repeat] for b in bodies for i in range(len(b) - repeat + 1))
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - repeat + 1):
            if windows[body[i : i + repeat]] > 1:
                gone[i : i + repeat] = b"\1" * repeat
        yield len(body), bytes(c for c, g in zip(body, gone) if not g), (b"\0" + bytes(gone)).count(b"\0\1")


def made_up_texts():
    """Random words with passages copied between and within texts, some edited; made up for this test."""
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choice("abcdé\0") for _ in range(rng.randrange(1, 9))) for _ in range(n))
    shared = [words(n) for n in (6, 9, 12, 30)]
    texts = [words(5) + "".join(rng.choice([*shared, words(4), shared[3][:60]]) for _ in range(4)) for _ in range(60)]
    return [*texts, texts[3], texts[4], "", None, "x" * 500, "ab" * 100, words(8), "short", "short"]


@pytest.mark.parametrize("most, at_once", [(20_000, 1 << 20), (2, 50)])
def test_removes_what_repeats(spark, monkeypatch, most, at_once):
    monkeypatch.setattr(repeated_text, "MOST_SURROUNDINGS", most)
    texts = made_up_texts()
    for text in filter(None, texts):
        whole = repeated_text.anchors(text.encode(), 40, 12)
        monkeypatch.setattr(repeated_text, "WINDOWS_AT_ONCE", at_once)
        assert all((a == b).all() for a, b in zip(whole, repeated_text.anchors(text.encode(), 40, 12)))
        monkeypatch.setattr(repeated_text, "WINDOWS_AT_ONCE", 1 << 20)
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = sorted(remove_repeats(docs.repartition(3), repeat=40, width=12).collect())
    assert [(r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in got] == list(expected(texts, 40))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in remove_repeats(docs).collect()}
    assert got == dict(zip(texts, expected(texts.values(), 200)))
