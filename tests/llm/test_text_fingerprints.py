"""Fingerprints: edit distance against the plain table, equal texts, and edits against unrelated texts."""

import random

from skymart.llm.text_fingerprints import edit_distance, fingerprint, likeness, likeness_of, with_fingerprint


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_text(rng, n):
    words = ["".join(rng.choice("abcdeéж") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    return " ".join(rng.choice(words) for _ in range(n))


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(3000):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(12))) for _ in "ab")
        assert edit_distance(a, b) == plain_distance(a, b), (a, b)
    long = "".join(rng.choice("abcd") for _ in range(128))
    assert edit_distance(long, long[5:60] + "x" + long[61:]) == plain_distance(long, long[5:60] + "x" + long[61:])


def test_edited_texts_stay_alike_and_others_do_not():
    rng = random.Random(4)
    for n in (40, 200, 1000, 9000):
        for _ in range(20):
            text, other = made_up_text(rng, n), made_up_text(rng, n)
            at = rng.randrange(len(text))
            inserted = text[:at] + "some new words " + text[at:]
            cut = text[: len(text) * 3 // 4] + other[: len(text) // 4]
            mark, near = fingerprint(text.encode()), fingerprint(inserted.encode())
            assert likeness(mark, near) == likeness(near, mark) >= 0.7
            assert likeness(mark, fingerprint(cut.encode())) >= 0.4
            assert likeness(mark, fingerprint(other.encode())) <= 0.3


def test_odd_texts():
    for text in ("", "a", "\0" * 5000, "ab" * 100_000, "é" * 63, "x" * 64, "x" * 65, "one line\n" * 3000):
        mark = fingerprint(text.encode())
        assert mark == fingerprint(text.encode()) and likeness(mark, mark) == 1.0
        assert len(mark) <= 2 * 128 + 5
    assert likeness(fingerprint(b""), fingerprint(b"a")) == 0.0
    assert likeness(None, "0::") is None


def test_table(spark):
    texts = ["", None, "a b c", "a b c", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = with_fingerprint(docs)
    assert got.columns == ["doc_id", "fingerprint"]
    marks = {r[0]: r[1] for r in got.collect()}
    assert marks[0] == marks[1] == "0::" and marks[2] == marks[3] == fingerprint(b"a b c") and len(marks) == 5
    pairs = spark.createDataFrame([(marks[2], marks[3]), (marks[2], None)], "a string, b string")
    assert [r[0] for r in pairs.select(likeness_of("a", "b")).collect()] == [1.0, None]
    assert with_fingerprint(docs.limit(0)).count() == 0
