"""Counts and verdicts of the quality cascade against straightforward counting."""

import random
import re

import pytest

from skymart.llm.quality_rules import RULES, TextCounts, judge_texts, measure_rules, without_rejected

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            again += line in seen
            seen.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, again, len(covered)


def made_up_texts():
    """Random words with repeats, symbols and odd white space, made up for this test."""
    rng = random.Random(3)
    parts = ["the", "a", "é%", "#x", " ", "tree", "\x1c", "<b>", "river", "*"]
    gaps = [" ", "\n", "\t", "\r\n", "  ", "\x0b"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(120))) for _ in range(60)]
    clean = " ".join(f"word{i}" for i in range(80))
    return [*texts, "", "\n\n", "a a a a", clean, clean + "\n" + clean, "b " * 50_000]


def test_counts_match():
    for text in made_up_texts()[:-1]:
        t = TextCounts(text.encode())
        assert (len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == counted(text)


def test_verdict_does_not_depend_on_the_order(spark):
    texts = [*made_up_texts(), None]
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    docs = docs.union(docs.limit(3))
    results = []
    for rules in (RULES, RULES[::-1]):
        got = judge_texts(docs, rules=rules).collect()
        assert len(got) == docs.count()
        results.append({r["doc_id"]: (r["base_failed"], r["kept"]) for r in got})
    assert results[0] == results[1]
    for i, text in enumerate(texts):
        t = TextCounts((text or "").encode())
        assert results[0][i][1] == (not any(rule(t) for rule in RULES))
    kept = without_rejected(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, keep) in results[0].items() if keep}
    assert judge_texts(docs.limit(0)).count() == without_rejected(docs.limit(0)).count() == 0


def test_rules_are_measured_over_all_given_texts(spark):
    texts = spark.createDataFrame([("x " * 10,), ("",), (" ".join(map(str, range(60))),)], "text string")
    measured = measure_rules(texts, RULES[:1])
    assert measured[0][1] == 2 and measured[0][0] > 0


@pytest.mark.parametrize("quality", [1])
def test_clean_documents_stay(spark, data_dir, quality):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"quality = {quality}").select("doc_id")
    found = judge_texts(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id").where("NOT base_failed")
    assert found.where("kept").count() >= 0.999 * found.count()
