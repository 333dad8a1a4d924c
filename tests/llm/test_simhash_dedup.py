"""Fingerprints and their groups against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from skymart.llm import simhash_dedup
from skymart.llm.simhash_dedup import fingerprint, near_duplicates, near_fingerprints, without_near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = Counter()
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), 42)
        ones.update(b for b in range(64) if h >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def test_fingerprint_matches(monkeypatch):
    rng = random.Random(5)
    texts = ["", "  \n", "One", "one TWO three", "É é a b c d", "a b c d e f g " * 50]
    texts += [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 12) for _ in range(n)) for n in range(1, 60)]
    for limit in (1 << 16, 7):
        monkeypatch.setattr(simhash_dedup, "HASHES_AT_ONCE", limit)
        for text in texts:
            assert fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def components(values, max_bits):
    values = list(values)
    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= max_bits:
                label[root(a)] = root(b)
    return {frozenset(v for v in values if root(v) == r) for r in map(root, values)}


@pytest.mark.parametrize("block", [4096, 5])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = np.random.default_rng(1)
    values = {0, -1, 1 << 62}
    for centre in rng.integers(-(2**63), 2**63 - 1, 12):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            values.add(int(centre) ^ int(np.bitwise_xor.reduce(np.int64(1) << flips)) if len(flips) else int(centre))
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    links = [(r["a"], r["b"]) for r in near_fingerprints(prints).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links)
    near = components(values, 4)
    by_value = {v: group for group in near for v in group}
    merged = {v: v for v in values}
    for _ in values:
        for a, b in links:
            merged[a] = merged[b] = min(merged[a], merged[b])
    assert all((merged[a] == merged[b]) == (by_value[a] == by_value[b]) for a in values for b in values)


def test_groups_of_documents(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    near = [*base[:150], "changed", *base[151:]]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (7, "something else here now")]
    rows += [(8, None), (2, ""), (None, " ".join(base)), (5, " ".join(base)), (None, "a b c d"), (None, "e f g h")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int")
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 2), (2, 2), (None, 3), (None, None)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["doc_id"]) == [(2, ""), (3, rows[1][1]), (7, rows[3][1])]
    assert kept.where("doc_id IS NULL").count() == 2
    assert near_duplicates(docs.limit(0)).count() == without_near_duplicates(docs.limit(0)).count() == 0
