"""Packing against its constraints and the least possible number of sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart.llm import packing
from skymart.llm.packing import pack, pack_texts, plan_sequences, token_pieces
from skymart.llm.tokens import WordEncoder, vocabulary


@pytest.mark.parametrize("size, n", [(64, 0), (64, 1), (64, 5000), (300, 2000)])
def test_plan_holds_every_piece_once(size, n):
    rng = np.random.default_rng(n)
    lengths = np.minimum(rng.lognormal(np.log(size / 4), 0.9, n).astype(int) + 1, size)
    histogram = np.bincount(lengths, minlength=size + 1)
    plan = plan_sequences(histogram)
    held = np.zeros(size + 1, int)
    for content, count in plan:
        assert sum(content) <= size
        np.add.at(held, list(content), count)
    assert (held == histogram).all()
    needed = max(-(-int(lengths.sum()) // size), int((lengths > size / 2).sum())) if n else 0
    assert sum(count for _, count in plan) <= needed * 1.01 + 1


def test_encoder_gives_the_tokenizers_ids():
    texts = ["The quick, brown fox.", "", "É́ it's <|endoftext|> <|EndOfText|> x", "a b  c…. 12,5 don't.", "ΟΔΟΣ. ß", "…, ."]
    encoder = WordEncoder(vocabulary())
    for text in [*texts, *texts]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids


def test_documents_are_packed_whole(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["tree", "river", "stone", "a"]) for _ in range(rng.randrange(90))) for _ in range(200)]
    texts += ["", None, "long " * 1000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = token_pieces(docs.repartition(4), max_tokens=64)
    got = pack(pieces, 64).collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) // 4 and r["start"] == 64 * r["piece"]
        ids[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encode = WordEncoder(vocabulary()).tokenizer.encode
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*encode(text or "", add_special_tokens=False).ids, 0]
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(len(v) for v in ids.values()) // 4
    assert len(sequences) <= total / 64 * 1.02 + 1
    assert pack(pieces.limit(0), 64).count() == 0


def test_checksum_is_of_the_ids(spark):
    docs = spark.createDataFrame([(None, "tree"), (1, None)], "doc_id long, text string")
    raw = {r["doc_id"]: zlib.crc32(r["ids"]) for r in token_pieces(docs).select("doc_id", F.col("ids")).collect()}
    assert {r["doc_id"]: r["ids_crc32"] for r in pack_texts(docs).collect()} == raw


def test_no_task_needs_two_python_workers(spark, monkeypatch):
    plans, store = [], packing.stored

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(packing, "stored", stored)
    docs = spark.createDataFrame([(1, "tree")], "doc_id long, text string")
    assert pack_texts(docs).count() == 1
    assert plans and max(plan.count("MapInArrow") for plan in plans) == 1
