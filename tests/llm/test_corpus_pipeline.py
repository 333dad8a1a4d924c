"""The stages of the corpus pipeline one after another, on documents made up for this test."""

import random

import corpus_pipeline
from skymart.llm.common import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
KEY = "q7Zt4Lm9Xv2Rb8Wk"


def prose(seed, n=120):
    """Clean text of `n` words that shares no phrases with other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(n)) + "."


def write_documents(spark, tmp_path, rows):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return docs


def test_each_stage_takes_effect(spark, tmp_path):
    near = prose(3).split()
    secret = f"{prose(5)} password = {KEY} {prose(6)}"
    rows = [(1, prose(1)), (2, prose(2)), (3, " ".join(near)), (4, " ".join([*near, "end"])), (5, secret)]
    rows += [(6, prose(1).upper()), (7, None), (8, ""), (9, "too short"), (10, "over and over " * 60), (2, prose(2))]
    docs, kept = write_documents(spark, tmp_path, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, str(tmp_path)), name)
        if name != "packing":
            assert docs.columns == columns
            kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    packed = docs.collect()
    assert set(kept["quality_rules"]) == {1, 2, 3, 4, 5, 6}
    assert set(kept["exact_dedup"]) == {2, 3, 4, 5, 6}
    assert {2, 5, 6} <= set(kept["near_dedup"]) and 3 in kept["near_dedup"]
    assert KEY not in kept["secret_masking"][5] and prose(6) in kept["secret_masking"][5]
    assert {r["doc_id"] for r in packed} == set(kept["secret_masking"])
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048


def test_empty_table(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
