"""Near-duplicate texts by SimHash fingerprints, linked through an index of their bytes by position.

Two 64-bit fingerprints that differ in at most `MAX_BITS` = 4 bits differ in at most four of their eight
bytes, so at least four bytes agree in value and position. Whichever four those are, three of them lie
among the first seven bytes. The index therefore lists fingerprints by each choice of three of the first
seven positions with the bytes there: every pair with enough shared bytes meets in a list, and lists stay
short because they are as selective as 24 bits. Within a list, the shared positional bytes of two
fingerprints are counted, pairs under the minimum are dropped, and the rest are verified bit by bit.

Copies share a fingerprint and are indexed once. A list that is long all the same is cut into blocks,
and each pair of blocks is worked on by itself. Joins merge, since every side grows with the corpus. A list hands on only as many links as are needed to
connect its fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import map_texts, one_row_each, read_table, stored, text_digest, whole_text
from skymart.operators.graphs import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4

#: Shingle hashes are counted by bit so many at a time, which bounds the memory that a long text takes.
HASHES_AT_ONCE = 1 << 16

#: Longest part of a list that one task compares with itself or another part.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for a text without words.

    A bit is set when more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(sizes + 1) - 1
    starts = stops - sizes
    n = max(1, len(words) - shingle_words + 1)
    stops = stops[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at : min(n, at + HASHES_AT_ONCE)].tolist(), stops[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def linking_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever fingerprints of `left` and `right` are within `max_bits` of each other.

    Every fingerprint is compared only with those not reached so far, so a tight group needs few passes
    and one link for each member. With two different parts, the walk goes from one part to the other
    and back; links inside a part are found where it is compared with itself.
    """
    links = []
    if left is right:
        rest = left
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = _near(one, rest, max_bits)
                links += [(int(one), int(other)) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
        return links
    parts = [left, right]
    while len(parts[0]) and len(parts[1]):
        reached, parts[0] = [(0, parts[0][0])], parts[0][1:]
        while reached:
            side, one = reached.pop()
            near = _near(one, parts[1 - side], max_bits)
            for other in parts[1 - side][near]:
                links.append((int(one), int(other)))
                reached.append((1 - side, other))
            parts[1 - side] = parts[1 - side][~near]
    return links


def two_by_two(pairs: np.ndarray, max_bits: int) -> set[tuple[int, int]]:
    """The links among lists of two fingerprints, which most lists are, worked out all at once."""
    near = _near(pairs[:, 0], pairs[:, 1], max_bits)
    return set(map(tuple, pairs[near].tolist()))


def _near(one: np.ndarray | np.int64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of `others` share enough bytes with `one` and, verified, are within `max_bits` of it."""
    differing = np.ascontiguousarray(one ^ others)
    enough = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    enough[enough] = np.bitwise_count(differing[enough].view(np.uint64)) <= max_bits
    return enough


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """`a`, `b`: links between the distinct fingerprints of column `bits`, enough to connect all near ones."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees all links only up to 4 differing bits")
    masks = [sum(0xFF << 8 * (7 - p) for p in chosen) for chosen in combinations(range(7), 3)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    lists = prints.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed))))
    lists = lists.select("bits", F.col("pos").cast("byte").alias("pos"), F.col("col").alias("bytes"))
    sizes = lists.groupBy("pos", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = lists.join(sizes.hint("merge"), ["pos", "bytes"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    cells = shared.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = (
        cells.groupBy("pos", "bytes", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(
            F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("bits"))).alias("left"),
            F.collect_list(F.when(F.col("own") > F.col("other"), F.col("bits"))).alias("right"),
        )
        .select("left", "right", (F.col("lo") == F.col("hi")).alias("same"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lefts, rights, same = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            twos = same & (np.fromiter(map(len, lefts), np.int64, len(lefts)) == 2)
            links = two_by_two(np.stack(lefts[twos]), max_bits) if twos.any() else set()
            for i in np.flatnonzero(~twos):
                links.update(linking_pairs(lefts[i], lefts[i] if same[i] else rights[i], max_bits))
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return cells.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `text_sha256`, `bits` (the fingerprint), `component` and `component_id`.

    `component` is the least fingerprint and `component_id` the least id among all texts reachable
    over links between fingerprints. A null text counts as empty; texts without words share fingerprint 0. Null ids are never the least unless all are
    null. Repeated rows get equal results, and an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        text_digest(whole_text(text_column)).alias("text_sha256"),
        whole_text(text_column).alias("text"),
    )
    made = stored(map_texts(rows, lambda text: (fingerprint(text, shingle_words),), "bits bigint"), "simhash")
    prints = made.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(near_fingerprints(prints, max_bits), "a", "b").hint("merge")
    grouped = prints.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "least_id", F.coalesce("component", "bits").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = grouped.join(least.hint("merge"), "component").select("bits", "component", "component_id")
    return made.join(found.hint("merge"), "bits").select(
        "doc_id", "text_sha256", "bits", "component", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int
) -> DataFrame:
    """The rows of `docs` with one document of each group: the one with the least id, with all columns.

    A null text counts as empty, and a null id loses to any other. Of repeated rows one stays. An empty table
    gives an empty result.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    counted = found.groupBy("component", "doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256", "copies")).alias("first")
    chosen = counted.groupBy("component").agg(first).select("first.doc_id", "first.text_sha256", "first.copies")
    return one_row_each(docs, chosen, id_column, text_digest(whole_text(text_column)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the least document id of its group of near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
