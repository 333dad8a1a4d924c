"""Removes byte strings that occur more than once in a corpus, found with suffix arrays.

A byte goes when some string of `REPEAT` bytes around it also starts anywhere else. One suffix array over
the corpus would hold hundreds of times its size, so Spark first brings together what can match at all:

1. From every text, anchors are picked: the strings of `ANCHOR` bytes with the least hash among all those
   inside some window of `REPEAT` bytes. Equal windows pick the same anchor at the same place, so two
   windows can only be equal where their anchor occurs twice.
2. Around each repeated anchor lies the surrounding: all windows that hold the anchor. Surroundings
   that are equal as a whole, as inside a copied passage, repeat throughout and are counted, not compared.
3. Where an anchor has different surroundings, as at the ends of a passage, one of each goes into a suffix
   array, sorted in two stages. Neighbours with a common prefix of `REPEAT` bytes are the repeats.

Anchors with very many different surroundings, such as a common line in ever new company, are not brought
together: their windows are counted one by one instead, which no hot anchor can skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import read_table, stored, text_digest, whole_text
from skymart.llm.suffix_array import shares_prefix, suffix_array

REPEAT = 200
ANCHOR = 64

#: Windows of one text that are worked on at once.
WINDOWS_AT_ONCE = 1 << 20

#: Bytes of surroundings that go into one suffix array, unless one anchor alone has more.
ARRAY_BYTES = 1 << 19

#: Anchors with more different surroundings than this have their windows counted one by one.
MOST_SURROUNDINGS = 20_000

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, and a random number for each byte."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(n, _BASE, np.uint64))
        down = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    return up, down, np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def anchors(text: bytes, repeat: int = REPEAT, width: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the text's anchors, with hashes of the anchors and of their surroundings."""
    found = [
        _anchors(text, at, min(len(text) - repeat + 1, at + WINDOWS_AT_ONCE), repeat, width)
        for at in range(0, len(text) - repeat + 1, WINDOWS_AT_ONCE)
    ]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, own, around = map(np.concatenate, zip(*found))
    places, first = np.unique(places, return_index=True)  # parts share anchors where they meet
    return places, own[first].view(np.int64), around[first].view(np.int64)


def _anchors(text: bytes, start: int, stop: int, repeat: int, width: int) -> tuple[np.ndarray, ...]:
    """The anchors of the windows that start in `start` to `stop`."""
    reach = repeat - width
    low, high = max(0, start - reach), min(len(text), stop - 1 + repeat + reach)
    part = np.frombuffer(text, np.uint8, high - low, low)
    up, down, letters = _powers(1 << (len(part) + 1).bit_length())
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(letters[part] * up[: len(part)], out=sums[1:])
    n = stop - start + reach  # strings that some window holds
    first = start - low
    hashes = _mix((sums[first + width : first + width + n] - sums[first : first + n]) * down[first : first + n])
    ranked = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(n, dtype=np.uint64)
    picked = _least_of_each(ranked, reach + 1)
    picked = picked[np.append(True, picked[1:] != picked[:-1])]
    picked = np.unique((picked & np.uint64((1 << 24) - 1)).astype(np.int64))
    at = picked + first
    left, right = np.maximum(at - reach, 0), np.minimum(at + repeat, len(part))
    around = (sums[right] - sums[left]) * down[left] + (at - left).astype(np.uint64) * np.uint64(_BASE)
    return at + low, hashes[picked], _mix(around + (right - left).astype(np.uint64))


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row, from running minima within blocks of that width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def repeated_windows(parts: list[bytes], starts: list[int], owners: list[int], repeat: int) -> list[np.ndarray]:
    """For each part of a text: where windows start, within the part, that also start anywhere else.

    `owners` numbers the texts and `starts` says where in its text each part begins, so that a window
    held by two overlapping parts does not count as its own repeat.
    """
    text, sizes = b"".join(parts), np.array([len(p) for p in parts])
    order = suffix_array(text, repeat)
    begins = np.cumsum(sizes) - sizes
    same = np.append(False, shares_prefix(text, order, repeat))
    part = np.searchsorted(begins, order, "right") - 1
    within = order - begins[part]
    whole = within + repeat <= sizes[part]  # the others run on into the next part
    run = np.cumsum(~same)[whole]
    part, within = part[whole], within[whole]
    place = np.array(starts)[part] + within
    identity = np.array(owners)[part] << 40 | place
    heads = np.flatnonzero(np.append(True, run[1:] != run[:-1])) if len(run) else np.zeros(0, np.int64)
    if not len(heads):
        return [np.zeros(0, np.int64)] * len(parts)
    differs = np.minimum.reduceat(identity, heads) != np.maximum.reduceat(identity, heads)
    again = np.repeat(differs, np.diff(np.append(heads, len(run))))
    part, within = part[again], within[again]
    by_part = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[by_part], np.arange(1, len(parts)))
    return [np.sort(w) for w in np.split(within[by_part], cuts)]


def merged_runs(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs covered by spans; runs that touch are one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    heads = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[heads].tolist(), reach[np.append(heads[1:], len(starts)) - 1].tolist()))


def _find_anchors(texts: DataFrame, repeat: int, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t.as_py(), repeat, width) for t in batch.column(1).cast(pa.binary())]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in zip(*found)] or [rows] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], names=["key", "at", "anchor", "around"]
            )

    return texts.select("key", "text").mapInArrow(run, "key binary, at bigint, anchor bigint, around bigint")


def _surroundings(texts: DataFrame, wanted: DataFrame, repeat: int, width: int) -> DataFrame:
    """`wanted` (`key`, `at`, ...) with `start` and `part`, the bytes of all windows that hold the anchor.

    `doc_id` comes along, so that Spark deals out the texts once for this join and for the last one.
    """
    reach = repeat - width
    start = F.greatest(F.col("at") - reach, F.lit(0))
    part = F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (F.col("at") + repeat - start).cast("int"))
    return texts.join(wanted.hint("shuffle_hash"), "key").select(
        *wanted.columns, "doc_id", start.alias("start"), part.alias("part")
    )


def _compare(surroundings: DataFrame, repeat: int) -> DataFrame:
    """`key`, `start`, `stop` of repeats among surroundings of the same anchor."""
    rows = surroundings.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            for key, anchor, around, start, part in zip(*(column.to_pylist() for column in batch.columns)):
                if last == (anchor, around):
                    continue  # the same text, read once for each of its copies
                if size > ARRAY_BYTES and last[0] != anchor:
                    yield compared(held)
                    held, size = [], 0
                held.append((key, start, part))
                size, last = size + len(part), (anchor, around)
        if held:
            yield compared(held)

    def compared(held: list[tuple[bytes, int, bytes]]) -> pa.RecordBatch:
        keys, starts, parts = zip(*held)
        numbers = {key: n for n, key in enumerate(dict.fromkeys(keys))}
        made = []
        for key, start, found in zip(keys, starts, repeated_windows(parts, starts, [numbers[k] for k in keys], repeat)):
            if len(found):
                made += [(key, start + a, start + b) for a, b in merged_runs(found, found + repeat)]
        columns = zip(*made) if made else [[]] * 3
        types = [pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "start", "stop"])

    return rows.select("key", "anchor", "around", "start", "part").mapInArrow(run, "key binary, start bigint, stop bigint")


def _count_windows(surroundings: DataFrame, repeat: int) -> DataFrame:
    """The same as `_compare`, by counting each window's digest; for anchors with too many surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                (hashlib.blake2b(part[i : i + repeat], digest_size=16).digest(), key, start + i)
                for key, start, part in zip(*(column.to_pylist() for column in batch.columns[:3]))
                for i in range(len(part) - repeat + 1)
            ]
            columns, types = zip(*made) if made else [[]] * 3, [pa.binary(), pa.binary(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["window", "key", "start"])

    # `doc_id` is not used, but without it Spark would deal out the texts once more for this step alone.
    windows = surroundings.select("key", "start", "part", "doc_id").mapInArrow(run, "window binary, key binary, start bigint")
    place = F.struct("key", "start")
    again = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    again = again.where("first != last").select("window")
    return windows.join(again, "window").select("key", "start", (F.col("start") + repeat).alias("stop"))


def repeated_spans(texts: DataFrame, repeat: int = REPEAT, width: int = ANCHOR) -> DataFrame:
    """`key`, `start`, `stop`: spans whose union is all that repeats in `texts` (`doc_id`, `key`, `text`).

    Equal texts share a key. Spans of one text may overlap and come more than once.
    """
    found = stored(_find_anchors(texts, repeat, width), "text_anchors")
    # The lists of repeated anchors are written out, because Spark can split a hot anchor only in joins of plain tables.
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    again = stored(again, "repeated_anchors")
    shared = stored(found.join(again, "anchor"), "shared_anchors")
    kinds = shared.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at")).alias("first")
    )
    kinds = stored(kinds, "surroundings")
    copied = shared.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    # The end of a surrounding may lie beyond the text's; it is cut to the text where spans are applied.
    copied = copied.select(
        "key", F.greatest(F.col("at") - (repeat - width), F.lit(0)).alias("start"), (F.col("at") + repeat).alias("stop")
    )
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed = kinds.join(several, "anchor").select("anchor", "around", "kinds", "first.key", "first.at")
    compared = _surroundings(texts, mixed, repeat, width)
    few = _compare(compared.where(F.col("kinds") <= MOST_SURROUNDINGS), repeat)
    many = _count_windows(compared.where(F.col("kinds") > MOST_SURROUNDINGS), repeat)
    return copied.union(few).union(many)


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repeat: int = REPEAT, width: int = ANCHOR
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_bytes`, `removed` (start and stop of each run) and `kept` bytes.

    A null text counts as empty. Rows with equal texts are copies of each other, repeated rows too, and lose
    everything when the text has `repeat` bytes or more. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.substring(text_digest(whole_text(text_column)), 1, 16), F.lit(b"")).alias("key"),
        whole_text(text_column).alias("text"),
    )
    spans = repeated_spans(rows, repeat, width).groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    joined = rows.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "spans", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for spans, text in zip(batch.column(1), batch.column(2).cast(pa.binary())):
                body, runs = text.as_py(), []
                if spans.is_valid:
                    start, stop = (spans.values.field(i).to_numpy() for i in (0, 1))
                    runs = merged_runs(start, np.minimum(stop, len(body)))
                cuts = [0, *(at for run in runs for at in run), len(body)]
                kept = b"".join(body[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                made.append((len(body), [{"start": a, "stop": b} for a, b in runs], kept))
            span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            columns = zip(*made) if made else [[]] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.list_(span), pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_bytes", "removed", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its bytes, how many repeat elsewhere and in how many runs, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
