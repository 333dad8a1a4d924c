"""Packs tokenised texts into sequences of a fixed length with as little padding as possible.

How pieces fit together depends only on how many there are of each length, so the packing is worked out
on that histogram, which has one entry for each possible length however large the corpus is:

1. list all patterns of up to three lengths that fill a sequence exactly;
2. fit how often to repeat each pattern to the histogram by non-negative least squares;
3. round the repeat counts down, and pack what is left over by best fit.

Spark then hands each piece its place: the n-th piece of a length takes the n-th place for that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.llm.common import read_table, stored, whole_text
from skymart.llm.tokens import END, vocabulary, word_encoder

MAX_TOKENS = 2048

#: So many texts are encoded at a time, which bounds the ids that a task holds at once.
ENCODED_ROWS = 1000

#: A sequence's lengths in order, and how many such sequences there are.
Pattern = tuple[tuple[int, ...], int]


def filling_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All choices of two or three of `lengths` that add up to `size`, one per row in falling order; 0 for none."""
    known = np.zeros(size + 1, bool)
    known[lengths] = True
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    third = size - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    fits &= known[np.where(fits, third, 0)] | (third == 0)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern: the non-negative least-squares fit to `histogram`, by coordinate descent.

    Each step moves the one repeat count that lowers the squared error most to its best value, so few
    patterns are used. The fit ends when no step would change a count by half a sequence.
    """
    rest = histogram.astype(float)
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    times = [(patterns == patterns[:, [k]]).sum(axis=1) * (patterns[:, k] > 0) for k in range(3)]
    weights = sum(times)  # the sum of squares of how often each length occurs in the pattern
    users = []  # for each length: the patterns that hold it, and how often
    order = np.argsort(patterns, axis=None, kind="stable")
    bounds = np.searchsorted(patterns.ravel()[order], np.arange(len(histogram) + 1))
    for n in range(len(histogram)):
        users.append(np.unique(order[bounds[n] : bounds[n + 1]] // 3, return_counts=True) if n else None)
    rest[0] = 0
    pull = rest[patterns].sum(axis=1)

    def gains(rows: np.ndarray | slice) -> np.ndarray:
        """By how much the best step of each pattern lowers the squared error."""
        step = np.maximum(pull[rows] / weights[rows], -repeats[rows])
        return step * (2 * pull[rows] - step * weights[rows])

    gain = gains(slice(None))
    for _ in range(8 * len(histogram)):
        best = int(np.argmax(gain))
        step = max(pull[best] / weights[best], -repeats[best])
        if abs(step) < 0.5:
            break
        repeats[best] += step
        for length, n in zip(*np.unique(patterns[best], return_counts=True)):
            if length:
                rest[length] -= n * step
                holders, held = users[length]
                pull[holders] -= held * n * step
                gain[holders] = gains(holders)
        gain[best] = gains(np.array([best]))[0]
    return repeats


def best_fit(histogram: np.ndarray, size: int) -> list[Pattern]:
    """Packs the pieces counted in `histogram`, longest first, each where the least room is left.

    Sequences with the same content are filled together, so the work depends on the number of lengths.
    """
    open_by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(content: tuple[int, ...], count: int) -> None:
        room = size - sum(content)
        if room not in open_by_room:
            open_by_room[room] = []
            insort(rooms, room)
        open_by_room[room].append((content, count))

    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                if left >= each:
                    put((length,) * each, left // each)
                if left % each:
                    put((length,) * (left % each), 1)
                break
            content, count = open_by_room[rooms[at]].pop()
            if not open_by_room[rooms[at]]:
                del open_by_room[rooms.pop(at)]
            used = min(count, left)
            if used < count:
                put(content, count - used)
            put((*content, length), used)
            left -= used
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Patterns that together hold every piece counted in `histogram` exactly once.

    `histogram[n]` counts the pieces of n tokens; its last entry is for full sequences.
    """
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    patterns = filling_patterns(np.flatnonzero(left[:size] * (np.arange(size) > 0)), size)
    repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
    plan: list[Pattern] = []
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        content = tuple(n for n in patterns[row].tolist() if n)
        count = min(int(repeats[row]), *(int(left[n]) // content.count(n) for n in content))
        if count:
            plan.append((content, count))
            for n in content:
                left[n] -= count
    return plan + best_fit(left, size)


def places(plan: list[Pattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of places: its length and first number among that length's places, sequence and offset."""
    runs, sequence, taken = [], 0, {}
    for content, count in plan:
        offset = 0
        for length in content:
            first = taken.get(length, 0)
            runs.append((length << 44 | first, sequence, offset))
            taken[length] = first + count
            offset += length
        sequence += count
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def token_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """`doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit) of every text, ended by id 0.

    Texts of more than `max_tokens` tokens are cut into pieces of that length, the last of which may be
    shorter. A null text counts as empty and gives the ending id alone.
    """
    words = vocabulary(tokenizer)
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(words)
        few = (batch.slice(at, ENCODED_ROWS) for batch in batches for at in range(0, batch.num_rows, ENCODED_ROWS))
        for batch in few:
            made = []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                ids = encoder.encode(text.as_py()) + END
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    made.append((row, piece, at // 4, len(part) // 4, part))
            owner, *columns = [pa.array(v, t) for v, t in zip(zip(*made) if made else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), *columns], names=["doc_id", "piece", "start", "length", "ids"]
            )
        encoder.end_task()

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each one lies, without gaps from offset 0.

    `length` (1 to `max_tokens`) is the only column looked at; the others pass through, so equal rows
    and nulls elsewhere need no care. An empty table gives an empty result.
    """
    columns = pieces.columns
    at = columns.index("length")
    numbered_schema = f"{_ddl(pieces)}, `__task` int, `__nth` bigint"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the pieces of each length within a task, so that no length is gathered in one place."""
        task, seen = TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            nth = np.empty(batch.num_rows, np.int64)
            for row, length in enumerate(batch.column(at).to_pylist()):
                nth[row] = seen[length]
                seen[length] += 1
            arrays = [*batch.columns, pa.array(np.full(batch.num_rows, task, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "__task", "__nth"])

    numbered = stored(pieces.mapInArrow(number, numbered_schema), "packing_pieces")
    counts = numbered.groupBy("__task", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(max_tokens + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row for each length at most
        histogram[length] = n
    keys, sequences, offsets = places(plan_sequences(histogram))

    before = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("__task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))
    ranked = numbered.join(firsts, ["__task", "length"]).select(*columns, (F.col("__first") + F.col("__nth")).alias("n"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch.column(at).to_numpy(), batch.column(len(columns)).to_numpy()
            wanted = length << 44 | nth
            run = np.searchsorted(keys, wanted, "right") - 1
            sequence = sequences[run] + wanted - keys[run]
            arrays = [*batch.columns[: len(columns)], pa.array(sequence), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{_ddl(pieces)}, sequence_id bigint, offset bigint")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Where each piece of each text lies, with a checksum of its token ids in place of the ids.

    The pieces are stored before they are packed. Otherwise each task would need two Python workers at a time, one
    to encode and one to number, and both would come to hold the encoder's memory.
    """
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token_pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, tables_dir, "documents"))
