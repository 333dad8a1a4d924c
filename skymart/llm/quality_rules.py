"""Quality rules for texts, run as a cascade that stops at the first rule to reject a text.

Every rule looks at the same counts of a text and some look at more, which costs more. How much a rule
costs and how many texts it rejects is measured on a small random sample; the cascade then runs the
rules in falling order of rejections per second. The order changes the time taken, never the verdict:
a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import WHITE_SPACE, map_texts, read_table, whole_text

SYMBOLS = b"#*$%&|<>"

#: About so many documents are drawn to measure the rules.
SAMPLE_ROWS = 1000

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class TextCounts:
    """Counts of one text, each made when first asked for. Words are what white space separates."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, WHITE_SPACE).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return words_in_repeated_windows(self.words)

    @cached_property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)


def words_in_repeated_windows(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of `width` words that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    windows, span = ids[:n], len(codes)
    for k in range(1, width):
        if span * len(codes) >= 2**63:
            windows, span = np.unique(windows, return_inverse=True)[1], n
        windows, span = windows * len(codes) + ids[k : n + k], span * len(codes)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    again = np.isin(windows, repeated)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : n + k] |= again
    return int(covered.sum())


Rule = Callable[[TextCounts], bool]


def too_few_words(t: TextCounts) -> bool:
    return len(t.words) < 50


def repeated_phrases(t: TextCounts) -> bool:
    return 100 * t.n_repeat_words > 50 * len(t.words)


def many_symbols(t: TextCounts) -> bool:
    """More than one symbol for every ten words."""
    return 10 * t.n_symbols > len(t.words)


def repeated_lines(t: TextCounts) -> bool:
    """More than half of the lines repeat an earlier one."""
    return 2 * t.n_dup_lines > len(t.lines)


def odd_word_lengths(t: TextCounts) -> bool:
    """Words of under 3 or over 12 characters on average."""
    return not 3 * len(t.words) <= t.word_chars <= 12 * len(t.words)


def one_word_dominates(t: TextCounts) -> bool:
    """One word makes up more than three words in ten."""
    return 10 * t.top_word_count > 3 * len(t.words)


BASE_RULES: tuple[Rule, ...] = (too_few_words, repeated_phrases)
RULES: tuple[Rule, ...] = (*BASE_RULES, many_symbols, repeated_lines, odd_word_lengths, one_word_dominates)


def measure_rules(texts: DataFrame, rules: Iterable[Rule]) -> dict[int, tuple[float, int]]:
    """For each rule by its place: the seconds it takes and the texts it rejects, over all of `texts`."""
    rules = tuple(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seconds, rejected = [0.0] * len(rules), [0] * len(rules)
            for text in batch.column(0).cast(pa.binary()):
                body = text.as_py()
                for i, rule in enumerate(rules):
                    counts = TextCounts(body)
                    began = time.perf_counter()
                    rejected[i] += rule(counts)
                    seconds[i] += time.perf_counter() - began
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected, pa.int64())],
                names=["rule", "seconds", "rejected"],
            )

    measured = texts.mapInArrow(run, "rule int, seconds double, rejected bigint")
    rows = measured.groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect()
    return {r[0]: (r[1], r[2]) for r in rows}


def cascade_order(docs: DataFrame, text_column: str, rules: Iterable[Rule], sample_rows: int) -> list[Rule]:
    """`rules` by falling rejections per second on a random sample of about `sample_rows` rows."""
    rules = list(rules)
    texts = docs.select(whole_text(text_column).alias("text"))
    sample = texts.sample(min(1.0, sample_rows / max(1, docs.count())), seed=7)
    measured = measure_rules(sample, rules)

    def gain(place: int) -> float:
        seconds, rejected = measured.get(place, (0.0, 0))
        return rejected / max(seconds, 1e-9)

    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain(i))]


def judge_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: Iterable[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, five counts, `base_failed`, `kept` and `rejected_by`.

    `base_failed` says that the text has too few words or repeats its own phrases; such a text is never
    kept. `rejected_by` names the rule at which the cascade stopped, which depends on the measured
    order when several would reject the text. A null text counts as empty and is rejected. Repeated
    rows are judged alike, an empty table gives an empty result, and other columns are not read.
    """
    ordered = cascade_order(docs, text_column, rules, sample_rows)

    def judge(text: bytes) -> tuple:
        t = TextCounts(text)
        stopped = next((rule.__name__ for rule in ordered if rule(t)), None)
        base_failed = any(rule(t) for rule in BASE_RULES)
        counts = (len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words)
        return (*counts, base_failed, not base_failed and stopped is None, stopped)

    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    return map_texts(rows, judge, f"{COUNTS}, base_failed boolean, kept boolean, rejected_by string")


def without_rejected(
    docs: DataFrame, text_column: str = "text", rules: Iterable[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows of `docs` that no rule rejects, with all their columns.

    A null text counts as empty and is rejected, repeated rows are judged alike, and an empty table gives an
    empty result.
    """
    ordered = cascade_order(docs, text_column, [*rules], sample_rows)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for text in batch.column(place).cast(pa.binary()):
                t = TextCounts(text.as_py() or b"")
                keep.append(not any(rule(t) for rule in ordered))
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the basic rules, and whether it is kept."""
    return judge_texts(read_table(spark, tables_dir, "documents")).drop("rejected_by")
