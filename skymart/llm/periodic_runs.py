"""Periodic stretches of words in texts, such as a sentence that a generator repeats over and over.

A run is a stretch of words that repeats with a smallest period of q words, at least four times and over at
least six words, and that no neighbouring word continues. Words are read one at a time, and runs are found
while they grow:

- The text so far is cut into blocks of 1, 2, 4, 8, ... words. For each of these sizes, the last complete
  block but one size back has a catcher. It compares the end of the text with the end of its block, which
  is some q words earlier, where q is at least the block's size and less than twice that.
- Every new word moves these comparisons on by one word. When the last 3q words repeat with period q, the
  catcher reports them, and they become a run that grows until a word differs from the one q before it.

A run of 4q words or more passes the end of such a block at distance q, so none is missed. Each word costs
one comparison for each block size, and equal stretches are compared by sums over the words before them, so
the time grows with n log n even for a text of one single word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.common import map_texts, whole_text

#: A run repeats so many times and has so many words at least.
LEAST_REPEATS, LEAST_WORDS = 4, 6

#: Word sums are taken modulo a prime (2^61 - 1), with a multiplier below it.
PRIME, MULTIPLIER = 2**61 - 1, 0x1B873593CC9E2D51

RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_runs(words: Sequence[bytes]) -> Iterator[Run]:
    """The runs of `words`, each when it ends."""
    met: set[tuple[bytes, bytes]] = set()
    growing: dict[int, int] = {}  # where the runs that reach the last word start, by period
    sums, powers = [0], [1]

    def repeats(n: int, period: int) -> bool:
        """Do the last three periods of the first `n` words repeat? Sums rule out most; a yes is checked by word."""
        width = 2 * period
        few = min(width, 8)
        if words[n - few : n] != words[n - few - period : n - period]:
            return False
        while len(powers) <= width:
            powers.append(powers[-1] * MULTIPLIER % PRIME)
        while len(sums) <= n:
            sums.append((sums[-1] * MULTIPLIER + hash(words[len(sums) - 1])) % PRIME)
        late = sums[n] - sums[n - width] * powers[width]
        early = sums[n - period] - sums[n - period - width] * powers[width]
        return (late - early) % PRIME == 0 and words[n - width : n] == words[n - period - width : n - period]

    def ended(period: int, start: int, stop: int) -> Iterator[Run]:
        if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            yield Run(start, stop - start, period)

    for n, pair in enumerate(zip(words, words[1:]), 2):
        if growing:
            for period, start in [*growing.items()]:
                if words[n - 1 - period] != pair[1]:
                    del growing[period]
                    yield from ended(period, start, n - 1)
        if pair not in met:  # then no block ends with these two words
            met.add(pair)
            continue
        size = 1
        while 3 * size <= n:
            period = n % size + size  # from the end of the last complete block but one
            size *= 2
            if words[n - 1 - period] != pair[1] or 3 * period > n:
                continue
            # Within a run of a smaller period, a longer period is only a multiple of it.
            known = any(p == period or p < period and start <= n - 3 * period for p, start in growing.items())
            if not known and repeats(n, period):
                start = n - 3 * period
                while start and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                growing[period] = start
    for period, start in growing.items():
        yield from ended(period, start, len(words))


def collapsed(words: list[bytes], runs: Iterable[Run]) -> list[bytes]:
    """`words` with only the first period of each run."""
    kept, done = [], 0
    for start, stop in sorted((run.start + run.period, run.start + run.length) for run in runs):
        kept += words[done:start]
        done = max(done, stop)
    return kept + words[done:]


def strongest(runs: Iterable[Run]) -> Run | None:
    """The run that repeats most often; of several, the first to start and then the one of least period."""
    best = None
    for run in sorted(runs, key=lambda run: (run.start, run.period)):
        if best is None or run.length * best.period > best.length * run.period:
            best = run
    return best


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `runs` by start and period, the `strongest` run and `collapsed`.

    `collapsed` is the text's words joined by single spaces, with every run cut down to its first period.
    Words are what white space separates. A null or empty text has no runs and collapses to an empty one;
    its `strongest` is null. Repeated rows are treated alike, an empty table gives an empty result, and
    other columns of `docs` are not read.
    """

    def inspect(text: bytes) -> tuple:
        words = text.split()
        runs = sorted(find_runs(words), key=lambda run: (run.start, run.period))
        return runs, strongest(runs), b" ".join(collapsed(words, runs))

    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    return map_texts(rows, inspect, f"runs array<{RUN}>, strongest {RUN}, collapsed string")
