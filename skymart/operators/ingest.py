"""The incremental visit load: log lines of the unloaded days to typed, deduplicated purchase visits.

The window runs from the day after the table's last stored date through the day before the run
date. Lines without a purchase are dropped before any array text is parsed. Repeated lines of a
visit count once: the line with the least (part, line number) is kept, chosen by a partial `min_by`
aggregation so that even a visit copied into a third of all lines is reduced on the map side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import iso_date, text_or_empty
from skymart.operators.log_lines import clean_text, has_purchase, in_window, typed_fields, window_after
from skymart.schemas import VISIT_FIELDS, VISITS_SCHEMA
from skymart.session import shared_dir
from skymart.sources.tables import AppendTable, in_days, stamp
from skymart.sources.text_export import write_rejects


class IngestError(RuntimeError):
    """A visit batch could not be loaded; the batch was saved to the reject folder."""

    def __init__(self, message: str, reject_path: str):
        super().__init__(message)
        self.reject_path = reject_path


@dataclass
class IngestResult:
    window: tuple[dt.date, dt.date] | None
    batch: str | None


def batch_lines(log: DataFrame, window: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Data lines dated in the window whose visit has a purchase, with their line identity."""
    return in_window(log, window).where(has_purchase())


def batch_text(lines: DataFrame) -> DataFrame:
    """The batch as text, after the backslash and double-quote deletions, NULL as '' (for rejects)."""
    return clean_text(lines).select(*[text_or_empty(c).alias(c) for c in VISIT_FIELDS])


def typed_batch(lines: DataFrame) -> DataFrame:
    """One typed row per visitID; any line with a field that does not parse raises an error.

    That holds for repeated lines too, whichever of a visit's lines is the one to keep.
    """
    typed = typed_fields(lines)
    fields = [*VISIT_FIELDS, "failures"]
    kept = typed.groupBy("visitID").agg(
        F.min_by(F.struct(*fields), F.struct("part_name", "line_no")).alias("row"),
        F.max_by("failures", F.size("failures")).alias("worst"),
    )
    row = kept.select("row.*", "worst")
    message = F.concat(F.lit("unparseable visit line, fields: "), F.array_join("worst", ","))
    checked = row.withColumn(
        "visitID", F.when(F.size("worst") == 0, F.col("visitID")).otherwise(F.raise_error(message))
    )
    return checked.select(*[F.col(f.name).cast(f.dataType) for f in VISITS_SCHEMA.fields])


def ingest_visits(
    table: AppendTable,
    log: DataFrame,
    as_of: dt.date,
    reject_dir: str,
    initial: dt.date | None = None,
) -> IngestResult:
    """Append the new purchase visits of `log` to `table` in one write.

    An empty window appends nothing, so a rerun with the same `as_of` is a no-op. When a kept line
    fails to parse or the write fails, the whole batch is saved as text under `reject_dir`, the table
    is left unchanged and `IngestError` is raised.
    """
    spark = log.sparkSession
    window = window_after(table.last_day(spark), as_of, initial)
    if window is None:
        return IngestResult(None, None)
    return IngestResult(window, _append(table, batch_lines(log, window), reject_dir, f"for {window[0]}..{window[1]}"))


def ingest_late_visits(table: AppendTable, log: DataFrame, reject_dir: str) -> str | None:
    """Append the purchase visits of `log` dated up to the last stored day that `table` does not hold.

    They are typed, checked and rejected as in `ingest_visits`. Returns the batch, or None when no visit is late.
    """
    stored, last = table.read(log.sparkSession), table.last_day(log.sparkSession)
    if last is None:
        return None
    late = _without_stored(batch_lines(log, (dt.date.min, last)), stored)
    return None if late.isEmpty() else _append(table, late, reject_dir, f"of late visits up to {last}")


def reload_visit_days(
    table: AppendTable, log: DataFrame, reject_dir: str, first: dt.date, last: dt.date
) -> str | None:
    """Store the visits of the days from `first` to `last` anew, as far as `log` has lines of them.

    Purchase visits of these days take the place of all stored ones, in one write. A visit that is also stored
    under a day that stays is left out. Lines are typed, checked and rejected as in `ingest_visits`. Returns the
    batch, or None when the log has no line of any such day.
    """
    lines = in_window(log, (first, last))
    days = sorted(r[0] for r in lines.select(iso_date("date")).distinct().collect())  # no more than the range has
    if not days:
        return None
    remaining = table.read(log.sparkSession).where(~in_days("date", days))
    new = _without_stored(lines.where(has_purchase()), remaining)
    return _append(table, new, reject_dir, f"of the reloaded days {first}..{last}", days)


def _without_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The lines of visits that `stored` does not hold."""
    ids = stored.select(F.col("visitID").alias("stored_id"))
    left = lines.join(ids, F.col("visitID").try_cast("decimal(20,0)") == F.col("stored_id"), "left_anti")
    shared_dir(lines.sparkSession)
    return left.checkpoint()  # the join would make planning the typed lines very slow


def _append(
    table: AppendTable, lines: DataFrame, reject_dir: str, label: str, replaces: Sequence[dt.date] = ()
) -> str:
    """Append the typed `lines` in one write; when that fails, save them as text and raise `IngestError`."""
    try:
        return table.append(typed_batch(lines), sort_key="visitID", replaces=replaces, day_column="date")
    except Exception as error:
        path = write_rejects(batch_text(lines), f"{reject_dir.rstrip('/')}/rejected={stamp()}")
        raise IngestError(f"visit batch {label} failed: {error}", path) from error
