"""Date and time parsing with explicit validity, independent of the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first report dates: one or two digits for day and month, four for the year.
DAY_FIRST_DATE = r"\A(\d{1,2})\.(\d{1,2})\.(\d{4})\z"
# Day-first report start times, to the minute: one or two digits for each part but the year.
DAY_FIRST_MINUTE = r"\A(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2})\z"
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c: Column | str) -> Column:
    """`d.M.yyyy` text as a date; NULL when the text has another form or the day does not exist."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d.M.yyyy"))


def day_first_minute(c: Column | str) -> Column:
    """`d.M.yyyy H:m` text as a wall-clock timestamp; NULL when malformed or nonexistent."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_FIRST_MINUTE, i).cast("int")

    return F.when(
        c.rlike(DAY_FIRST_MINUTE),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )


def iso_date(c: Column | str) -> Column:
    """`yyyy-MM-dd` text as a date; NULL when malformed or nonexistent."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def fail_if_null(parsed: Column, original: Column | str, what: str) -> Column:
    """`parsed`, or a runtime error naming `what` and the text when it could not be parsed."""
    original = _col(original)
    message = F.concat(F.lit(f"invalid {what}: "), F.coalesce(original, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def clock_text(ts: Column | str) -> Column:
    """`HH:mm:ss` of a wall-clock timestamp, read from its fields, so no session time zone applies."""
    ts = _col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def minute_text(ts: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm` of a wall-clock timestamp, independent of the session time zone."""
    ts = _col(ts)
    return F.concat(F.to_date(ts).cast("string"), F.format_string(" %02d:%02d", F.hour(ts), F.minute(ts)))


def second_text(ts: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` of a wall-clock timestamp, independent of the session time zone."""
    ts = _col(ts)
    return F.concat(F.to_date(ts).cast("string"), F.lit(" "), clock_text(ts))
