"""Raw lines of the web-analytics log export: headers, cleaning, typing and checks.

A log export arrives in parts; each line holds the 25 visit fields as text. Some parts start with a
header line whose every field is `ym:s:` plus the field name, others have none, so headers are
recognised by value wherever they occur. Typing is strict: each field either parses or is named in
the line's list of failures, so a load can be stopped or the line set aside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions import delete_chars, iso_date, parse_id, row_digest, text_or_empty
from skymart.functions.log_text import list_ok, read_list
from skymart.schemas import LOG_HEADER_PREFIX, VISIT_FIELDS, VISITS_SCHEMA

LINE_ID = ("part_name", "line_no")
EMPTY_LIST = "[]"


def is_header(fields=VISIT_FIELDS) -> Column:
    """True for a header line: every field is the prefix plus the field's name.

    Written as one comparison of two arrays, a single predicate for the optimizer to reason about.
    """
    line = F.array(*[F.col(n) for n in fields])
    header = F.array(*[F.lit(LOG_HEADER_PREFIX + n) for n in fields])
    return F.coalesce(line == header, F.lit(False))


def data_lines(log: DataFrame) -> DataFrame:
    """Every line that is not a header line, repeated lines included."""
    return log.where(~is_header())


def has_purchase() -> Column:
    """True when the purchaseID text is not exactly `[]` (a visit with at least one purchase)."""
    return ~F.col("purchaseID").eqNullSafe(F.lit(EMPTY_LIST))


def purchase_lines(log: DataFrame) -> DataFrame:
    """Data lines of visits with at least one purchase."""
    return data_lines(log).where(has_purchase())


def clean_text(log: DataFrame) -> DataFrame:
    """Backslashes deleted from purchaseDateTime and double quotes from productsName; NULL stays NULL."""
    return log.withColumns(
        {
            "purchaseDateTime": delete_chars("purchaseDateTime", "\\"),
            "productsName": delete_chars("productsName", '"'),
        }
    )


def typed_fields(log: DataFrame, keep: tuple[str, ...] = LINE_ID) -> DataFrame:
    """Cleaned lines typed into the visits schema, with `failures`: the names of fields that fail.

    Ids must be 1 to 20 digits up to 2^64 - 1, the date a real `yyyy-MM-dd` day, and each array a
    well-formed list of its element type. NULL text in string fields becomes ''. Each list is
    converted once, in its own projection, and then checked against its text.
    """
    cleaned = clean_text(log)
    arrays = [f for f in VISITS_SCHEMA.fields if isinstance(f.dataType, T.ArrayType)]
    # Each conversion is gated on the split id, which makes it nondeterministic: Catalyst then pushes
    # no filter on the typed result (such as the non-empty test it infers before an explode) below
    # this projection, which would rewrite the filter in terms of the conversions and parse every
    # list twice.
    fence = F.spark_partition_id() >= 0
    converted = cleaned.select(
        *keep,
        *VISIT_FIELDS,
        *[F.when(fence, read_list(f.name, f.dataType.elementType)).alias(f"_{f.name}") for f in arrays],
    )
    values, checks = [], []
    for field in VISITS_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in ("clientID", "counterUserIDHash", "visitID"):
            value, ok = parse_id(c)
        elif isinstance(field.dataType, T.DateType):
            value = iso_date(c)
            ok = value.isNotNull()
        elif isinstance(field.dataType, T.ArrayType):
            parsed = F.col(f"_{field.name}")
            ok = list_ok(c, parsed, field.dataType.elementType)
            value = F.when(ok, parsed)
        else:
            value, ok = text_or_empty(c), F.lit(True)
        values.append(value.alias(field.name))
        checks.append(F.when(~ok, F.lit(field.name)))
    failures = F.array_except(F.array(*checks), F.array(F.lit(None).cast("string"))).alias("failures")
    return converted.select(*keep, *values, failures)


def parsed_lines(log: DataFrame) -> DataFrame:
    """Data lines whose fields all parse, typed into the visits schema, with their line identity."""
    typed = typed_fields(data_lines(log))
    return typed.where(F.size("failures") == 0).drop("failures")


def quarantine(log: DataFrame) -> DataFrame:
    """One row per (data line, failing field), with the field's text as given, in one pass."""
    raw = F.map_from_arrays(F.array(*[F.lit(n) for n in VISIT_FIELDS]), F.array(*[F.col(n) for n in VISIT_FIELDS]))
    lines = data_lines(log).withColumn("raw", raw)
    typed = typed_fields(lines, keep=(*LINE_ID, "raw"))
    bad = typed.where(F.size("failures") > 0)
    return bad.select(*LINE_ID, "raw", F.explode("failures").alias("field")).select(
        *LINE_ID, "field", F.col("raw")[F.col("field")].alias("value")
    )


def parts_summary(log: DataFrame) -> DataFrame:
    """Per part: lines, whether a header occurs, data lines, purchase lines and the valid date span."""
    header = is_header()
    data_date = F.when(~header, iso_date("date"))
    return log.groupBy("part_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or(header).alias("has_header"),
        F.count_if(~header).alias("data_lines"),
        F.count_if(~header & has_purchase()).alias("purchase_lines"),
        F.min(data_date).alias("first_date"),
        F.max(data_date).alias("last_date"),
    )


def repeated_lines(log: DataFrame) -> DataFrame:
    """Groups of data lines equal in all 25 fields (NULL equal to NULL) that occur more than once.

    A digest stands for the 25 fields, so their text is never shuffled. Distinct parts are counted by a
    first aggregation on (digest, part), so no group's list of lines is ever gathered in one place; both
    aggregations are partial on the map side.
    """
    lines = data_lines(log).select(*LINE_ID, "visitID", "date", row_digest(VISIT_FIELDS).alias("digest"))
    per_part = lines.groupBy("digest", "visitID", "date", "part_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )
    groups = per_part.groupBy("digest", "visitID", "date").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("parts"),
        F.min(F.struct("part_name", "first_line")).alias("first"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("first.part_name").alias("first_part"),
        F.col("first.first_line").alias("first_line"),
        "visitID",
        "date",
        "copies",
        "parts",
    )


def high_water_mark(visits: DataFrame) -> DataFrame:
    """One row: the last loaded visit date and the day after it (both NULL for an empty table)."""
    return visits.agg(F.max("date").alias("last_loaded")).select(
        "last_loaded", F.date_add("last_loaded", 1).alias("next_day")
    )


def load_window(visits: DataFrame, as_of: dt.date, initial: dt.date | None = None) -> tuple[dt.date, dt.date] | None:
    """The dates still to load into `visits`, found from its last stored date (see `window_after`)."""
    return window_after(visits.agg(F.max("date")).collect()[0][0], as_of, initial)


def window_after(last: dt.date | None, as_of: dt.date, initial: dt.date | None = None) -> tuple[dt.date, dt.date] | None:
    """The day after the `last` stored date through the day before `as_of`.

    An empty table has no last date and needs `initial`, the first date to load. Returns None when the window
    is empty.
    """
    if last is None:
        if initial is None:
            raise ValueError("the visits table is empty; an initial date is needed")
        start = initial
    else:
        start = last + dt.timedelta(days=1)
    end = as_of - dt.timedelta(days=1)
    return (start, end) if start <= end else None


def in_window(log: DataFrame, window: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Data lines whose date text is a real date inside `window` (none when it is None).

    Such text sorts as its dates do, so a plain range on it lets the scan skip other days. A header
    line has no date and never lies inside.
    """
    if window is None:
        return log.where(F.lit(False))
    start, end = (F.lit(day.isoformat()) for day in window)
    return log.where(F.col("date").between(start, end) & iso_date("date").between(start.cast("date"), end.cast("date")))


def late_lines(log: DataFrame, visits: DataFrame) -> DataFrame:
    """Purchase lines dated on or before the last stored day, flagged when their visit is stored.

    The last day is one small aggregate; the stored visit ids are reduced to distinct values before a
    hash join on the numeric id.
    """
    last = visits.agg(F.max("date")).collect()[0][0]
    lines = purchase_lines(log).select(*LINE_ID, "visitID", iso_date("date").alias("date"))
    if last is None:
        late = lines.where(F.lit(False))
    else:
        late = lines.where(F.col("date") <= F.lit(last))
    ids = visits.select(F.col("visitID").alias("stored_id")).distinct().withColumn("already_loaded", F.lit(True))
    keyed = late.withColumn("id_value", F.col("visitID").try_cast(T.DecimalType(20, 0)))
    joined = keyed.join(ids, keyed["id_value"] == ids["stored_id"], "left")
    return joined.select(
        *LINE_ID, "visitID", "date", F.coalesce("already_loaded", F.lit(False)).alias("already_loaded")
    )
