"""Cleaning the e-mail campaign report and tagging mailings with UTM values from a lookup.

The report arrives as text. The mailing job drops 22 rate and metadata columns, names the remaining
15 by position, parses day-first dates, rounds counters half to even and tags each row with the
campaign slug of its exactly equal mailing name. The lookup is a small dimension, broadcast after
its size and key uniqueness are checked.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions import (
    blank,
    clean_text,
    counter_value,
    day_first_date,
    day_first_minute,
    decimal_number,
    fail_if_null,
    minute_text,
)
from skymart.operators.joins import require_unique
from skymart.schemas import (
    MAILING_STATS_NAMES,
    MAILING_STATS_SCHEMA,
    REPORT_COLUMNS,
    REPORT_COUNTERS,
    REPORT_DROPPED,
)
from skymart.sources.tables import conform

# Statistics start on this date on every run; the whole history is reloaded each time.
HISTORY_START = dt.date(2023, 6, 1)
# UTM values of transactional (booking) mailings.
TRANSACTIONAL_SOURCE = "booking"
TRANSACTIONAL_MEDIUM = "email"


class ReportFormatError(ValueError):
    """The report lacks a column the jobs need."""


def check_report_columns(report: DataFrame, required=REPORT_COLUMNS) -> DataFrame:
    """`report` unchanged, after checking that every required column is present (names are exact)."""
    missing = [c for c in required if c not in report.columns]
    if missing:
        raise ReportFormatError(f"report lacks columns: {', '.join(missing)}")
    return report


def report_text(report: DataFrame) -> DataFrame:
    """The 37 report columns in file order, unchanged, after the header check."""
    return check_report_columns(report).select(*REPORT_COLUMNS)


def report_projection(report: DataFrame) -> DataFrame:
    """Drop the 22 rate, conversion and metadata columns and name the other 15 by position, as text.

    Fails when a dropped column is absent or when the number of remaining columns is not 15.
    """
    check_report_columns(report, REPORT_DROPPED)
    kept = [c for c in report.columns if c not in REPORT_DROPPED]
    if len(kept) != len(MAILING_STATS_NAMES):
        raise ReportFormatError(f"expected {len(MAILING_STATS_NAMES)} kept columns, found {len(kept)}")
    return report.select(*[F.col(c).alias(n) for c, n in zip(kept, MAILING_STATS_NAMES)])


def report_date(text: Column | str) -> Column:
    """The report's day-first date; an invalid or missing date raises an error."""
    return fail_if_null(day_first_date(text), text, "report date")


def start_minute(text: Column | str) -> Column:
    """The start time as 'yyyy-MM-dd HH:mm'; '' when blank; an invalid time raises an error."""
    parsed = fail_if_null(day_first_minute(text), text, "report start time")
    return F.when(blank(text), F.lit("")).otherwise(minute_text(parsed))


def report_dates(report: DataFrame) -> DataFrame:
    """Each row's date and start time in ISO form, next to the text given."""
    return report.select(
        F.col("ReportDate").alias("report_date"),
        report_date("ReportDate").alias("date"),
        F.col("ReportStartDate").alias("report_start"),
        start_minute("ReportStartDate").alias("start_date"),
    )


def report_counters(report: DataFrame) -> DataFrame:
    """The five kept counters as whole numbers, next to the cleaned mailing id."""
    return report.select(
        clean_text("ReportMailingId").alias("mailing_id"),
        *[counter_value(src, src).alias(dst) for src, dst in REPORT_COUNTERS.items()],
    )


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """The campaign lookup checked for unique names."""
    dim = lookup.select(
        F.col("mailing_name").alias("lookup_name"),
        F.col("utm_campaign").alias("lookup_campaign"),
        F.coalesce("transactional", F.lit(False)).alias("lookup_transactional"),
    )
    require_unique(dim, ["lookup_name"], "campaign lookup")
    return dim


def tag_names(df: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    """Adds utm_source, utm_medium and utm_campaign by byte-exact match of `name` in the lookup."""
    joined = df.join(prepare_lookup(lookup), F.col(name) == F.col("lookup_name"), "left")
    transactional = F.coalesce("lookup_transactional", F.lit(False))
    return joined.withColumns(
        {
            "utm_source": F.when(transactional, F.lit(TRANSACTIONAL_SOURCE)).otherwise(F.lit("")),
            "utm_medium": F.when(transactional, F.lit(TRANSACTIONAL_MEDIUM)).otherwise(F.lit("")),
            "utm_campaign": F.coalesce("lookup_campaign", F.lit("")),
        }
    ).drop("lookup_name", "lookup_campaign", "lookup_transactional")


def mailing_stats(
    report: DataFrame,
    lookup: DataFrame,
    as_of: dt.date,
    since: dt.date = HISTORY_START,
) -> DataFrame:
    """The 15-column mailing statistics for report dates from `since` through the day before `as_of`.

    Every report row in range gives one row; exact repeats stay. An invalid date fails the job.
    """
    check_report_columns(report)
    first, last = since, as_of - dt.timedelta(days=1)
    typed = report.select(
        report_date(clean_text("ReportDate")).alias("date"),
        clean_text("ReportMessageName").alias("mailing_name"),
        *[counter_value(src, src).alias(dst) for src, dst in REPORT_COUNTERS.items()],
        start_minute(clean_text("ReportStartDate")).alias("start_date"),
        clean_text("ReportChannel").alias("channel"),
        clean_text("ReportCampaign").alias("campaign"),
        clean_text("ReportCategory").alias("category"),
        clean_text("ReportMailingId").alias("mailing_id"),
    ).where(F.col("date").between(F.lit(first), F.lit(last)))
    return conform(tag_names(typed, "mailing_name", lookup), MAILING_STATS_SCHEMA)


def history_window(stats: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Statistics rows dated from `since` through the day before `as_of`, both inclusive."""
    return stats.where(F.col("date").between(F.lit(since), F.lit(as_of - dt.timedelta(days=1))))


def sorted_with_rank(stats: DataFrame) -> DataFrame:
    """Rows in ascending date order with date_rank: 1 plus the number of distinct earlier dates.

    Ranks are computed over the distinct dates only, one row per day of the range, and joined back.
    """
    dates = stats.select("date").distinct()
    ranked = dates.select("date", F.dense_rank().over(Window.orderBy("date")).cast("long").alias("date_rank"))
    return stats.join(ranked, "date").select(*MAILING_STATS_NAMES, "date_rank").orderBy("date")


def name_volume(report: DataFrame) -> DataFrame:
    """Per distinct cleaned mailing name: report rows, sends, and the first and last report date."""
    return report.groupBy(clean_text("ReportMessageName").alias("mailing_name")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum(counter_value("ReportSends", "ReportSends")).cast("long").alias("sends"),
        F.min(day_first_date("ReportDate")).alias("first_date"),
        F.max(day_first_date("ReportDate")).alias("last_date"),
    )


def campaign_tags(report: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct cleaned mailing name with its UTM tags and number of report rows."""
    names = report.groupBy(clean_text("ReportMessageName").alias("mailing_name")).agg(
        F.count(F.lit(1)).alias("report_rows")
    )
    return tag_names(names, "mailing_name", lookup).select(
        "mailing_name", "utm_source", "utm_medium", "utm_campaign", "report_rows"
    )


def lookup_misses(report: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct cleaned mailing names with no byte-exact lookup entry, with volume and date span."""
    names = prepare_lookup(lookup).select(F.col("lookup_name").alias("mailing_name"))
    return name_volume(report).join(names, "mailing_name", "left_anti")


@F.pandas_udf(T.StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """NFKC, then full case folding, then white space trimmed and inner runs made one space."""

    def one(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", text).casefold().split())

    return names.map(one)


def lookup_near_misses(report: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report names that miss the lookup only by case, white space or Unicode form.

    Normal forms are computed once per distinct name (an Arrow-batched pandas function, since Spark
    has no Unicode normalisation), then names and lookup entries are joined on them.
    """
    names = report.groupBy(clean_text("ReportMessageName").alias("mailing_name")).agg(
        F.count(F.lit(1)).alias("report_rows")
    )
    dim = prepare_lookup(lookup)
    missed = names.join(dim.select(F.col("lookup_name").alias("mailing_name")), "mailing_name", "left_anti")
    keyed = missed.withColumn("norm", normal_form("mailing_name"))
    entries = dim.select("lookup_name", "lookup_campaign", normal_form("lookup_name").alias("norm"))
    return keyed.join(entries, "norm").select(
        "mailing_name",
        "lookup_name",
        F.col("lookup_campaign").alias("utm_campaign"),
        "report_rows",
    )


def stale_names(stats: DataFrame, lookup: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Lookup entries whose exact name no row of `stats` has used in the `days` days before `as_of`, and their last use."""
    used = stats.groupBy("mailing_name").agg(F.max("date").alias("last_used"))
    entries = lookup.select("mailing_name", "utm_campaign", "transactional").join(used, "mailing_name", "left")
    return entries.where(F.col("last_used").isNull() | (F.col("last_used") < F.lit(as_of - dt.timedelta(days=days))))


COUNTER_PROBLEMS = ("blank_counter", "fraction_counter", "bad_counter")


def report_problems(report: DataFrame) -> DataFrame:
    """One row per (report row, problem) for blank or malformed dates, names and counters."""
    date_ok = day_first_date("ReportDate").isNotNull()
    start = F.col("ReportStartDate")
    name = F.col("ReportMessageName")
    checks = [
        (~date_ok | blank("ReportDate"), "bad_date", "ReportDate"),
        (blank(start), "blank_start", "ReportStartDate"),
        (~blank(start) & day_first_minute(start).isNull(), "bad_start", "ReportStartDate"),
        (name.isNull() | (name == ""), "blank_name", "ReportMessageName"),
        (F.coalesce(name.rlike("[\r\n]"), F.lit(False)), "line_break", "ReportMessageName"),
    ]
    for counter in REPORT_COUNTERS:
        c = F.col(counter)
        number = decimal_number(c)
        is_blank = c.isNull() | (c == "")
        checks += [
            (is_blank, "blank_counter", counter),
            (~is_blank & number.isNotNull() & (number != F.floor(number)), "fraction_counter", counter),
            (~is_blank & number.isNull(), "bad_counter", counter),
        ]
    found = F.filter(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(p).alias("problem"), F.lit(f).alias("field")))
                for cond, p, f in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return report.select(
        F.col("ReportDate").alias("report_date"),
        F.col("ReportMailingId").alias("mailing_id"),
        F.col("ReportMessageName").alias("mailing_name"),
        F.inline(found),
    )


def campaign_performance(stats: DataFrame) -> DataFrame:
    """Counter sums per (campaign tag, month) with open and click rates over delivered mails."""
    monthly = stats.groupBy("utm_campaign", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        *[F.sum(c).cast("long").alias(c) for c in REPORT_COUNTERS.values()],
    )
    delivered = F.col("delivered")
    return monthly.withColumns(
        {
            "open_rate": F.when(delivered != 0, F.col("opened") / delivered),
            "click_rate": F.when(delivered != 0, F.col("clicked") / delivered),
        }
    )
