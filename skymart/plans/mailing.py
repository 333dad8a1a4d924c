"""Jobs over the e-mail campaign report and the campaign lookup.

`mailing_stats` is the daily refresh: it replaces the statistics table with the cleaned, tagged
history from the fixed start date through the day before the run date. The other functions are the
checks and reports a data team runs around it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators import mailing as ops
from skymart.operators.orders import orders_mart
from skymart.plans.orders import ORDERS_MART_SQL
from skymart.schemas import MAILING_STATS_NAMES, REPORT_COUNTERS
from skymart.session import run_folder
from skymart.sources.tables import SnapshotTable, read_input

DEFAULT_AS_OF = dt.date(2024, 10, 13)


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "mailing_report")


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "campaign_lookup")


def stats_frame(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The mailing statistics for a run date, not written anywhere."""
    return ops.mailing_stats(_report(spark, tables_dir), _lookup(spark, tables_dir), as_of)


def refresh_mailing_stats(stats: DataFrame, table: SnapshotTable) -> DataFrame:
    """Replace `table` with `stats`, stored ordered by date; the old version stays until this commits."""
    table.replace(stats, sort_key="date")
    return table.read(stats.sparkSession)


def mailing_stats(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, location: str | None = None
) -> DataFrame:
    """Daily refresh of the mailing statistics; `as_of` is the run date, never read from the clock."""
    table = SnapshotTable(location or run_folder(spark, "mailing_stats"))
    return refresh_mailing_stats(stats_frame(spark, tables_dir, as_of), table)


def mailing_history_window(
    spark: SparkSession,
    tables_dir: str,
    since: dt.date = dt.date(2024, 1, 1),
    as_of: dt.date = dt.date(2024, 7, 1),
) -> DataFrame:
    """Statistics rows dated from `since` through the day before `as_of`."""
    start = max(since, ops.HISTORY_START)
    return ops.mailing_stats(_report(spark, tables_dir), _lookup(spark, tables_dir), as_of, since=start)


def mailing_stats_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sorted_with_rank(stats_frame(spark, tables_dir))


def report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_text(_report(spark, tables_dir))


def report_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_projection(ops.report_text(_report(spark, tables_dir)))


def report_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_dates(_report(spark, tables_dir))


def report_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_counters(_report(spark, tables_dir))


def report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.report_problems(_report(spark, tables_dir))


def campaign_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.campaign_tags(_report(spark, tables_dir), _lookup(spark, tables_dir))


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lookup_misses(_report(spark, tables_dir), _lookup(spark, tables_dir))


def lookup_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lookup_near_misses(_report(spark, tables_dir), _lookup(spark, tables_dir))


def stale_mailing_names(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Lookup entries to consider for pruning; the lookup itself stays as it is."""
    return ops.stale_names(stats_frame(spark, tables_dir, as_of), _lookup(spark, tables_dir), as_of, days)


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.campaign_performance(stats_frame(spark, tables_dir))


def attribute_campaigns(stats: DataFrame, lookup: DataFrame, visits: DataFrame, mart: DataFrame) -> DataFrame:
    """Per lookup campaign: mailing volume, e-mail visits and bookings arriving with its tag.

    Each side is aggregated to one row per campaign before the joins, so only campaign-level rows
    meet; visits are first restricted to the lookup's campaigns by a semi-join.
    """
    campaigns = lookup.select("utm_campaign").distinct()
    sent = stats.groupBy("utm_campaign").agg(
        *[F.sum(c).cast("long").alias(n) for c, n in (("send", "sends"), ("opened", "opened"), ("clicked", "clicked"))]
    )
    email_visits = (
        visits.where(F.col("UTMMedium") == F.lit("email"))
        .select(F.col("UTMCampaign").alias("utm_campaign"), "visitID")
        .join(campaigns, "utm_campaign", "left_semi")
        .distinct()
        .groupBy("utm_campaign")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    bookings = (
        mart.select(F.col("UTMCampaign").alias("utm_campaign"), "Revenue")
        .join(campaigns, "utm_campaign", "left_semi")
        .groupBy("utm_campaign")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("Revenue").alias("revenue"))
    )
    out = campaigns.join(sent, "utm_campaign", "left").join(email_visits, "utm_campaign", "left")
    out = out.join(bookings, "utm_campaign", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "utm_campaign",
        F.coalesce("sends", zero).alias("sends"),
        F.coalesce("opened", zero).alias("opened"),
        F.coalesce("clicked", zero).alias("clicked"),
        F.coalesce("visits", zero).alias("visits"),
        F.coalesce("bookings", zero).alias("bookings"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = read_input(spark, tables_dir, "visits")
    return attribute_campaigns(
        stats_frame(spark, tables_dir), _lookup(spark, tables_dir), visits, orders_mart(visits)
    )


# Expected results as DuckDB SQL over the landed `mailing_report` and `campaign_lookup` tables.
def _clean(c: str) -> str:
    return f"coalesce(replace(replace({c}, chr(13), ''), chr(10), ''), '')"


def _day_first(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
    )


def _counter(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 0 "
        f"ELSE CAST(round_even(CAST(trim({c}) AS DECIMAL(38,10)), 0) AS BIGINT) END"
    )


def _start(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN '' "
        f"ELSE strftime(strptime({c}, '%d.%m.%Y %H:%M'), '%Y-%m-%d %H:%M') END"
    )


_COUNTER_SQL = ",\n  ".join(f"{_counter(src)} AS {dst}" for src, dst in REPORT_COUNTERS.items())

_STATS_ROWS = f"""SELECT {_day_first(_clean('r.ReportDate'))} AS date, {_clean('r.ReportMessageName')} AS mailing_name,
  CASE WHEN l.transactional THEN 'booking' ELSE '' END AS utm_source,
  CASE WHEN l.transactional THEN 'email' ELSE '' END AS utm_medium,
  coalesce(l.utm_campaign, '') AS utm_campaign,
  {_COUNTER_SQL},
  {_start(_clean('r.ReportStartDate'))} AS start_date,
  {_clean('r.ReportChannel')} AS channel, {_clean('r.ReportCampaign')} AS campaign,
  {_clean('r.ReportCategory')} AS category, {_clean('r.ReportMailingId')} AS mailing_id
FROM mailing_report r LEFT JOIN campaign_lookup l ON {_clean('r.ReportMessageName')} = l.mailing_name"""


def _stats_between(first: str, last: str) -> str:
    return f"SELECT * FROM ({_STATS_ROWS}) WHERE date BETWEEN DATE '{first}' AND DATE '{last}'"


MAILING_STATS_SQL = _stats_between("2023-06-01", "2024-10-12")
MAILING_HISTORY_WINDOW_SQL = _stats_between("2024-01-01", "2024-06-30")
MAILING_STATS_SORTED_SQL = (
    f"SELECT *, dense_rank() OVER (ORDER BY date) AS date_rank FROM ({MAILING_STATS_SQL})"
)

REPORT_SCAN_SQL = "SELECT " + ", ".join(
    ops.REPORT_COLUMNS
) + " FROM mailing_report"

REPORT_PROJECTION_SQL = (
    "SELECT "
    + ", ".join(
        f"{c} AS {n}"
        for c, n in zip([c for c in ops.REPORT_COLUMNS if c not in ops.REPORT_DROPPED], MAILING_STATS_NAMES)
    )
    + " FROM mailing_report"
)

REPORT_DATE_PARSE_SQL = f"""SELECT ReportDate AS report_date, {_day_first('ReportDate')} AS date,
  ReportStartDate AS report_start, {_start('ReportStartDate')} AS start_date FROM mailing_report"""

REPORT_COUNTERS_SQL = f"SELECT {_clean('ReportMailingId')} AS mailing_id, {_COUNTER_SQL} FROM mailing_report"

CAMPAIGN_TAGS_SQL = f"""SELECT n.mailing_name, CASE WHEN l.transactional THEN 'booking' ELSE '' END AS utm_source,
  CASE WHEN l.transactional THEN 'email' ELSE '' END AS utm_medium, coalesce(l.utm_campaign, '') AS utm_campaign,
  n.report_rows
FROM (SELECT {_clean('ReportMessageName')} AS mailing_name, count(*) AS report_rows FROM mailing_report GROUP BY 1) n
LEFT JOIN campaign_lookup l ON n.mailing_name = l.mailing_name"""

LOOKUP_MISSES_SQL = f"""SELECT {_clean('ReportMessageName')} AS mailing_name, count(*) AS report_rows,
  CAST(sum({_counter('ReportSends')}) AS BIGINT) AS sends,
  min({_day_first('ReportDate')}) AS first_date, max({_day_first('ReportDate')}) AS last_date
FROM mailing_report WHERE {_clean('ReportMessageName')} NOT IN (SELECT mailing_name FROM campaign_lookup)
GROUP BY 1"""

STALE_MAILING_NAMES_SQL = f"""SELECT l.mailing_name, l.utm_campaign, l.transactional, max(s.date) AS last_used
FROM campaign_lookup l LEFT JOIN ({MAILING_STATS_SQL}) s ON l.mailing_name = s.mailing_name
GROUP BY ALL HAVING max(s.date) IS NULL OR max(s.date) < DATE '2024-09-13'"""

CAMPAIGN_PERFORMANCE_SQL = f"""SELECT utm_campaign, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS report_rows,
  CAST(sum(send) AS BIGINT) AS send, CAST(sum(delivered) AS BIGINT) AS delivered, CAST(sum(opened) AS BIGINT) AS opened,
  CAST(sum(clicked) AS BIGINT) AS clicked, CAST(sum(unsubscribed) AS BIGINT) AS unsubscribed,
  CASE WHEN sum(delivered) = 0 THEN NULL ELSE sum(opened) / sum(delivered) END AS open_rate,
  CASE WHEN sum(delivered) = 0 THEN NULL ELSE sum(clicked) / sum(delivered) END AS click_rate
FROM ({MAILING_STATS_SQL}) GROUP BY 1, 2"""


def _problem_rows() -> str:
    blank = "({c} IS NULL OR {c} = '')"
    rows = [
        ("bad_date", "ReportDate", f"({_day_first('ReportDate')}) IS NULL"),
        ("blank_start", "ReportStartDate", "(ReportStartDate IS NULL OR trim(ReportStartDate) = '')"),
        (
            "bad_start",
            "ReportStartDate",
            "NOT (ReportStartDate IS NULL OR trim(ReportStartDate) = '') AND NOT coalesce(regexp_full_match("
            "ReportStartDate, '\\d{1,2}\\.\\d{1,2}\\.\\d{4} \\d{1,2}:\\d{1,2}') AND "
            "try_strptime(ReportStartDate, '%d.%m.%Y %H:%M') IS NOT NULL, false)",
        ),
        ("blank_name", "ReportMessageName", "(ReportMessageName IS NULL OR ReportMessageName = '')"),
        ("line_break", "ReportMessageName", "coalesce(regexp_matches(ReportMessageName, '[\\r\\n]'), false)"),
    ]
    for c in REPORT_COUNTERS:
        num = f"TRY_CAST(trim({c}) AS DECIMAL(38,10))"
        rows += [
            ("blank_counter", c, blank.format(c=c)),
            ("fraction_counter", c, f"NOT {blank.format(c=c)} AND {num} IS NOT NULL AND {num} <> floor({num})"),
            ("bad_counter", c, f"NOT {blank.format(c=c)} AND {num} IS NULL"),
        ]
    return "\nUNION ALL\n".join(
        f"SELECT ReportDate AS report_date, ReportMailingId AS mailing_id, ReportMessageName AS mailing_name, "
        f"'{p}' AS problem, '{f}' AS field FROM mailing_report WHERE {cond}"
        for p, f, cond in rows
    )


REPORT_VALIDATION_SQL = _problem_rows()

CAMPAIGN_ATTRIBUTION_SQL = f"""WITH stats AS ({MAILING_STATS_SQL}),
c AS (SELECT DISTINCT utm_campaign FROM campaign_lookup),
s AS (SELECT utm_campaign, sum(send) AS sends, sum(opened) AS opened, sum(clicked) AS clicked FROM stats GROUP BY 1),
v AS (SELECT UTMCampaign AS utm_campaign, count(DISTINCT visitID) AS visits FROM visits WHERE UTMMedium = 'email' GROUP BY 1),
m AS (SELECT UTMCampaign AS utm_campaign, count(*) AS bookings, sum(Revenue) AS revenue FROM (
  {ORDERS_MART_SQL}) GROUP BY 1)
SELECT c.utm_campaign, CAST(coalesce(s.sends, 0) AS BIGINT) AS sends, CAST(coalesce(s.opened, 0) AS BIGINT) AS opened,
  CAST(coalesce(s.clicked, 0) AS BIGINT) AS clicked, coalesce(v.visits, 0) AS visits,
  coalesce(m.bookings, 0) AS bookings, coalesce(m.revenue, 0.0) AS revenue
FROM c LEFT JOIN s USING (utm_campaign) LEFT JOIN v USING (utm_campaign) LEFT JOIN m USING (utm_campaign)"""
