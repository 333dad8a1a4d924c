"""Reports that follow visitors through the log export, with or without a purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skymart.operators import log_reports as reports
from skymart.operators.orders import BOOKING_KEY
from skymart.plans.ingest import DEFAULT_AS_OF, LOG_PARSE_ARRAYS_SQL, MART_KEYS_SQL, log_parse_arrays, refreshed_mart
from skymart.schemas import VISIT_FIELDS
from skymart.sources.tables import read_input


def goal_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which site goals lead to a purchase."""
    return reports.goal_conversion(log_parse_arrays(spark, tables_dir))


def first_touch_attribution(spark: SparkSession, tables_dir: str, lookback: int = 7) -> DataFrame:
    """Purchases credited to the traffic source that first brought the visitor, beside the last one."""
    return reports.first_touch_attribution(log_parse_arrays(spark, tables_dir), lookback)


def campaign_booking_conversion(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How mailings convert, after the weekly chain has brought the mart up to date."""
    mart = refreshed_mart(spark, tables_dir, as_of).read(spark, key=[BOOKING_KEY])
    return reports.campaign_booking_conversion(read_input(spark, tables_dir, "visit_log"), mart, as_of)


# Expected results as DuckDB SQL over the landed `visit_log` and `visits` tables.
GOAL_CONVERSION_SQL = f"""WITH l AS ({LOG_PARSE_ARRAYS_SQL}),
v AS (SELECT visitID, bool_or(len(purchaseID) > 0) AS bought FROM l GROUP BY visitID),
g AS (SELECT DISTINCT visitID, clientID, unnest(goalsID) AS goal_id FROM l),
s AS (SELECT goal_id, count(DISTINCT visitID) AS visits, count(DISTINCT clientID) AS clients,
        count(DISTINCT visitID) FILTER (WHERE bought) AS purchase_visits
      FROM g JOIN v USING (visitID) GROUP BY goal_id)
SELECT goal_id, visits, clients, purchase_visits, purchase_visits / visits AS conversion,
  (SELECT count(*) FILTER (WHERE bought) / nullif(count(*), 0) FROM v
   WHERE visitID NOT IN (SELECT g.visitID FROM g WHERE g.goal_id = s.goal_id)) AS other_conversion
FROM s"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""WITH l AS (SELECT DISTINCT {", ".join(VISIT_FIELDS)} FROM ({LOG_PARSE_ARRAYS_SQL})),
p AS (SELECT row_number() OVER () AS n, * FROM l WHERE len(purchaseID) > 0),
f AS (SELECT p.n, arg_min(l.lastsignTrafficSource, (l.date, l.visitID, l.lastsignTrafficSource)) AS first_source
      FROM p JOIN l ON p.clientID = l.clientID AND l.date BETWEEN p.date - 7 AND p.date GROUP BY p.n)
SELECT first_source, lastsignTrafficSource AS last_source, count(DISTINCT visitID) AS purchase_visits,
  count(DISTINCT clientID) AS clients, sum(coalesce(list_sum(purchaseRevenue), 0)) AS revenue
FROM p JOIN f USING (n) GROUP BY ALL"""

CAMPAIGN_BOOKING_CONVERSION_SQL = f"""WITH e AS (
  SELECT coalesce(UTMCampaign, '') AS utm_campaign, CAST(date_trunc('month', TRY_CAST(date AS DATE)) AS DATE) AS month,
    TRY_CAST(visitID AS DECIMAL(20,0)) AS visit, TRY_CAST(purchaseID AS VARCHAR[]) AS keys
  FROM visit_log WHERE UTMMedium = 'email' AND TRY_CAST(date AS DATE) < DATE '2024-10-13'),
ok AS (SELECT * FROM e WHERE visit IS NOT NULL AND keys IS NOT NULL),
b AS (SELECT utm_campaign, month, count(DISTINCT key) AS bookings
      FROM (SELECT utm_campaign, month, unnest(keys) AS key FROM ok) WHERE key IN ({MART_KEYS_SQL}) GROUP BY ALL)
SELECT utm_campaign, month, count(DISTINCT visit) AS visits,
  count(DISTINCT visit) FILTER (WHERE len(keys) > 0) AS purchase_visits, coalesce(any_value(bookings), 0) AS bookings,
  count(DISTINCT visit) FILTER (WHERE len(keys) > 0) / count(DISTINCT visit) AS conversion
FROM ok LEFT JOIN b USING (utm_campaign, month) GROUP BY utm_campaign, month"""
