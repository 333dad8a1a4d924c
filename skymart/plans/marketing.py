"""Jobs that choose audiences and offers for mailings and weigh the channels that bring purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skymart.operators import bundles, clients, revenue, source_paths
from skymart.plans.ingest import DEFAULT_AS_OF, LOG_PARSE_ARRAYS_SQL, log_parse_arrays
from skymart.plans.orders import ORDERS_MART_SQL, mart_frame
from skymart.schemas import TRACKED_CATEGORIES
from skymart.session import checkpointed
from skymart.sources.tables import read_input


def abandoned_carts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Visitors who left products in the cart in the last `days` and have bought nothing since."""
    return clients.abandoned_carts(log_parse_arrays(spark, tables_dir), read_input(spark, tables_dir, "visits"), as_of, days)


def client_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """How recently, how often and for how much each client booked, with scores."""
    return clients.client_segments(mart_frame(spark, tables_dir), as_of)


def rebooking_propensity(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 9, 1), horizon: int = 30
) -> DataFrame:
    """The chance of each client booking again within `horizon` days."""
    return clients.rebooking_propensity(read_input(spark, tables_dir, "visits"), as_of, horizon)


def product_bundles(spark: SparkSession, tables_dir: str, one_in: int = 200) -> DataFrame:
    """Categories that one in `one_in` bookings or more hold together."""
    return bundles.product_bundles(mart_frame(spark, tables_dir), one_in)


def removal_effect_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases shared out among traffic sources over visitors' whole paths."""
    return source_paths.removal_effect_attribution(log_parse_arrays(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded revenue by month and what became of it. Fails if it disagrees with the orders mart."""
    found = checkpointed(revenue.revenue_reconciliation(read_input(spark, tables_dir, "visits")))
    revenue.check_with_mart(found, mart_frame(spark, tables_dir))
    return found


# Expected results as DuckDB SQL over the landed `visit_log` and `visits` tables.
ABANDONED_CARTS_SQL = f"""WITH l AS (SELECT * FROM ({LOG_PARSE_ARRAYS_SQL}) WHERE date < DATE '2024-10-13'),
c AS (SELECT * FROM l WHERE len(purchaseID) = 0 AND len(productsID) > 0 AND clientID IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY clientID ORDER BY date DESC, visitID DESC) = 1),
b AS (SELECT clientID, date FROM visits WHERE date < DATE '2024-10-13'
      UNION ALL SELECT clientID, date FROM l WHERE len(purchaseID) > 0)
SELECT clientID, visitID, date AS cart_date, productsID AS products,
  coalesce(list_sum([coalesce(productsPrice[i] * productsQuantity[i], 0) FOR i IN range(1, len(productsID) + 1)]), 0) AS cart_value
FROM c WHERE date >= DATE '2024-10-13' - 7
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.clientID = c.clientID AND b.date >= c.date)"""

CLIENT_SEGMENTS_SQL = f"""WITH m AS ({ORDERS_MART_SQL}),
c AS (SELECT clientID, DATE '2024-10-01' - max(purchaseDate) AS days_since, count(*) AS bookings, round(sum(Revenue), 2) AS revenue
      FROM m WHERE purchaseDate < DATE '2024-10-01' AND purchaseDate <> DATE '1970-01-01' GROUP BY clientID)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY bookings) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM c"""

_HELD = " + ".join(f"(CASE WHEN {name} > 0 THEN {2**i} ELSE 0 END)" for i, name in enumerate(sorted(TRACKED_CATEGORIES)))
PRODUCT_BUNDLES_SQL = f"""WITH m AS (SELECT {_HELD} AS held, count(*) AS n FROM ({ORDERS_MART_SQL}) GROUP BY ALL),
s AS (SELECT r AS items, sum(n) AS n FROM m JOIN range(1, {2 ** len(TRACKED_CATEGORIES)}) t(r) ON held & r = r GROUP BY r),
c AS (SELECT unnest({sorted(TRACKED_CATEGORIES)}) AS name, unnest(range({len(TRACKED_CATEGORIES)})) AS i),
t AS (SELECT sum(n) AS n FROM m),
f AS (SELECT * FROM s WHERE n * 200 >= (SELECT n FROM t))
SELECT (SELECT string_agg(name, ',' ORDER BY i) FROM c x WHERE (f.items - (1 << c.i)) & (1 << x.i) > 0) AS items,
  c.name AS added, f.n AS bookings, f.n / a.n AS confidence, f.n / a.n / (b.n / t.n) AS lift
FROM f JOIN c ON f.items & (1 << c.i) > 0 JOIN s a ON a.items = f.items - (1 << c.i) JOIN s b ON b.items = 1 << c.i, t"""

REVENUE_RECONCILIATION_SQL = """WITH v AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM visits)),
p AS (SELECT id, date, purchaseRevenue, productsPurchaseID, purchaseID, unnest(purchaseID) AS key,
        unnest(range(1, len(purchaseID) + 1)) AS j FROM v),
o AS (SELECT date, key, coalesce(purchaseRevenue[j], 0) AS revenue,
        CASE WHEN list_position(purchaseID, key) < j THEN 'repeated_in_visit'
             WHEN coalesce(split_part(key, '&', 2), '') = '' THEN 'no_booking_code'
             WHEN NOT coalesce(list_contains(productsPurchaseID, key), false) THEN 'no_product_line' END AS lost
      FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY key, lost IS NULL ORDER BY revenue DESC, date) AS place FROM o)
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  coalesce(lost, CASE WHEN place = 1 THEN 'in_mart' ELSE 'other_visit' END) AS outcome, count(*) AS purchases, sum(revenue) AS revenue
FROM r GROUP BY ALL"""
