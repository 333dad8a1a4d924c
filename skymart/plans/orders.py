"""Jobs and reports over stored visits: the orders mart and everything read from purchase lines.

Each function takes a session and the folder of landed tables and returns a DataFrame. The mart job
also stores its result; the reports compute the mart they need, and in production would read the
stored mart instead (every report here has a DataFrame form in `skymart.operators.order_reports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.operators import order_reports as reports
from skymart.operators import orders as mart_ops
from skymart.operators import sketches
from skymart.operators.arrival_order import orders_mart_arrival_order as orders_mart_arrival
from skymart.operators.graphs import connected_groups
from skymart.operators.visits import (
    POSITION,
    RUNNING,
    distinct_visits,
    product_lines as _product_lines,
    purchase_lines as _purchase_lines,
    unmatched_lines,
    visit_goals as _visit_goals,
    visit_purchases as _visit_purchases,
)
from skymart.schemas import MART_KEY, TRACKED_CATEGORIES
from skymart.session import run_folder
from skymart.sources.tables import SnapshotTable, read_input


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "visits")


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_visits(_visits(spark, tables_dir))


def mart_frame(spark: SparkSession, tables_dir: str, mode: str = POSITION) -> DataFrame:
    """The orders mart over the stored visits, not written anywhere."""
    return mart_ops.orders_mart(_visits(spark, tables_dir), mode)


def build_orders_mart(mart: DataFrame, table: SnapshotTable) -> DataFrame:
    """Store `mart` as the new complete version of `table`, ordered by visitID, and read it back.

    The previous version stays current until the new one has committed.
    """
    table.replace(mart, sort_key="visitID")
    return table.read(mart.sparkSession, key=MART_KEY)


def orders_mart(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild the orders mart from all stored visits (each line read at its own position)."""
    table = SnapshotTable(location or run_folder(spark, "orders_mart"))
    return build_orders_mart(mart_frame(spark, tables_dir, POSITION), table)


def orders_mart_running(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Rebuild the orders mart with the arrival-order line numbering, kept for comparison."""
    table = SnapshotTable(location or run_folder(spark, "orders_mart_running"))
    return build_orders_mart(mart_frame(spark, tables_dir, RUNNING), table)


def route_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_demand(mart_frame(spark, tables_dir))


def tariff_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tariff_mix(mart_frame(spark, tables_dir))


def ancillary_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ancillary_attach(mart_frame(spark, tables_dir))


def traffic_source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.traffic_source_orders(mart_frame(spark, tables_dir))


def daily_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_purchases(mart_frame(spark, tables_dir))


def client_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_orders(mart_frame(spark, tables_dir))


def approx_revenue_quantiles_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_quantiles_by_route(mart_frame(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_counts(mart_frame(spark, tables_dir))


def purchase_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_maxima(mart_frame(spark, tables_dir))


def first_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_route(mart_ops.booked_pairs(_visits(spark, tables_dir)))


def multi_visit_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.multi_visit_purchases(mart_ops.booked_pairs(_visits(spark, tables_dir)))


def route_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_passengers(mart_ops.booked_pairs(_visits(spark, tables_dir)))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue of booked purchases per product category and month."""
    return reports.category_revenue(mart_ops.booked_pairs(_visits(spark, tables_dir)))


def route_tariff_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fare mix of each route over months."""
    return reports.route_tariff_revenue_share(mart_frame(spark, tables_dir))


def repeat_booking_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients come back to book, by month of their first booking."""
    return reports.repeat_booking_cohorts(mart_frame(spark, tables_dir))


def mart_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits = _visits(spark, tables_dir)
    own, running = (mart_ops.orders_mart(visits, mode, keep_key=True) for mode in (POSITION, RUNNING))
    return reports.mart_mode_differences(own, running)


def visit_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _visit_purchases(_distinct(spark, tables_dir)).drop("affiliation")


def purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _purchase_lines(_distinct(spark, tables_dir)).select(
        "visitID",
        "purchase_pos",
        "line_pos",
        "purchase_key",
        "category",
        "product_id",
        "variant",
        "quantity",
        "price",
    )


def line_ordinal_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.line_ordinal_running(_distinct(spark, tables_dir))


def ticket_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ticket_routes(_distinct(spark, tables_dir))


def out_of_order_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.out_of_order_visits(_distinct(spark, tables_dir))


def purchases_without_pnr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchases_without_pnr(_distinct(spark, tables_dir))


def purchase_key_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_key_parts(_visits(spark, tables_dir))


def affiliation_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.affiliation_revenue(_distinct(spark, tables_dir))


def misaligned_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.misaligned_visits(_distinct(spark, tables_dir))


def product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _product_lines(_distinct(spark, tables_dir))


def unmatched_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_lines(_distinct(spark, tables_dir))


def visit_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _visit_goals(_distinct(spark, tables_dir))


def orders_mart_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart built by running counts over each visit's rows in arrival order, copies included."""
    return orders_mart_arrival(_visits(spark, tables_dir))


def client_booking_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients linked, directly or through others, by booking keys they share, grouped."""
    pairs = mart_ops.booked_pairs(_visits(spark, tables_dir))
    return connected_groups(pairs.select("clientID", "purchase_key"))


def approx_clients_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.clients_per_campaign(_visits(spark, tables_dir))


def approx_distinct_bookings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.distinct_bookings_by_day(_visits(spark, tables_dir))


# Expected results as DuckDB SQL over the landed `visits` table, written on the flat arrays with explicit
# unnesting and joins, independent of the Spark plans above.
_VISIT_ROWS = "v AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM visits))"
_PURCHASE_ROWS = """p AS (
  SELECT rid, visitID, j, purchaseID[j] AS pkey,
         coalesce(purchaseRevenue[j], 0.0) AS revenue,
         coalesce(purchaseDateTime[j], TIMESTAMP '1970-01-01 00:00:00') AS ptime
  FROM (SELECT rid, visitID, purchaseID, purchaseRevenue, purchaseDateTime,
               unnest(generate_series(1, len(purchaseID))) AS j FROM v))"""
_FIRST_PURCHASE_ROWS = "pf AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY rid, pkey ORDER BY j) = 1)"
_LINE_ROWS = """l AS (
  SELECT rid, visitID, clientID, lastsignTrafficSource, UTMSource, UTMCampaign,
         productsID AS visit_products, i, productsPurchaseID[i] AS lkey,
         coalesce(productsCategory1[i], '') AS cat, coalesce(productsID[i], '') AS pid,
         coalesce(productsVariant[i], '') AS var, coalesce(productsQuantity[i], 0) AS qty,
         coalesce(productsPrice[i], 0.0) AS price
  FROM (SELECT *, unnest(generate_series(1, len(productsPurchaseID))) AS i FROM v))"""
_PAIR_ROWS = """pairs AS (
  SELECT l.*, pf.j, pf.revenue, pf.ptime,
         split_part(l.lkey, '&', 1) AS pay, split_part(l.lkey, '&', 2) AS pnr,
         split_part(l.lkey, '&', 3) AS ln,
         CASE WHEN l.cat <> 'ticket' THEN ''
              WHEN list_contains(l.visit_products, split_part(l.pid, '-', 2) || '-' || split_part(l.pid, '-', 1))
              THEN 'RT' ELSE 'OW' END AS trip
  FROM l JOIN pf ON l.rid = pf.rid AND l.lkey = pf.pkey)"""
_RUNNING_PAIR_ROWS = """rk AS (
  SELECT l.rid, l.visitID, l.clientID, l.lastsignTrafficSource, l.UTMSource, l.UTMCampaign, l.lkey,
         p.j, l.i, p.revenue, p.ptime,
         row_number() OVER (PARTITION BY l.rid ORDER BY p.j, l.i) AS k
  FROM l JOIN p ON l.rid = p.rid AND l.lkey = p.pkey),
pairs AS (
  SELECT rk.*, coalesce(v.productsCategory1[rk.k], '') AS cat, coalesce(v.productsID[rk.k], '') AS pid,
         coalesce(v.productsVariant[rk.k], '') AS var,
         split_part(rk.lkey, '&', 1) AS pay, split_part(rk.lkey, '&', 2) AS pnr,
         split_part(rk.lkey, '&', 3) AS ln,
         CASE WHEN coalesce(v.productsCategory1[rk.k], '') <> 'ticket' THEN ''
              WHEN list_contains(v.productsID, split_part(coalesce(v.productsID[rk.k], ''), '-', 2) || '-'
                                 || split_part(coalesce(v.productsID[rk.k], ''), '-', 1))
              THEN 'RT' ELSE 'OW' END AS trip
  FROM rk JOIN v ON rk.rid = v.rid)"""

_CATEGORY_COUNTS_SQL = ",\n  ".join(
    f"count(*) FILTER (WHERE cat = '{c}') AS {c}" for c in TRACKED_CATEGORIES
)

_MART_SELECT = f"""SELECT max(visitID) AS visitID, max(clientID) AS clientID, max(pnr) AS PNR, max(ln) AS LastName,
  max(pay) AS PaymentID, max(coalesce(lastsignTrafficSource, '')) AS TrafficSource,
  max(coalesce(UTMSource, '')) AS UTMSource, max(coalesce(UTMCampaign, '')) AS UTMCampaign,
  {_CATEGORY_COUNTS_SQL},
  max(revenue) AS Revenue,
  arg_min(CASE WHEN cat = 'ticket' THEN split_part(pid, '-', 1) ELSE '' END, (visitID, j, i)) AS departure,
  arg_min(CASE WHEN cat = 'ticket' THEN split_part(pid, '-', 2) ELSE '' END, (visitID, j, i)) AS arrival,
  max(CASE WHEN cat = 'ticket' THEN var ELSE '' END) AS tariff,
  max(CASE WHEN pid = '' THEN '' ELSE trip END) AS type,
  max(CAST(ptime AS DATE)) AS purchaseDate,
  max(strftime(ptime, '%H:%M:%S')) AS purchaseTime
FROM pairs WHERE pnr <> '' GROUP BY lkey"""

_POSITION_CTES = ",\n".join([_VISIT_ROWS, _PURCHASE_ROWS, _FIRST_PURCHASE_ROWS, _LINE_ROWS, _PAIR_ROWS])
_RUNNING_CTES = ",\n".join([_VISIT_ROWS, _PURCHASE_ROWS, _LINE_ROWS, _RUNNING_PAIR_ROWS])

ORDERS_MART_SQL = f"WITH {_POSITION_CTES}\n{_MART_SELECT}"


def orders_mart_sql(source: str) -> str:
    """The orders mart expected-result SQL over another relation with the visits columns."""
    return ORDERS_MART_SQL.replace("SELECT DISTINCT * FROM visits", f"SELECT DISTINCT * FROM {source}")


ORDERS_MART_RUNNING_SQL = f"WITH {_RUNNING_CTES}\n{_MART_SELECT}"


def _over_mart(select: str) -> str:
    return f"WITH mart AS ({ORDERS_MART_SQL})\n{select}"


ROUTE_DEMAND_SQL = _over_mart(
    """SELECT departure, arrival, count(*) AS bookings, count(*) FILTER (WHERE type = 'RT') AS round_trips,
  count(*) FILTER (WHERE type = 'OW') AS one_ways, CAST(sum(ticket) AS BIGINT) AS tickets,
  max(Revenue) AS max_revenue
FROM mart WHERE departure <> '' GROUP BY departure, arrival"""
)

TARIFF_MIX_SQL = _over_mart(
    """SELECT tariff, count(*) AS bookings, count(*) FILTER (WHERE type = 'RT') AS round_trips,
  count(*) FILTER (WHERE type = 'OW') AS one_ways, count(*) FILTER (WHERE type = '') AS no_ticket,
  sum(Revenue) AS revenue
FROM mart GROUP BY tariff"""
)

ANCILLARY_ATTACH_SQL = _over_mart(
    "SELECT category, bookings_with, ticket_bookings_with, attach_rate, lines FROM (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS category, count(*) FILTER (WHERE {c} > 0) AS bookings_with,
  count(*) FILTER (WHERE {c} > 0 AND ticket > 0) AS ticket_bookings_with,
  CASE WHEN count(*) FILTER (WHERE ticket > 0) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE {c} > 0 AND ticket > 0) / count(*) FILTER (WHERE ticket > 0) END AS attach_rate,
  CAST(coalesce(sum({c}), 0) AS BIGINT) AS lines FROM mart"""
        for c in TRACKED_CATEGORIES
        if c != "ticket"
    )
    + ")"
)

TRAFFIC_SOURCE_ORDERS_SQL = _over_mart(
    """SELECT TrafficSource, UTMSource, UTMCampaign, count(*) AS bookings,
  count(*) FILTER (WHERE type = 'RT') AS round_trips, CAST(sum(ticket) AS BIGINT) AS tickets,
  sum(Revenue) AS revenue
FROM mart GROUP BY TrafficSource, UTMSource, UTMCampaign"""
)

DAILY_PURCHASES_SQL = _over_mart(
    """SELECT purchaseDate, count(*) AS bookings, CAST(sum(ticket) AS BIGINT) AS tickets, sum(Revenue) AS revenue,
  max(Revenue) AS max_revenue
FROM mart GROUP BY purchaseDate"""
)

CLIENT_ORDERS_SQL = _over_mart(
    """SELECT clientID, count(*) AS bookings, count(*) FILTER (WHERE type = 'RT') AS round_trips,
  sum(Revenue) AS revenue, min(purchaseDate) AS first_date, max(purchaseDate) AS last_date
FROM mart GROUP BY clientID"""
)

ROUTE_TARIFF_REVENUE_SHARE_SQL = _over_mart(
    """SELECT departure, arrival, CAST(date_trunc('month', purchaseDate) AS DATE) AS month, tariff, count(*) AS bookings,
  sum(Revenue) AS revenue, count(*) / sum(count(*)) OVER w AS booking_share,
  sum(Revenue) / nullif(sum(sum(Revenue)) OVER w, 0) AS revenue_share
FROM mart WHERE departure <> '' GROUP BY 1, 2, 3, 4
WINDOW w AS (PARTITION BY departure, arrival, CAST(date_trunc('month', purchaseDate) AS DATE))"""
)

REPEAT_BOOKING_COHORTS_SQL = _over_mart(
    """, b AS (SELECT *, min(purchaseDate) OVER (PARTITION BY clientID) AS first_date FROM mart
  WHERE purchaseDate <> DATE '1970-01-01'),
c AS (SELECT *, CAST(date_trunc('month', first_date) AS DATE) AS cohort,
  CAST(date_diff('month', first_date, purchaseDate) AS INTEGER) AS months_after FROM b),
n AS (SELECT cohort, count(DISTINCT clientID) AS everyone FROM c GROUP BY cohort)
SELECT cohort, months_after, count(DISTINCT clientID) AS clients, count(*) AS bookings, sum(Revenue) AS revenue,
  count(DISTINCT clientID) / any_value(everyone) AS retention
FROM c JOIN n USING (cohort) GROUP BY cohort, months_after"""
)

CATEGORY_COUNTS_SQL = _over_mart(
    "SELECT PaymentID, PNR, LastName, " + ", ".join(TRACKED_CATEGORIES) + " FROM mart"
)

PURCHASE_MAXIMA_SQL = _over_mart(
    """SELECT PaymentID, PNR, LastName, visitID, clientID, TrafficSource, UTMSource, UTMCampaign, Revenue,
  tariff, type, purchaseDate, purchaseTime FROM mart"""
)

FIRST_ROUTE_SQL = f"""WITH {_POSITION_CTES},
f AS (SELECT lkey, arg_min((visitID, j, i, cat, pid), (visitID, j, i)) AS r FROM pairs WHERE pnr <> '' GROUP BY lkey)
SELECT split_part(lkey, '&', 1) AS PaymentID, split_part(lkey, '&', 2) AS PNR, split_part(lkey, '&', 3) AS LastName,
  r[1] AS first_visit, CAST(r[2] AS INTEGER) AS first_purchase_pos, CAST(r[3] AS INTEGER) AS first_line_pos,
  CASE WHEN r[4] = 'ticket' THEN split_part(r[5], '-', 1) ELSE '' END AS departure,
  CASE WHEN r[4] = 'ticket' THEN split_part(r[5], '-', 2) ELSE '' END AS arrival
FROM f"""

MULTI_VISIT_PURCHASES_SQL = f"""WITH {_POSITION_CTES}
SELECT split_part(lkey, '&', 1) AS PaymentID, split_part(lkey, '&', 2) AS PNR, split_part(lkey, '&', 3) AS LastName,
  count(DISTINCT visitID) AS visits, min(visitID) AS first_visit, max(visitID) AS last_visit, count(*) AS lines
FROM pairs WHERE pnr <> '' GROUP BY lkey HAVING count(DISTINCT visitID) > 1"""

ROUTE_PASSENGERS_SQL = f"""WITH {_POSITION_CTES}
SELECT pid AS route, var AS tariff, CAST(sum(qty) AS BIGINT) AS passengers, count(*) AS lines,
  count(DISTINCT lkey) AS bookings
FROM pairs WHERE pnr <> '' AND cat = 'ticket' GROUP BY pid, var"""

CATEGORY_REVENUE_SQL = f"""WITH {_POSITION_CTES}
SELECT cat AS category, CAST(date_trunc('month', ptime) AS DATE) AS month, count(*) AS lines,
  CAST(sum(qty) AS BIGINT) AS quantity, sum(price * qty) AS revenue, count(DISTINCT lkey) AS bookings
FROM pairs WHERE pnr <> '' GROUP BY 1, 2"""

CLIENT_BOOKING_GROUPS_SQL = f"""WITH RECURSIVE {_POSITION_CTES},
e AS (SELECT DISTINCT clientID AS c, lkey AS k FROM pairs WHERE pnr <> ''),
link AS (SELECT DISTINCT a.c AS a, b.c AS b FROM e a JOIN e b ON a.k = b.k),
reach(a, b) AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
g AS (SELECT a AS clientID, min(b) AS group_id FROM reach GROUP BY a)
SELECT clientID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""

MART_MODE_DIFFERENCES_SQL = (
    f"WITH a AS ({ORDERS_MART_SQL}),\nb AS ({ORDERS_MART_RUNNING_SQL})\n"
    "SELECT PaymentID, PNR, LastName, columns FROM (SELECT a.PaymentID, a.PNR, a.LastName, concat_ws(',', "
    + ", ".join(
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
        for c in [
            "visitID",
            "clientID",
            "TrafficSource",
            "UTMSource",
            "UTMCampaign",
            *TRACKED_CATEGORIES,
            "Revenue",
            "departure",
            "arrival",
            "tariff",
            "type",
            "purchaseDate",
            "purchaseTime",
        ]
    )
    + ") AS columns FROM a JOIN b USING (PaymentID, PNR, LastName)) WHERE columns <> ''"
)

VISIT_PURCHASES_SQL = f"""WITH {_VISIT_ROWS}, {_PURCHASE_ROWS}
SELECT visitID, CAST(j AS INTEGER) AS purchase_pos, pkey AS purchase_id, revenue, ptime AS purchase_time,
  CAST(ptime AS DATE) AS purchase_date, strftime(ptime, '%H:%M:%S') AS purchase_clock FROM p"""

PURCHASE_LINES_SQL = f"""WITH {_POSITION_CTES}
SELECT visitID, CAST(j AS INTEGER) AS purchase_pos, CAST(i AS INTEGER) AS line_pos, lkey AS purchase_key,
  cat AS category, pid AS product_id, var AS variant, qty AS quantity, price FROM pairs"""

LINE_ORDINAL_RUNNING_SQL = f"""WITH {_VISIT_ROWS}, {_PURCHASE_ROWS}, {_LINE_ROWS}
SELECT l.visitID, CAST(p.j AS INTEGER) AS purchase_pos, CAST(l.i AS INTEGER) AS line_pos,
  row_number() OVER (PARTITION BY l.rid ORDER BY p.j, l.i) AS k
FROM l JOIN p ON l.rid = p.rid AND l.lkey = p.pkey"""

OUT_OF_ORDER_VISITS_SQL = f"""WITH o AS ({LINE_ORDINAL_RUNNING_SQL})
SELECT visitID, count(*) AS pairs, count(*) FILTER (WHERE k <> line_pos) AS misread FROM o
GROUP BY visitID HAVING count(*) FILTER (WHERE k <> line_pos) > 0"""

TICKET_ROUTES_SQL = f"""WITH {_POSITION_CTES}
SELECT visitID, CAST(j AS INTEGER) AS purchase_pos, CAST(i AS INTEGER) AS line_pos, pid AS route,
  split_part(pid, '-', 1) AS departure, split_part(pid, '-', 2) AS arrival,
  split_part(pid, '-', 2) || '-' || split_part(pid, '-', 1) AS reversed, var AS tariff, trip AS type
FROM pairs WHERE cat = 'ticket'"""

PURCHASE_KEY_PARTS_SQL = """SELECT k AS purchase_key, split_part(k, '&', 1) AS PaymentID, split_part(k, '&', 2) AS PNR,
  split_part(k, '&', 3) AS LastName, split_part(k, '&', 2) <> '' AS has_pnr
FROM (SELECT DISTINCT unnest(purchaseID) AS k FROM visits)"""

PURCHASES_WITHOUT_PNR_SQL = f"""WITH {_POSITION_CTES},
k AS (SELECT pkey, count(DISTINCT visitID) AS visits FROM p WHERE split_part(pkey, '&', 2) = '' GROUP BY pkey),
n AS (SELECT lkey, count(*) AS lines FROM pairs WHERE pnr = '' GROUP BY lkey)
SELECT pkey AS purchase_key, visits, coalesce(lines, 0) AS lines FROM k LEFT JOIN n ON k.pkey = n.lkey"""

AFFILIATION_REVENUE_SQL = f"""WITH {_VISIT_ROWS},
a AS (SELECT visitID, coalesce(purchaseAffiliation[j], '') AS affiliation,
        CAST(date_trunc('month', coalesce(purchaseDateTime[j], TIMESTAMP '1970-01-01 00:00:00')) AS DATE) AS month,
        coalesce(purchaseRevenue[j], 0.0) AS revenue
      FROM (SELECT *, unnest(generate_series(1, len(purchaseID))) AS j FROM v))
SELECT affiliation, month, count(*) AS purchases, sum(revenue) AS revenue, count(DISTINCT visitID) AS visits
FROM a GROUP BY affiliation, month"""

MISALIGNED_VISITS_SQL = """SELECT visitID, CAST(len(purchaseID) AS INTEGER) AS purchases,
  CAST(len(purchaseRevenue) AS INTEGER) AS revenues, CAST(len(purchaseDateTime) AS INTEGER) AS times
FROM (SELECT DISTINCT * FROM visits)
WHERE len(purchaseRevenue) <> len(purchaseID) OR len(purchaseDateTime) <> len(purchaseID)"""

PRODUCT_LINES_SQL = f"""WITH {_VISIT_ROWS}
SELECT visitID, CAST(i AS INTEGER) AS line_pos, coalesce(productsBrand[i], '') AS brand,
  productsCategory1[i] AS category, coalesce(productsCategory2[i], '') AS category2,
  coalesce(productsID[i], '') AS product_id, coalesce(productsName[i], '') AS name,
  coalesce(productsVariant[i], '') AS variant, coalesce(productsPurchaseID[i], '') AS purchase_key,
  coalesce(productsPrice[i], 0.0) AS price, coalesce(productsQuantity[i], 0) AS quantity,
  coalesce(list_contains(purchaseID, coalesce(productsPurchaseID[i], '')), false) AS matched
FROM (SELECT *, unnest(generate_series(1, len(productsCategory1))) AS i FROM v)"""

UNMATCHED_PRODUCT_LINES_SQL = f"""WITH {_VISIT_ROWS}
SELECT visitID, CAST(i AS INTEGER) AS line_pos, productsPurchaseID[i] AS purchase_key,
  coalesce(productsCategory1[i], '') AS category, coalesce(productsID[i], '') AS product_id
FROM (SELECT *, unnest(generate_series(1, len(productsPurchaseID))) AS i FROM v)
WHERE NOT coalesce(list_contains(purchaseID, productsPurchaseID[i]), false)"""

VISIT_GOALS_SQL = f"""WITH {_VISIT_ROWS}
SELECT visitID, CAST(g AS INTEGER) AS goal_pos, goalsID[g] AS goal_id, coalesce(goalsSerialNumber[g], 0) AS serial,
  date, coalesce(lastsignTrafficSource, '') AS traffic_source
FROM (SELECT *, unnest(generate_series(1, len(goalsID))) AS g FROM v)"""
