"""Reports over the orders mart and over matched purchase lines.

Each report is one aggregation with partial (map-side) aggregates, so a dominant group such as the
agency client or a popular route is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.orders import BOOKING_KEY
from skymart.operators.visits import purchase_lines, running_lines, visit_purchases, with_key_parts
from skymart.schemas import MART_COLUMNS, MART_KEY, TICKET, TRACKED_CATEGORIES


def _count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def route_demand(mart: DataFrame) -> DataFrame:
    """Bookings per (departure, arrival), with round-trip and one-way counts, tickets and top revenue."""
    return (
        mart.where(F.col("departure") != F.lit(""))
        .groupBy("departure", "arrival")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            _count_where(F.col("type") == "RT").alias("round_trips"),
            _count_where(F.col("type") == "OW").alias("one_ways"),
            F.sum("ticket").cast("long").alias("tickets"),
            F.max("Revenue").alias("max_revenue"),
        )
    )


def tariff_mix(mart: DataFrame) -> DataFrame:
    """Bookings per tariff ('' included) with trip-type counts and total revenue."""
    return mart.groupBy("tariff").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_where(F.col("type") == "RT").alias("round_trips"),
        _count_where(F.col("type") == "OW").alias("one_ways"),
        _count_where(F.col("type") == "").alias("no_ticket"),
        F.sum("Revenue").alias("revenue"),
    )


def ancillary_attach(mart: DataFrame, categories: Sequence[str] = TRACKED_CATEGORIES) -> DataFrame:
    """For each non-ticket category: bookings with it, ticket bookings with it, attach rate, lines.

    One pass computes all categories' figures as a single row, which is then unpivoted.
    """
    others = [c for c in categories if c != TICKET]
    has_ticket = F.col(TICKET) > 0
    figures = []
    for c in others:
        figures += [
            _count_where(F.col(c) > 0).alias(f"{c}__with"),
            _count_where((F.col(c) > 0) & has_ticket).alias(f"{c}__ticket_with"),
            F.sum(c).cast("long").alias(f"{c}__lines"),
        ]
    row = mart.agg(_count_where(has_ticket).alias("ticket_bookings"), *figures)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("category"),
                    F.col(f"{c}__with").alias("bookings_with"),
                    F.col(f"{c}__ticket_with").alias("ticket_bookings_with"),
                    F.col(f"{c}__lines").alias("lines"),
                )
                for c in others
            ]
        )
    )
    out = row.select("ticket_bookings", stacked)
    return out.select(
        "category",
        "bookings_with",
        "ticket_bookings_with",
        F.when(F.col("ticket_bookings") > 0, F.col("ticket_bookings_with") / F.col("ticket_bookings"))
        .alias("attach_rate"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
    )


def traffic_source_orders(mart: DataFrame) -> DataFrame:
    """Bookings, round trips, tickets and revenue per (TrafficSource, UTMSource, UTMCampaign)."""
    return mart.groupBy("TrafficSource", "UTMSource", "UTMCampaign").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_where(F.col("type") == "RT").alias("round_trips"),
        F.sum("ticket").cast("long").alias("tickets"),
        F.sum("Revenue").alias("revenue"),
    )


def daily_purchases(mart: DataFrame) -> DataFrame:
    """Bookings, tickets, revenue and top revenue per purchase date (1970-01-01 for unknown times)."""
    return mart.groupBy("purchaseDate").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("ticket").cast("long").alias("tickets"),
        F.sum("Revenue").alias("revenue"),
        F.max("Revenue").alias("max_revenue"),
    )


def client_orders(mart: DataFrame) -> DataFrame:
    """Per client: bookings, round trips, revenue, first and last purchase date."""
    return mart.groupBy("clientID").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_where(F.col("type") == "RT").alias("round_trips"),
        F.sum("Revenue").alias("revenue"),
        F.min("purchaseDate").alias("first_date"),
        F.max("purchaseDate").alias("last_date"),
    )


def revenue_quantiles_by_route(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact bookings and approximate median and 90th-percentile revenue per route.

    `percentile_approx` keeps a mergeable summary per group whose rank error is at most 1/accuracy of
    the group's size, so the default is well inside a 1% rank error.
    """
    q = F.percentile_approx("Revenue", [0.5, 0.9], accuracy)
    return (
        mart.where(F.col("departure") != F.lit(""))
        .groupBy("departure", "arrival")
        .agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
        .select("departure", "arrival", "bookings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def category_counts(mart: DataFrame, categories: Sequence[str] = TRACKED_CATEGORIES) -> DataFrame:
    """Each booking's line counts in the tracked categories."""
    return mart.select(*MART_KEY, *categories)


def purchase_maxima(mart: DataFrame) -> DataFrame:
    """Each booking's independent maxima: ids, traffic fields, revenue, tariff, type, date and time."""
    return mart.select(
        *MART_KEY,
        "visitID",
        "clientID",
        "TrafficSource",
        "UTMSource",
        "UTMCampaign",
        "Revenue",
        "tariff",
        "type",
        "purchaseDate",
        "purchaseTime",
    )


def first_route(pairs: DataFrame) -> DataFrame:
    """Each booking's first matched pair by (visitID, purchase position, line position) and its route."""
    first = pairs.groupBy("purchase_key").agg(
        F.min(F.struct("visitID", "purchase_pos", "line_pos", "is_ticket", "product_id")).alias("f")
    )
    route = F.when(F.col("f.is_ticket"), F.col("f.product_id")).otherwise(F.lit(""))
    return with_key_parts(first).select(
        *MART_KEY,
        F.col("f.visitID").alias("first_visit"),
        F.col("f.purchase_pos").alias("first_purchase_pos"),
        F.col("f.line_pos").alias("first_line_pos"),
        F.split_part(route, F.lit("-"), F.lit(1)).alias("departure"),
        F.split_part(route, F.lit("-"), F.lit(2)).alias("arrival"),
    )


def multi_visit_purchases(pairs: DataFrame) -> DataFrame:
    """Bookings whose matched lines come from more than one visit.

    Distinct visits per key are counted by a first aggregation on (key, visit), so no key's visit
    list is ever collected into one place.
    """
    per_visit = pairs.groupBy("purchase_key", "visitID").agg(F.count(F.lit(1)).alias("lines"))
    per_key = per_visit.groupBy("purchase_key").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visitID").alias("first_visit"),
        F.max("visitID").alias("last_visit"),
        F.sum("lines").cast("long").alias("lines"),
    )
    return with_key_parts(per_key.where(F.col("visits") > 1)).select(
        *MART_KEY, "visits", "first_visit", "last_visit", "lines"
    )


def route_passengers(pairs: DataFrame) -> DataFrame:
    """Passengers (summed quantities), lines and distinct bookings per (route, tariff) of ticket lines."""
    tickets = pairs.where(F.col("category") == F.lit(TICKET))
    per_key = tickets.groupBy("product_id", "variant", "purchase_key").agg(
        F.sum("quantity").alias("passengers"), F.count(F.lit(1)).alias("lines")
    )
    return per_key.groupBy(F.col("product_id").alias("route"), F.col("variant").alias("tariff")).agg(
        F.sum("passengers").cast("long").alias("passengers"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("bookings"),
    )


def category_revenue(pairs: DataFrame) -> DataFrame:
    """Per product category and month of purchase: matched lines, quantity, line revenue, bookings.

    Line revenue is price times quantity of each matched line; bookings are distinct keys, counted by
    a first aggregation on (category, month, key).
    """
    lines = pairs.select(
        "category",
        F.trunc(F.to_date("purchase_time"), "month").alias("month"),
        "purchase_key",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("line_revenue"),
    )
    per_key = lines.groupBy("category", "month", "purchase_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("line_revenue").alias("revenue")
    )
    return per_key.groupBy("category", "month").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("bookings"),
    )


def route_tariff_revenue_share(mart: DataFrame) -> DataFrame:
    """Per route, month of purchase and tariff: bookings and revenue, and their shares of the route's month.

    The windows run over aggregated rows, one for each tariff of a route and month.
    """
    route = ["departure", "arrival", "month"]
    rows = mart.where(F.col("departure") != F.lit("")).withColumn("month", F.trunc("purchaseDate", "month"))
    sums = rows.groupBy(*route, "tariff").agg(F.count(F.lit(1)).alias("bookings"), F.sum("Revenue").alias("revenue"))
    whole = Window.partitionBy(*route)
    total = F.sum("revenue").over(whole)
    return sums.select(
        "*",
        (F.col("bookings") / F.sum("bookings").over(whole)).alias("booking_share"),
        F.when(total != 0, F.col("revenue") / total).alias("revenue_share"),
    )


def repeat_booking_cohorts(mart: DataFrame) -> DataFrame:
    """Per month of a client's first booking: who books again how many months later, and for how much.

    Bookings without a purchase time are left out. Each client is first reduced to one row per month.
    """
    month = F.trunc("purchaseDate", "month")
    monthly = (
        mart.where(F.col("purchaseDate") != F.lit("1970-01-01").cast("date"))
        .groupBy("clientID", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("Revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("clientID")))
    )
    months_after = F.months_between("month", "cohort").cast("int")
    sums = monthly.groupBy("cohort", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue")
    )
    # Every client of a cohort books in its first month, so that month counts them all.
    everyone = F.max("clients").over(Window.partitionBy("cohort"))
    return sums.withColumn("retention", F.col("clients") / everyone)


def ticket_routes(visits: DataFrame) -> DataFrame:
    """Every purchased ticket line with its route parts, tariff and round-trip type."""
    pairs = purchase_lines(visits).where(F.col("is_ticket"))
    dep = F.split_part("product_id", F.lit("-"), F.lit(1))
    arr = F.split_part("product_id", F.lit("-"), F.lit(2))
    return pairs.select(
        "visitID",
        "purchase_pos",
        "line_pos",
        F.col("product_id").alias("route"),
        dep.alias("departure"),
        arr.alias("arrival"),
        F.concat(arr, F.lit("-"), dep).alias("reversed"),
        F.col("variant").alias("tariff"),
        F.col("trip").alias("type"),
    )


def line_ordinal_running(visits: DataFrame) -> DataFrame:
    """Each visit's equal-key (purchase, line) rows numbered in (j, i) order, before any filter."""
    return running_lines(visits).select("visitID", "purchase_pos", "line_pos", "k")


def out_of_order_visits(visits: DataFrame) -> DataFrame:
    """Visits where the running numbering k differs from the line position i for some pair."""
    per_visit = line_ordinal_running(visits).groupBy("visitID").agg(
        F.count(F.lit(1)).alias("pairs"),
        _count_where(F.col("k") != F.col("line_pos")).alias("misread"),
    )
    return per_visit.where(F.col("misread") > 0)


def purchases_without_pnr(visits: DataFrame) -> DataFrame:
    """Booking keys with no booking code: the visits that hold them and their matched lines."""
    keys = visits.select("visitID", F.explode("purchaseID").alias("purchase_key"))
    keys = keys.where(F.split_part("purchase_key", F.lit("&"), F.lit(2)) == F.lit(""))
    per_key_visits = keys.distinct().groupBy("purchase_key").agg(F.count(F.lit(1)).alias("visits"))
    lines = (
        purchase_lines(visits)
        .where(F.split_part("purchase_key", F.lit("&"), F.lit(2)) == F.lit(""))
        .groupBy("purchase_key")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return per_key_visits.join(lines, "purchase_key", "left").select(
        "purchase_key", "visits", F.coalesce("lines", F.lit(0).cast("long")).alias("lines")
    )


def purchase_key_parts(visits: DataFrame) -> DataFrame:
    """Each distinct booking key split into its parts, flagging keys without a booking code."""
    keys = visits.select(F.explode("purchaseID").alias("purchase_key")).distinct()
    return with_key_parts(keys).select(
        "purchase_key", "PaymentID", "PNR", "LastName", (F.col("PNR") != F.lit("")).alias("has_pnr")
    )


def affiliation_revenue(visits: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct visits per (sales channel, month of purchase)."""
    purchases = visit_purchases(visits).select(
        "visitID", "affiliation", F.trunc("purchase_date", "month").alias("month"), "revenue"
    )
    per_visit = purchases.groupBy("affiliation", "month", "visitID").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue")
    )
    return per_visit.groupBy("affiliation", "month").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("visits"),
    )


def misaligned_visits(visits: DataFrame) -> DataFrame:
    """Visits whose revenue or time arrays differ in length from their purchase list."""
    sizes = visits.select(
        "visitID",
        F.size("purchaseID").alias("purchases"),
        F.size("purchaseRevenue").alias("revenues"),
        F.size("purchaseDateTime").alias("times"),
    )
    return sizes.where((F.col("revenues") != F.col("purchases")) | (F.col("times") != F.col("purchases")))


def mart_mode_differences(own: DataFrame, running: DataFrame) -> DataFrame:
    """Keys whose mart rows differ between line alignments, naming the differing columns in order.

    Both marts carry their whole booking keys, by which the rows are matched.
    """
    compared = [c for c in MART_COLUMNS if c not in MART_KEY]
    a = own.select(BOOKING_KEY, *MART_KEY, *[F.col(c).alias(f"a__{c}") for c in compared])
    b = running.select(BOOKING_KEY, *MART_KEY, *[F.col(c).alias(f"b__{c}") for c in compared])
    joined = a.join(b, [BOOKING_KEY, *MART_KEY], "full")
    names = F.array_compact(
        F.array(*[F.when(~F.col(f"a__{c}").eqNullSafe(F.col(f"b__{c}")), F.lit(c)) for c in compared])
    )
    return joined.select(*MART_KEY, F.array_join(names, ",").alias("columns")).where(F.col("columns") != "")
