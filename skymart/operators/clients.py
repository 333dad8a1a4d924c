"""Choosing clients for mailings: left carts, scores of past bookings, and the chance of the next one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.orders import BOOKING_KEY
from skymart.operators.visits import distinct_visits, purchase_lines, with_key_parts
from skymart.session import checkpointed

SCORES = 5

#: Past periods that the chance of booking again is learned from, each as long as the horizon.
PERIODS = 3

#: Weight, in clients, of the overall share in the share of a group of similar clients.
PRIOR = 50


def abandoned_carts(lines: DataFrame, visits: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Each client's latest cart visit of the `days` before `as_of`, unless the client has bought since.

    `lines` are typed log lines, `visits` the stored purchase visits. Visits have no time of day, so a purchase on
    the day of the cart counts as later. Both sides are cut to the period first and reduced to one row per client.
    """

    def recent(df: DataFrame) -> DataFrame:
        return df.where((F.col("date") >= F.lit(as_of - dt.timedelta(days))) & (F.col("date") < F.lit(as_of)))

    lines = recent(lines)
    bought = recent(visits).select("clientID", "date").union(lines.where(F.size("purchaseID") > 0).select("clientID", "date"))
    last_bought = bought.groupBy("clientID").agg(F.max("date").alias("bought"))
    latest = F.max(F.struct("date", "visitID", "productsID", "productsPrice", "productsQuantity")).alias("cart")
    carts = lines.where((F.size("purchaseID") == 0) & (F.size("productsID") > 0)).groupBy("clientID").agg(latest)
    open_carts = carts.join(last_bought, "clientID", "left").where("bought IS NULL OR bought < cart.date")
    worth = F.zip_with("cart.productsPrice", "cart.productsQuantity", lambda price, n: F.coalesce(price * n, F.lit(0.0)))
    return open_carts.select(
        "clientID",
        F.col("cart.visitID").alias("visitID"),
        F.col("cart.date").alias("cart_date"),
        F.col("cart.productsID").alias("products"),
        F.aggregate(worth, F.lit(0.0), lambda total, x: total + x).alias("cart_value"),
    )


def score(df: DataFrame, value: Column) -> Column:
    """1 to `SCORES` for each row of `df`: 1 plus the whole part of `SCORES` times the share with a lower `value`.

    Rows are counted per value; the values are ordered in ranges, each summed on its own, and the sums of the ranges
    before are added. Only the least value of each score comes back, so the rows themselves are not sorted.
    """
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = checkpointed(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("size"))
    parts = parts.select("part", F.sum("size").over(before).alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce("before", F.lit(0)) + F.coalesce(F.sum("n").over(within), F.lit(0))
    scored = counts.join(parts, "part").select("value", "total", lower.alias("lower"))
    scored = scored.groupBy(F.expr(f"CAST(1 + {SCORES} * lower DIV total AS INT)").alias("score"))
    starts = sorted(scored.agg(F.min("value").alias("start")).collect(), reverse=True)
    return F.coalesce(*[F.when(value >= F.lit(start), F.lit(points)) for points, start in starts], F.lit(1))


def client_segments(mart: DataFrame, as_of: dt.date) -> DataFrame:
    """Per client of `mart`: days since the last booking, bookings and revenue before `as_of`, each scored 1 to 5.

    Bookings without a purchase time don't count. Clients with equal values get equal scores.
    """
    dated = mart.where((F.col("purchaseDate") < F.lit(as_of)) & (F.col("purchaseDate") != F.lit(dt.date(1970, 1, 1))))
    clients = dated.groupBy("clientID").agg(
        F.date_diff(F.lit(as_of), F.max("purchaseDate")).alias("days_since"),
        F.count(F.lit(1)).alias("bookings"),
        F.round(F.sum("Revenue"), 2).alias("revenue"),
    )
    clients = checkpointed(clients)
    return clients.select(
        "*",
        score(clients, -F.col("days_since")).alias("recency_score"),
        score(clients, F.col("bookings")).alias("frequency_score"),
        score(clients, F.col("revenue")).alias("revenue_score"),
    )


def rebooking_propensity(visits: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Per client with a booking before `as_of`: the chance of another within `horizon` days from then on.

    Clients are grouped by the number of days on which they booked and by the time since the last one, both in powers
    of two. A group's chance is the share of such clients who booked in the `PERIODS` periods before `as_of`, drawn
    towards the share of all clients while the group is small. Without any past period it is a half. Later visits
    are never read. There are at most a few hundred groups, whatever the number of clients.
    """
    past = distinct_visits(visits.where(F.col("date") < F.lit(as_of)))
    lines = with_key_parts(purchase_lines(past, carry=("clientID", "date"))).where(F.col("PNR") != F.lit(""))
    days = checkpointed(lines.groupBy(BOOKING_KEY, "clientID", "date").agg(F.count(F.lit(1)).alias("n")))
    # A booking that several clients' visits carry belongs to the greatest client id, as in the mart.
    owners = days.groupBy(BOOKING_KEY).agg(F.max("clientID").alias("clientID")).select("clientID").distinct()
    days = days.select("clientID", "date").distinct()

    def state(at: dt.date) -> Column:
        """Group of a client at the start of day `at`, and whether the client booked in the horizon; null if new."""
        start, stop, date = F.lit(at), F.lit(at + dt.timedelta(horizon)), F.col("date")
        earlier = date < start
        since = F.date_diff(start, F.max(F.when(earlier, date)))
        return F.when(
            F.count_if(earlier) > 0,
            F.struct(
                F.floor(F.log2(F.count_if(earlier))).alias("often"),
                F.floor(F.log2(since)).alias("since"),
                F.coalesce(F.max((date >= start) & (date < stop)), F.lit(False)).cast("int").alias("booked"),
            ),
        )

    starts = [as_of - dt.timedelta(horizon * k) for k in range(PERIODS + 1)]
    clients = checkpointed(days.groupBy("clientID").agg(*[state(at).alias(f"s{k}") for k, at in enumerate(starts)]))
    known = clients.select(F.explode(F.array(*[f"s{k}" for k in range(1, PERIODS + 1)])).alias("s")).where("s IS NOT NULL")
    groups = known.groupBy("s.often", "s.since").agg(F.count(F.lit(1)).alias("n"), F.sum("s.booked").alias("booked"))
    overall = (F.coalesce(F.sum("booked"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)
    share = F.lit(groups.agg(overall).first()[0])
    groups = groups.select("often", "since", ((F.col("booked") + PRIOR * share) / (F.col("n") + PRIOR)).alias("chance"))
    now = clients.join(owners, "clientID", "left_semi").select("clientID", "s0.often", "s0.since")
    return now.join(groups, ["often", "since"], "left").select(
        "clientID", F.coalesce("chance", share).alias("probability")
    )
