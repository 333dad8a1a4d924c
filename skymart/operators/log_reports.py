"""Reports over the log export, which unlike the stored visits also holds visits without a purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions import iso_date, parse_id, text_or_empty
from skymart.functions.log_text import list_ok, read_list
from skymart.operators.orders import BOOKING_KEY
from skymart.operators.visits import distinct_visits


def goal_conversion(lines: DataFrame) -> DataFrame:
    """Per goal of typed log `lines`: visits that reached it, their clients, and the share that purchased.

    `other_conversion` is the same share among all visits that did not reach the goal. Each visit also
    counts under a goal of NULL, whose row holds the totals; the last window runs over one row per goal.
    """
    goals = F.array_append("goalsID", F.lit(None).cast("long"))
    reached = lines.select("visitID", "clientID", (F.size("purchaseID") > 0).alias("bought"), F.explode(goals).alias("goal_id"))
    reached = reached.groupBy("visitID", "clientID", "goal_id").agg(F.max("bought").alias("bought"))
    # A visit's purchase may be on another of its lines than its goal.
    reached = reached.withColumn("bought", F.max("bought").over(Window.partitionBy("visitID")))
    per_goal = reached.groupBy("goal_id").agg(
        F.countDistinct("visitID").alias("visits"),
        F.countDistinct("clientID").alias("clients"),
        F.countDistinct(F.when(F.col("bought"), F.col("visitID"))).alias("purchase_visits"),
    )
    everything = Window.partitionBy()
    others = F.max("visits").over(everything) - F.col("visits")
    other_purchases = F.max("purchase_visits").over(everything) - F.col("purchase_visits")
    return per_goal.select(
        "*",
        (F.col("purchase_visits") / F.col("visits")).alias("conversion"),
        F.when(others > 0, other_purchases / others).alias("other_conversion"),
    ).where("goal_id IS NOT NULL")


def first_touch_attribution(lines: DataFrame, lookback: int = 7) -> DataFrame:
    """Purchase visits, clients and revenue per first and last traffic source, from typed log `lines`.

    The first source is that of the client's earliest visit in the `lookback` days up to the purchase
    visit's own date, by date, visit id and source. Visits are reduced to one row per client and day
    before the earliest one is looked up, so a client with very many visits stays small.
    """
    visits = distinct_visits(lines).withColumnRenamed("lastsignTrafficSource", "source")
    recent = Window.partitionBy("clientID").orderBy(F.unix_date("date")).rangeBetween(-lookback, 0)
    days = visits.groupBy("clientID", "date").agg(F.min(F.struct("date", "visitID", "source")).alias("first"))
    days = days.select("clientID", "date", F.min("first").over(recent)["source"].alias("first_source"))
    revenue = F.aggregate("purchaseRevenue", F.lit(0.0), lambda total, x: total + x)
    purchases = (
        visits.where(F.size("purchaseID") > 0)
        .groupBy("clientID", "date", "visitID", F.col("source").alias("last_source"))
        .agg(F.sum(revenue).alias("revenue"))
    )
    return purchases.join(days, ["clientID", "date"]).groupBy("first_source", "last_source").agg(
        F.countDistinct("visitID").alias("purchase_visits"),
        F.countDistinct("clientID").alias("clients"),
        F.sum("revenue").alias("revenue"),
    )


def email_visits(log: DataFrame, as_of: dt.date) -> DataFrame:
    """`utm_campaign`, `month`, `visitID` and `keys` (the purchase list) of e-mail lines dated before `as_of`.

    Only these fields of a line need to parse. Header lines have no date and drop out.
    """
    lines = log.where(F.col("UTMMedium") == F.lit("email"))
    date = iso_date("date")
    visit, visit_ok = parse_id(F.col("visitID"))
    parsed = lines.select(
        text_or_empty("UTMCampaign").alias("utm_campaign"),
        date.alias("date"),
        F.when(visit_ok, visit).alias("visitID"),
        "purchaseID",
        read_list("purchaseID", T.StringType()).alias("keys"),
    )
    good = (F.col("date") < F.lit(as_of)) & F.col("visitID").isNotNull() & list_ok(F.col("purchaseID"), F.col("keys"), T.StringType())
    return parsed.where(good).select("utm_campaign", F.trunc("date", "month").alias("month"), "visitID", "keys")


def campaign_booking_conversion(log: DataFrame, mart: DataFrame, as_of: dt.date) -> DataFrame:
    """Per campaign tag and month: e-mail visits, those with a purchase, and their bookings in `mart`.

    `mart` carries the whole booking key. A key counts once per campaign and month.
    """
    visits = email_visits(log, as_of)
    group = ["utm_campaign", "month"]
    per_visit = visits.groupBy(*group, "visitID").agg(F.max(F.size("keys") > 0).alias("bought"))
    counts = per_visit.groupBy(*group).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("bought").cast("long").alias("purchase_visits")
    )
    keys = visits.select(*group, F.explode("keys").alias(BOOKING_KEY)).distinct()
    booked = keys.join(mart.select(BOOKING_KEY), BOOKING_KEY, "left_semi").groupBy(*group).agg(F.count(F.lit(1)).alias("bookings"))
    return counts.join(booked, group, "left").select(
        *group,
        "visits",
        "purchase_visits",
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
        (F.col("purchase_visits") / F.col("visits")).alias("conversion"),
    )
