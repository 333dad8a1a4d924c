"""Distinct counts with bounded memory, from Spark's built-in Theta sketches.

A Theta sketch with 2^14 nominal entries counts exactly until a group holds about that many distinct
values and afterwards has a relative standard error near 0.8%, so a 5% bound holds with a margin of
six standard errors. Sketches merge on the map side, so a dominant group costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_NOMINAL_ENTRIES = 14


def distinct_estimate(c: Column | str, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values of `c` in a group."""
    c = F.col(c) if isinstance(c, str) else c
    sketch = F.theta_sketch_agg(c.cast("string"), lg_nominal_entries)
    return F.theta_sketch_estimate(sketch).cast("long")


def clients_per_campaign(visits: DataFrame) -> DataFrame:
    """Per UTMCampaign tag: exact visit rows and estimated distinct clients."""
    return visits.groupBy(F.coalesce("UTMCampaign", F.lit("")).alias("UTMCampaign")).agg(
        F.count(F.lit(1)).alias("visits"), distinct_estimate("clientID").alias("clients")
    )


def distinct_bookings_by_day(visits: DataFrame) -> DataFrame:
    """Per visit date: exact distinct visits and estimated distinct booking keys.

    Distinct visits are counted by a first aggregation on (date, visit); keys are sketched from the
    exploded purchase lists; the two per-day results meet in a join of one row per day.
    """
    per_day = visits.select("date", "visitID").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("visits"))
    keys = visits.select("date", F.explode("purchaseID").alias("purchase_key"))
    sketched = keys.groupBy("date").agg(distinct_estimate("purchase_key").alias("bookings"))
    return per_day.join(sketched, "date", "left").select(
        "date", "visits", F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings")
    )
