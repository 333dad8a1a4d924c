"""Where the revenue of recorded purchases goes: into the orders mart, or lost on the way and why."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import element_or, key_part
from skymart.operators.visits import distinct_visits

IN_MART, OTHER_VISIT = "in_mart", "other_visit"


def revenue_reconciliation(visits: DataFrame) -> DataFrame:
    """`purchases` and `revenue` per month of visit and outcome, each purchase having one outcome.

    The first that applies: the key stands earlier in the same visit, it has no booking code, no product line of the
    visit has it, or another visit's purchase of that key is worth more (or as much, and is earlier). The rest
    are in the mart. Purchases are counted per key, day and revenue before the best one of a key is looked up, so a
    key that very many visits carry stays small.
    """
    bought = distinct_visits(visits).select(
        "date", "purchaseID", "purchaseRevenue", "productsPurchaseID", F.posexplode("purchaseID").alias("place", "key")
    )
    outcome = (
        F.when(F.array_position("purchaseID", F.col("key")) <= F.col("place"), "repeated_in_visit")
        .when(F.coalesce(key_part("key", 2), F.lit("")) == "", "no_booking_code")
        .when(~F.coalesce(F.array_contains("productsPurchaseID", F.col("key")), F.lit(False)), "no_product_line")
    )
    revenue = element_or("purchaseRevenue", (F.col("place") + 1).cast("int"), 0.0)
    bought = bought.select("date", outcome.alias("outcome"), revenue.alias("revenue"), F.when(outcome.isNull(), F.col("key")).alias("key"))
    counted = bought.groupBy("key", "outcome", "date", "revenue").agg(F.count(F.lit(1)).alias("n"))
    lost = counted.where("outcome IS NOT NULL").select("date", "outcome", "revenue", "n")
    best = Window.partitionBy("key").orderBy(F.desc("revenue"), "date")
    booked = counted.where("outcome IS NULL").withColumn("first", (F.row_number().over(best) == 1).cast("int"))
    kept = booked.where("first = 1").select("date", F.lit(IN_MART), "revenue", F.lit(1).cast("long"))
    others = booked.select("date", F.lit(OTHER_VISIT), "revenue", F.col("n") - F.col("first")).where(F.col("n") > F.col("first"))
    return (
        lost.union(kept).union(others)
        .groupBy(F.trunc("date", "month").alias("month"), "outcome")
        .agg(F.sum("n").alias("purchases"), F.sum(F.col("revenue") * F.col("n")).alias("revenue"))
    )


def check_with_mart(reconciled: DataFrame, mart: DataFrame) -> None:
    """Fails if the purchases said to be in the mart differ from `mart` in number or revenue."""
    totals = F.coalesce(F.sum("purchases"), F.lit(0)), F.coalesce(F.sum("revenue"), F.lit(0.0))
    found = reconciled.where(F.col("outcome") == IN_MART).agg(*totals).first()
    stored = mart.agg(F.count(F.lit(1)), F.coalesce(F.sum("Revenue"), F.lit(0.0))).first()
    if found[0] != stored[0] or not math.isclose(found[1], stored[1], rel_tol=1e-9, abs_tol=0.005):
        raise ValueError(f"purchases and revenue in the mart: {tuple(stored)}, reconciled: {tuple(found)}")
