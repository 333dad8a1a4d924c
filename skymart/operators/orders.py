"""The orders mart: one row per booking key over all visits, with what was bought, route and trip type.

Plan: scan, drop repeated visit rows (only those whose visit id occurs more than once are compared), gather each visit's
lines by booking key, drop keys without a booking code, then one aggregation by key. Every aggregate (`sum`, `max`,
`min_by`) is partial, so a key that recurs in very many visits is reduced on the map side and only one row per key and map
task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions import clock_text, key_part
from skymart.operators.visits import (
    POSITION,
    RUNNING,
    distinct_stored_visits,
    purchase_lines,
    running_lines,
    visit_bookings,
    with_key_parts,
)
from skymart.schemas import MART_COLUMNS, TRACKED_CATEGORIES, mart_schema
from skymart.sources.tables import SnapshotTable, conform

TRAFFIC = ("lastsignTrafficSource", "UTMSource", "UTMCampaign")
CARRY = ("clientID", *TRAFFIC)

#: The whole booking key. Its three named parts do not tell all keys apart: `p&Q` and `p&Q&` share them.
BOOKING_KEY = "purchase_key"


def mart_pairs(visits: DataFrame, mode: str = POSITION, dedupe: bool = True) -> DataFrame:
    """The matched (purchase, line) pairs that feed the mart, with key parts, before the PNR filter."""
    source = distinct_stored_visits(visits) if dedupe else visits
    if mode == POSITION:
        pairs = purchase_lines(source, carry=CARRY)
    elif mode == RUNNING:
        pairs = running_lines(source, carry=CARRY)
    else:
        raise ValueError(f"unknown line alignment {mode!r}")
    return with_key_parts(pairs)


def booked_pairs(visits: DataFrame, mode: str = POSITION, dedupe: bool = True) -> DataFrame:
    """Mart pairs whose key carries a booking code (PNR)."""
    return mart_pairs(visits, mode, dedupe).where(F.col("PNR") != F.lit(""))


def _tariff(line: Column) -> Column:
    return F.when(line["is_ticket"], line["variant"]).otherwise(F.lit(""))


def _trip(line: Column) -> Column:
    """A ticket without a product id has no trip type."""
    return F.when(line["product_id"] != F.lit(""), line["trip"]).otherwise(F.lit(""))


def _route(line: Column) -> Column:
    return F.when(line["is_ticket"], line["product_id"]).otherwise(F.lit(""))


def aggregate_mart(
    pairs: DataFrame,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    first_route: str = "least",
    keep_key: bool = False,
) -> DataFrame:
    """Reduce pairs to one mart row per full booking key.

    Counts are of lines per category (case-sensitive); ids, traffic fields, revenue, tariff, trip type,
    date and time are independent maxima (strings by bytes, so '' < 'OW' < 'RT'); the route is that of
    the first pair by (visitID, purchase position, line position), or of any pair with
    `first_route="any"`, as an unordered first value would give. A ticket without a product id has no trip
    type. With `keep_key` the whole booking key
    comes first, for tables that are updated by key.
    """
    line = F.struct("is_ticket", "product_id", "variant", "trip")
    rows = pairs.withColumns({"route": _route(line), "tariff": _tariff(line), "type": _trip(line)})
    counts = [F.count_if(F.col("category") == F.lit(c)).alias(c) for c in categories]
    return _mart_rows(rows, categories, counts, first_route, keep_key)


def _aggregate_bookings(bookings: DataFrame, categories: Sequence[str], keep_key: bool) -> DataFrame:
    """The mart of `aggregate_mart`, from rows that hold all lines of a booking in one visit."""
    rows = bookings.select(
        BOOKING_KEY,
        "visitID",
        *CARRY,
        "purchase_pos",
        "line_pos",
        "revenue",
        "purchase_time",
        F.col("lines.category").alias("line_categories"),
        _route(F.element_at("lines", 1)).alias("route"),
        F.array_max(F.transform("lines", _tariff)).alias("tariff"),
        F.array_max(F.transform("lines", _trip)).alias("type"),
    )
    lines = F.col("line_categories")
    counts = [F.sum(F.size(lines) - F.size(F.array_remove(lines, c))).alias(c) for c in categories]
    return _mart_rows(rows, categories, counts, "least", keep_key)


def _mart_rows(
    rows: DataFrame, categories: Sequence[str], counts: Sequence[Column], first_route: str, keep_key: bool
) -> DataFrame:
    """One mart row per booking key of `rows`, which have their route, tariff and trip type; `counts` are of lines."""
    route = F.struct(key_part("route", 1, "-").alias("d"), key_part("route", 2, "-").alias("a"))
    order = F.struct("visitID", "purchase_pos", "line_pos") if first_route == "least" else None
    aggregated = rows.groupBy("purchase_key").agg(
        F.max("visitID").alias("visitID"),
        F.max("clientID").alias("clientID"),
        *[F.max(F.coalesce(c, F.lit(""))).alias(c) for c in TRAFFIC],
        *counts,
        F.max("revenue").alias("Revenue"),
        (F.first(route) if order is None else F.min_by(route, order)).alias("route"),
        F.max("tariff").alias("tariff"),
        F.max("type").alias("type"),
        F.max(F.to_date("purchase_time")).alias("purchaseDate"),
        F.max(clock_text("purchase_time")).alias("purchaseTime"),
    )
    out = with_key_parts(aggregated).select(
        BOOKING_KEY,
        "visitID",
        "clientID",
        "PNR",
        "LastName",
        "PaymentID",
        F.col("lastsignTrafficSource").alias("TrafficSource"),
        "UTMSource",
        "UTMCampaign",
        *categories,
        "Revenue",
        F.col("route.d").alias("departure"),
        F.col("route.a").alias("arrival"),
        "tariff",
        "type",
        "purchaseDate",
        "purchaseTime",
    )
    layout = mart_schema(categories, rows.schema["visitID"].dataType)
    if keep_key:
        layout = T.StructType([T.StructField(BOOKING_KEY, T.StringType()), *layout.fields])
    return conform(out, layout)


def orders_mart(
    visits: DataFrame,
    mode: str = POSITION,
    categories: Sequence[str] = TRACKED_CATEGORIES,
    dedupe: bool = True,
    keep_key: bool = False,
) -> DataFrame:
    """The orders mart over `visits`.

    `mode` chooses how a pair's product attributes are read: `position` (each line's own position)
    or `running` (a running count of pairs in arrival order, kept to compare with marts built so).
    With `dedupe`, repeated visits rows count once; pass False for a table deduplicated at load.
    """
    if mode != POSITION:
        return aggregate_mart(booked_pairs(visits, mode, dedupe), categories, keep_key=keep_key)
    bookings = visit_bookings(distinct_stored_visits(visits) if dedupe else visits, carry=CARRY)
    return _aggregate_bookings(bookings.where(key_part(BOOKING_KEY, 2) != F.lit("")), categories, keep_key)


def read_mart(spark: SparkSession, table: SnapshotTable) -> DataFrame:
    """The current rows of a stored mart that is updated by booking key, without that key's column."""
    return table.read(spark, key=[BOOKING_KEY]).drop(BOOKING_KEY)


__all__ = ["MART_COLUMNS", "aggregate_mart", "booked_pairs", "mart_pairs", "orders_mart", "read_mart"]
