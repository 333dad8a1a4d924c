"""Unnesting the parallel arrays of a visit: purchases, product lines, goals, and their matches.

A visit row holds three array families. Element j of each `purchase*` array describes purchase j,
element i of each `products*` array product line i, element g of each `goals*` array one goal reach.
Positions are 1-based. A product line belongs to the purchase whose key (`purchaseID[j]`) equals the
line's `productsPurchaseID[i]`.

Each family is exploded with `posexplode`, and the element values are then read with `element_at`
in the same generated-code stage; the arrays are dropped before any shuffle, so shuffled rows carry
only their own scalars. The one exception is the running numbering, which has to enumerate matching
(purchase, line) pairs in order and does so with array functions inside the visit row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import clock_text, element_or, epoch, key_part, row_digest, trip_type
from skymart.operators.joins import split_repeated
from skymart.schemas import TICKET, VISIT_FIELDS

POSITION = "position"
RUNNING = "running"
MODES = (POSITION, RUNNING)


def distinct_visits(visits: DataFrame) -> DataFrame:
    """One row per distinct visits row, comparing all 25 columns (arrays element by element).

    Rows that share a visitID but differ in any column all stay. Rows are compared by a digest of all
    columns, so that of the columns only those that a job goes on to use are shuffled. The aggregation is
    partial on the map side, so a row copied many times is collapsed before the shuffle.
    """
    return visits.select(*VISIT_FIELDS, row_digest(VISIT_FIELDS).alias("digest")).dropDuplicates(["digest"]).drop("digest")


def distinct_stored_visits(visits: DataFrame) -> DataFrame:
    """As `distinct_visits`, for a table at rest, which is read more than once.

    Equal rows have the same visit id, so a row whose id occurs once is neither compared nor shuffled.
    """
    single, others = split_repeated(visits.select(*VISIT_FIELDS), ["visitID"])
    return single.union(distinct_visits(others))


def visit_purchases(visits: DataFrame) -> DataFrame:
    """One row per visit and purchase position, with revenue and time read at that position.

    Revenue and time arrays shorter than purchaseID read 0 and the epoch.
    """
    exploded = visits.select(
        "visitID",
        "purchaseRevenue",
        "purchaseDateTime",
        "purchaseAffiliation",
        F.posexplode("purchaseID").alias("j0", "purchase_id"),
    )
    pos = (F.col("j0") + 1).cast("int")
    time = element_or("purchaseDateTime", pos, epoch())
    return exploded.select(
        "visitID",
        pos.alias("purchase_pos"),
        "purchase_id",
        element_or("purchaseRevenue", pos, 0.0).alias("revenue"),
        time.alias("purchase_time"),
        F.to_date(time).alias("purchase_date"),
        clock_text(time).alias("purchase_clock"),
        element_or("purchaseAffiliation", pos, "").alias("affiliation"),
    )


def _line_fields(pos: Column, amounts: bool = True) -> list[Column]:
    """The attributes of product line `pos`, with or without `amounts`; arrays shorter than `pos` read '' or 0."""
    category = element_or("productsCategory1", pos, "")
    product_id = element_or("productsID", pos, "")
    is_ticket = category == F.lit(TICKET)
    quantity = element_or("productsQuantity", pos, F.lit(0).cast("long")).alias("quantity")
    return [
        category.alias("category"),
        product_id.alias("product_id"),
        element_or("productsVariant", pos, "").alias("variant"),
        *([quantity, element_or("productsPrice", pos, 0.0).alias("price")] if amounts else []),
        is_ticket.alias("is_ticket"),
        trip_type(is_ticket, product_id, F.col("productsID")).alias("trip"),
    ]


def _purchase_fields(pos: Column) -> list[Column]:
    return [
        element_or("purchaseRevenue", pos, 0.0).alias("revenue"),
        element_or("purchaseDateTime", pos, epoch()).alias("purchase_time"),
    ]


PAIR_ARRAYS = (
    "purchaseID",
    "productsCategory1",
    "productsID",
    "productsVariant",
    "productsQuantity",
    "productsPrice",
    "purchaseRevenue",
    "purchaseDateTime",
)


def purchase_lines(visits: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Matched (purchase j, line i) pairs of each visit, with the line's own attributes.

    A line pairs with the first position j of its key in purchaseID, so a key repeated in purchaseID
    pairs once. Unmatched lines and purchases give no row. `carry` names visit columns to keep.
    """
    lines = visits.select(
        "visitID", *carry, *PAIR_ARRAYS, F.posexplode("productsPurchaseID").alias("i0", "purchase_key")
    )
    matched = lines.withColumn(
        "purchase_pos", F.array_position("purchaseID", F.col("purchase_key")).cast("int")
    ).where(F.col("purchase_pos") > 0)
    line_pos = (F.col("i0") + 1).cast("int")
    return matched.select(
        "visitID",
        *carry,
        "purchase_pos",
        line_pos.alias("line_pos"),
        "purchase_key",
        *_line_fields(line_pos),
        *_purchase_fields(F.col("purchase_pos")),
    )


def visit_bookings(visits: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The pairs of `purchase_lines`, gathered into one row per visit and purchase key.

    `lines` holds the attributes of the key's lines in their order, without amounts. A job that goes on to group by key then sorts one row
    for each booking of a visit, not one for each line.
    """
    purchases = visits.select(
        "visitID", *carry, *PAIR_ARRAYS, "productsPurchaseID", F.posexplode("purchaseID").alias("j0", "purchase_key")
    )
    pos = (F.col("j0") + 1).cast("int")
    first = purchases.where(F.array_position("purchaseID", F.col("purchase_key")) == pos)
    own = F.transform("productsPurchaseID", lambda key, i0: F.when(key == F.col("purchase_key"), (i0 + 1).cast("int")))
    matched = first.withColumn("line_positions", F.filter(own, lambda i: i.isNotNull()))
    return matched.where(F.size("line_positions") > 0).select(
        "visitID",
        *carry,
        pos.alias("purchase_pos"),
        F.element_at("line_positions", 1).alias("line_pos"),
        "purchase_key",
        F.transform("line_positions", lambda i: F.struct(*_line_fields(i, amounts=False))).alias("lines"),
        *_purchase_fields(pos),
    )


def running_lines(visits: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every (purchase j, line i) pair with equal keys, numbered k = 1, 2, ... in (j, i) order.

    Each position of a repeated key pairs. The line attributes are read at position k of the product
    arrays rather than at i: a running count in arrival order, which reads the wrong product when
    lines are not grouped in purchase order. It is kept to compare with marts built that way.
    """
    lines = F.transform("productsPurchaseID", lambda key, i0: F.struct(key.alias("key"), (i0 + 1).alias("i")))
    ordered = F.flatten(
        F.transform(
            "purchaseID",
            lambda key, j0: F.transform(
                F.filter(lines, lambda line: line["key"] == key),
                lambda line: F.struct(
                    (j0 + 1).alias("purchase_pos"), line["i"].alias("line_pos"), key.alias("purchase_key")
                ),
            ),
        )
    )
    numbered = F.transform(
        ordered,
        lambda s, k0: F.struct(
            s["purchase_pos"].alias("purchase_pos"),
            s["line_pos"].alias("line_pos"),
            (k0 + 1).cast("long").alias("k"),
            s["purchase_key"].alias("purchase_key"),
            *_line_fields(k0 + 1),
            *_purchase_fields(s["purchase_pos"]),
        ),
    )
    return visits.select("visitID", *carry, F.inline(numbered))


def product_lines(visits: DataFrame) -> DataFrame:
    """Every product line of every visit, matched or not, with all its attributes."""
    exploded = visits.select(
        "visitID",
        "purchaseID",
        "productsBrand",
        "productsCategory2",
        "productsID",
        "productsName",
        "productsVariant",
        "productsPurchaseID",
        "productsPrice",
        "productsQuantity",
        F.posexplode("productsCategory1").alias("i0", "category"),
    )
    pos = (F.col("i0") + 1).cast("int")
    key = element_or("productsPurchaseID", pos, "")
    return exploded.select(
        "visitID",
        pos.alias("line_pos"),
        element_or("productsBrand", pos, "").alias("brand"),
        "category",
        element_or("productsCategory2", pos, "").alias("category2"),
        element_or("productsID", pos, "").alias("product_id"),
        element_or("productsName", pos, "").alias("name"),
        element_or("productsVariant", pos, "").alias("variant"),
        key.alias("purchase_key"),
        element_or("productsPrice", pos, 0.0).alias("price"),
        element_or("productsQuantity", pos, F.lit(0).cast("long")).alias("quantity"),
        F.coalesce(F.array_contains("purchaseID", key), F.lit(False)).alias("matched"),
    )


def unmatched_lines(visits: DataFrame) -> DataFrame:
    """Product lines whose key equals no purchase key of their own visit."""
    exploded = visits.select(
        "visitID",
        "purchaseID",
        "productsCategory1",
        "productsID",
        F.posexplode("productsPurchaseID").alias("i0", "purchase_key"),
    )
    pos = (F.col("i0") + 1).cast("int")
    unmatched = exploded.where(~F.coalesce(F.array_contains("purchaseID", F.col("purchase_key")), F.lit(False)))
    return unmatched.select(
        "visitID",
        pos.alias("line_pos"),
        "purchase_key",
        element_or("productsCategory1", pos, "").alias("category"),
        element_or("productsID", pos, "").alias("product_id"),
    )


def visit_goals(visits: DataFrame) -> DataFrame:
    """One row per goal reach of each visit, with the visit's date and traffic source."""
    exploded = visits.select(
        "visitID",
        "goalsSerialNumber",
        "date",
        "lastsignTrafficSource",
        F.posexplode("goalsID").alias("g0", "goal_id"),
    )
    pos = (F.col("g0") + 1).cast("int")
    return exploded.select(
        "visitID",
        pos.alias("goal_pos"),
        "goal_id",
        element_or("goalsSerialNumber", pos, F.lit(0).cast("long")).alias("serial"),
        "date",
        F.coalesce("lastsignTrafficSource", F.lit("")).alias("traffic_source"),
    )


def with_key_parts(df: DataFrame, key: str = "purchase_key") -> DataFrame:
    """Adds PaymentID, PNR and LastName: parts 1 to 3 of the booking key, '' when missing."""
    return df.withColumns(
        {"PaymentID": key_part(key, 1), "PNR": key_part(key, 2), "LastName": key_part(key, 3)}
    )
