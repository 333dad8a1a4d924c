"""The orders mart built by running counts over each visit's rows, taken in arrival order.

This formulation numbers a visit's exploded purchases and its matched (purchase, line) rows with running
counts over all rows of the visit id, in whatever order they arrive, and reads revenue, time and the
product attributes at those running numbers. Repeated rows of a visit id are not removed: each copy
continues the numbering where the previous one stopped, so later copies read past the ends of their
arrays and get defaults. The first route is whichever pair comes first.

Here the arrival order of a visit id's rows is their order by content hash (identical copies are
interchangeable, so any order among them gives the same result). Copies are first collapsed into one
row with a count by a partial aggregation, so even a row copied into a third of the table costs one
row. Only the copies whose numbers still reach a real array element are expanded, and one more: all further
copies read the same defaults ('' category, revenue 0, the epoch), which change no count, and a maximum
only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import element_or, epoch, trip_type
from skymart.operators.orders import CARRY, aggregate_mart
from skymart.operators.visits import with_key_parts
from skymart.schemas import TICKET, VISIT_FIELDS


def _local_pairs():
    """Every (j, i) with equal keys in a row, in (j, i) order, as structs."""
    lines = F.transform("productsPurchaseID", lambda key, i0: F.struct(key.alias("key"), (i0 + 1).alias("i")))
    return F.flatten(
        F.transform(
            "purchaseID",
            lambda key, j0: F.transform(
                F.filter(lines, lambda line: line["key"] == key),
                lambda line: F.struct((j0 + 1).alias("j"), line["i"].alias("i"), key.alias("key")),
            ),
        )
    )


def _with_offsets(versions: DataFrame) -> DataFrame:
    """Adds how many purchases and pairs the earlier rows of a visit id have.

    The order is cut into at most 256 stretches. Each is summed by a task of its own, and then only the totals
    of the stretches before are added, so a visit id with very many versions is numbered by several tasks.
    """
    versions = versions.withColumn("stretch", F.shiftright("order", 56))
    within = Window.partitionBy("visitID", "stretch").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("visitID").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    purchases, pairs = F.col("copies") * F.col("n_purchases"), F.col("copies") * F.col("n_pairs")
    totals = versions.groupBy("visitID", "stretch").agg(F.sum(purchases).alias("purchases"), F.sum(pairs).alias("pairs"))
    totals = totals.select(
        F.col("visitID").alias("id"),
        F.col("stretch").alias("part"),
        F.coalesce(F.sum("purchases").over(before), F.lit(0)).alias("purchases_before"),
        F.coalesce(F.sum("pairs").over(before), F.lit(0)).alias("pairs_before"),
    )
    offsets = {
        "purchase_offset": F.col("purchases_before") + F.coalesce(F.sum(purchases).over(within), F.lit(0)),
        "pair_offset": F.col("pairs_before") + F.coalesce(F.sum(pairs).over(within), F.lit(0)),
    }
    same = F.col("visitID").eqNullSafe(F.col("id")) & (F.col("stretch") == F.col("part"))
    return versions.join(totals, same).withColumns(offsets)


def arrival_pairs(visits: DataFrame) -> DataFrame:
    """Matched pairs numbered by running counts over all rows of their visit id."""
    fields = [*VISIT_FIELDS]
    versions = visits.select(*fields).groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))
    versions = versions.withColumns(
        {
            "order": F.xxhash64(*fields),
            "n_purchases": F.size("purchaseID"),
            "n_pairs": F.size(_local_pairs()),
        }
    )
    versions = _with_offsets(versions)
    purchase_reach = F.greatest(F.size("purchaseRevenue"), F.size("purchaseDateTime"))
    line_reach = F.greatest(F.size("productsCategory1"), F.size("productsID"), F.size("productsVariant"))

    def copies_needed(offset, step, reach):
        return F.when(step > 0, F.ceil((reach - offset) / step)).otherwise(F.lit(0))

    useful = F.greatest(
        F.lit(1),
        copies_needed(F.col("purchase_offset"), F.col("n_purchases"), purchase_reach),
        copies_needed(F.col("pair_offset"), F.col("n_pairs"), line_reach),
    )
    expanded = versions.where(F.col("n_pairs") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.least(F.col("copies") - 1, useful).cast("int")))
    )
    base_purchase = F.col("purchase_offset") + F.col("copy") * F.col("n_purchases")
    base_pair = F.col("pair_offset") + F.col("copy") * F.col("n_pairs")

    def pair_struct(p, k0):
        k = (base_pair + k0 + 1).cast("int")
        jj = (base_purchase + p["j"]).cast("int")
        category = element_or("productsCategory1", k, "")
        product_id = element_or("productsID", k, "")
        is_ticket = category == F.lit(TICKET)
        return F.struct(
            p["j"].alias("purchase_pos"),
            p["i"].alias("line_pos"),
            p["key"].alias("purchase_key"),
            category.alias("category"),
            product_id.alias("product_id"),
            element_or("productsVariant", k, "").alias("variant"),
            is_ticket.alias("is_ticket"),
            trip_type(is_ticket, product_id, F.col("productsID")).alias("trip"),
            element_or("purchaseRevenue", jj, 0.0).alias("revenue"),
            element_or("purchaseDateTime", jj, epoch()).alias("purchase_time"),
        )

    pairs = expanded.select("visitID", *CARRY, F.inline(F.transform(_local_pairs(), pair_struct)))
    return with_key_parts(pairs)


def orders_mart_arrival_order(visits: DataFrame) -> DataFrame:
    """The mart with arrival-order numbering and an arbitrary first pair for the route."""
    pairs = arrival_pairs(visits).where(F.col("PNR") != F.lit(""))
    return aggregate_mart(pairs, first_route="any")
