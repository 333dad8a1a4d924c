"""Product categories that are booked together more often than chance would have it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.schemas import TRACKED_CATEGORIES
from skymart.session import checkpointed


def product_bundles(mart: DataFrame, one_in: int, categories: Sequence[str] = TRACKED_CATEGORIES) -> DataFrame:
    """`items`, the category `added` to them, the bookings that hold all of these, `confidence` and `lift`.

    Sets of any size count that at least one in `one_in` rows of `mart` hold. They are found by FP-growth; all that
    follows works on the sets, of which there are never more than the categories allow.
    """
    held = F.array_compact(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in categories]))
    baskets = checkpointed(mart.select(F.array_sort(held).alias("items")))
    rows = baskets.count()
    # The least share is rounded down a little and the whole numbers are compared below.
    growth = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in, minConfidence=0.0)
    sets = growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("all"), F.col("freq").alias("bookings"))
    sets = checkpointed(sets.where(F.col("bookings") * one_in >= rows))
    rules = sets.where(F.size("all") > 1).select("*", F.explode("all").alias("added"))
    rules = rules.withColumn("items", F.array_remove("all", F.col("added")))
    parts = sets.select(F.col("all").alias("items"), F.col("bookings").alias("with_items"))
    alone = sets.where(F.size("all") == 1).select(F.col("all")[0].alias("added"), F.col("bookings").alias("with_added"))
    confidence = F.col("bookings") / F.col("with_items")
    return rules.join(parts, "items").join(alone, "added").select(
        F.array_join("items", ",").alias("items"),
        "added",
        "bookings",
        confidence.alias("confidence"),
        (confidence / (F.col("with_added") / F.lit(rows))).alias("lift"),
    )
