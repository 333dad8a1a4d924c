"""Purchases shared out among traffic sources by what would be lost without each source.

A client's visits in order form paths; a path ends after each purchase and after the last visit. The moves
along all paths make a Markov chain from a start through traffic sources to a sale or none. A source's
removal effect is the share of the chance of a sale that is lost when all moves into it end without one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.session import checkpointed

START, SALE, NO_SALE, MOVE = "start", "sale", "no sale", "move"


def source_visits(lines: DataFrame) -> DataFrame:
    """One row per client and visit of typed log `lines`: least date and source, and whether it purchased."""
    return lines.groupBy("clientID", "visitID").agg(
        F.min("date").alias("date"),
        F.coalesce(F.min("lastsignTrafficSource"), F.lit("")).alias("source"),
        F.max(F.size("purchaseID") > 0).alias("bought"),
    )


def path_moves(visits: DataFrame) -> DataFrame:
    """`kind`, `origin`, `target` and `n`: how often paths move from one source to the next, start or end.

    Visits are ordered within each client's day, and the days of a client by one row each, so that a client with
    very many visits is spread over tasks.
    """
    state = F.struct("source", "bought")
    days = visits.groupBy("clientID", "date").agg(
        F.min_by("source", "visitID").alias("source"), F.max_by(state, "visitID").alias("last")
    )
    by_day = Window.partitionBy("clientID").orderBy("date")
    days = days.select("source", "last", F.lag("last").over(by_day).alias("before"), F.lead("date").over(by_day).alias("next"))
    in_day = Window.partitionBy("clientID", "date").orderBy("visitID")
    later = visits.select("source", F.lag(state).over(in_day).alias("before")).where("before IS NOT NULL")
    steps = days.select("source", "before").union(later)
    fresh = F.col("before").isNull() | F.col("before.bought")
    nothing = F.lit(None).cast("string")
    moves = steps.select(
        F.when(fresh, START).otherwise(MOVE).alias("kind"),
        F.when(~fresh, F.col("before.source")).alias("origin"),
        F.col("source").alias("target"),
    )
    sales = visits.where("bought").select(F.lit(SALE), "source", nothing)
    ends = days.where("next IS NULL AND NOT last.bought").select(F.lit(NO_SALE), "last.source", nothing)
    return moves.union(sales).union(ends).groupBy("kind", "origin", "target").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Per source of counted `moves`: the share of sales lost without it, and the purchases credited to it."""
    sources = sorted(set(moves["origin"].dropna()) | set(moves["target"].dropna()))
    place = {source: i for i, source in enumerate(sources)}
    start, sale, out = (np.zeros(len(sources)) for _ in range(3))
    step = np.zeros((len(sources), len(sources)))
    for kind, origin, target, n in moves[["kind", "origin", "target", "n"]].itertuples(index=False):
        if kind == START:
            start[place[target]] += n
            continue
        out[place[origin]] += n
        if kind == SALE:
            sale[place[origin]] += n
        elif kind == MOVE:
            step[place[origin], place[target]] += n
    purchases, step, start = sale.sum(), step / out[:, None], start / start.sum()

    def chance(allowed: np.ndarray) -> float:
        """Chance of a sale when only moves into `allowed` sources go on."""
        return float(start * allowed @ np.linalg.solve(np.eye(len(sources)) - step * allowed, sale / out))

    if not purchases:
        return pd.DataFrame({"source": sources, "removal_effect": np.nan, "credited_purchases": np.nan})
    whole = chance(np.ones(len(sources)))
    effects = np.array([1 - chance(np.arange(len(sources)) != i) / whole for i in range(len(sources))])
    credit = purchases * effects / effects.sum()
    return pd.DataFrame({"source": sources, "removal_effect": effects.round(9) + 0.0, "credited_purchases": credit.round(9) + 0.0})


def removal_effect_attribution(lines: DataFrame) -> DataFrame:
    """Per traffic source of typed log `lines`: visits, removal effect and credited purchases.

    The chain is solved from the counted moves, one row per pair of sources: the log knows about a dozen kinds.
    Both figures are null if nobody purchased.
    """
    visits = checkpointed(source_visits(lines))
    schema = "source string, removal_effect double, credited_purchases double"
    effects = path_moves(visits).groupBy().applyInPandas(removal_effects, schema)
    counts = visits.groupBy("source").agg(F.count(F.lit(1)).alias("visits"))
    return counts.join(effects, "source").select(
        "source", "visits", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("removal_effect", "credited_purchases")]
    )
