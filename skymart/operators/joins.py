"""Checks on dimension tables before they are joined, and joins with key sets of any size that spare the large side a shuffle.

A set of keys may be too large to broadcast while most rows of the other table still have none of its keys. A
note of the keys' hashes has a fixed size, so it can always be broadcast. It tells most of these rows apart where
they are read, and only the others go through an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_unique(dim: DataFrame, key: Sequence[str], what: str) -> DataFrame:
    """`dim` unchanged, after checking that no value of `key` occurs twice (a lookup must be exact)."""
    repeated = dim.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what} has repeated keys, for example {repeated[0].asDict()}")
    return dim


#: Hashes are noted as single bits in so many 64-bit words, which take a few megabytes.
HASH_WORDS = 1 << 18


def _hash_place(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(64 * HASH_WORDS))


def _with_hash_noted(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`df` with `__noted`: true for every row whose `columns` occur in `keys`, and for few others."""
    places = keys.select(_hash_place(columns).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("__word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("__bits")
    )
    placed = df.withColumn("__place", _hash_place(columns))
    found = placed.join(F.broadcast(words), F.shiftright("__place", 6) == F.col("__word"), "left")
    noted = F.coalesce(F.getbit("__bits", (F.col("__place") % 64).cast("int")) == 1, F.lit(False))
    return found.withColumn("__noted", noted).drop("__place", "__word", "__bits")


def with_likely_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of `df` whose `columns` occur in `keys`, and a few others; nothing of `df` is shuffled."""
    return _with_hash_noted(df, keys, columns).where("__noted").drop("__noted")


def split_repeated(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` whose `columns` no other row has, as far as can be told without shuffling them, and all others.

    Only a hash of `columns` is shuffled. A few rows without a double may be among the others.
    """
    hashes = df.select(F.xxhash64(*columns).alias("__hash")).groupBy("__hash").count()
    hashed = df.withColumn("__hash", F.xxhash64(*columns))
    noted = _with_hash_noted(hashed, hashes.where(F.col("count") > 1), ["__hash"]).drop("__hash")
    return noted.where(~F.col("__noted")).drop("__noted"), noted.where("__noted").drop("__noted")


def without_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of `df` whose `columns` do not occur in `keys`; a null is a value like any other.

    Only rows that share a hash with a key are shuffled.
    """
    noted = _with_hash_noted(df, keys, columns)
    exact = keys.select(*(F.col(c).alias(f"__{c}") for c in columns))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns))
    return noted.where(~F.col("__noted")).union(noted.where("__noted").join(exact, same, "left_anti")).drop("__noted")
