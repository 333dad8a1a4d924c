"""One-based array reads that fall back to a default instead of NULL or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """The stored model has no NULL: a missing time reads as the epoch."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def element_or(arr: Column | str, pos: Column | int, default) -> Column:
    """Element `pos` (1-based, at least 1) of `arr`, or `default` when the array is shorter."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    pos = F.lit(pos) if isinstance(pos, int) else pos
    default = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.try_element_at(arr, pos), default)
