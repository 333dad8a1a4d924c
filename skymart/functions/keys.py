"""Booking keys (`paymentID&PNR&surname`) and routes (`DEP-ARR`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "&"
ROUTE_SEPARATOR = "-"


def key_part(text: Column | str, n: int, sep: str = KEY_SEPARATOR) -> Column:
    """Part `n` (1-based) of `text` split on `sep`; a missing part, or NULL text, gives ''."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.split_part(text, F.lit(sep), F.lit(n)), F.lit(""))


def reverse_route(route: Column | str) -> Column:
    """`A-B` becomes `B-A`; only the first two parts are used."""
    return F.concat(
        key_part(route, 2, ROUTE_SEPARATOR),
        F.lit(ROUTE_SEPARATOR),
        key_part(route, 1, ROUTE_SEPARATOR),
    )


def trip_type(is_ticket: Column, route: Column, visit_product_ids: Column) -> Column:
    """'' for a non-ticket line; 'RT' when the reversed route is among the visit's product ids; else 'OW'.

    Round trips are judged per visit: two one-way tickets in opposite directions are both 'RT',
    and a route `A-A` matches itself.
    """
    has_return = F.coalesce(F.array_contains(visit_product_ids, reverse_route(route)), F.lit(False))
    return F.when(~is_ticket, F.lit("")).when(has_return, F.lit("RT")).otherwise(F.lit("OW"))
