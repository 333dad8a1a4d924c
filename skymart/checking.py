"""Comparing a Spark result with expected-result SQL run by DuckDB over the same Parquet tables.

Rows are compared as multisets after normalising values (decimals to integers, floats rounded,
lists and structs recursively), so row order and partitioning do not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalised_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]):
    """Run `sql` in DuckDB with each of `tables` registered as a view over its Parquet file."""
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def differences(df: DataFrame, sql: str, tables_dir: str, tables: list[str], digits: int = 6) -> dict:
    """Columns and multiset differences between a Spark result and expected-result SQL (empty when equal)."""
    columns, expected = duckdb_rows(sql, tables_dir, tables)
    got = normalised_rows(df.collect(), digits)
    want = normalised_rows(expected, digits)
    out = {}
    if list(df.columns) != columns:
        out["columns"] = (list(df.columns), columns)
    missing = want - got
    extra = got - want
    if missing or extra:
        out["missing"] = list(missing.elements())[:5]
        out["extra"] = list(extra.elements())[:5]
        out["counts"] = (sum(got.values()), sum(want.values()), len(missing), len(extra))
    return out
