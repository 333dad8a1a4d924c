"""Warehouse tables over JDBC, for sites that keep the stored tables in a database.

Reads can be split into parallel range queries on a numeric or date column; without one, the whole
query is read by one task, so give a partition column for large tables. Appends run one insert
batch per task inside Spark's write job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A table or a query of a JDBC database, read in `partitions` ranges of `partition_column`."""
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query and table")
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        reader = reader.option("dbtable", table or f"({query}) AS q")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions or 1))
        )
    elif table:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append `df` to a database table; a failed write job raises."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
