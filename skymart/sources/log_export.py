"""Reading the parts of a web-analytics log export: tab-separated text, 25 fields per line, no quoting.

The export splits a request into parts; some start with a header line, others do not. Parts are read
with headers kept as ordinary lines (so a part without one loses no data row) and headers are then
dropped by value. Each line keeps its part's file name and its 0-based line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.schemas import VISIT_FIELDS

LOG_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in VISIT_FIELDS])


def read_log_parts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All lines of all parts, with `part_name` and `line_no`, fields as text (empty fields as '').

    `part_name` is the part's file name, or the folder value when parts are stored as
    `part_name=<name>/` folders.

    Lines are numbered without being shuffled. Spark gives the rows of a file split ids that follow each other;
    a first pass finds each split's first id and how many lines earlier splits of its part have. That is one
    small row for each split, of which Spark's driver keeps a list anyway, so this table is broadcast.
    """
    lines = (
        spark.read.schema(LOG_TEXT_SCHEMA)
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    folder_part = F.regexp_extract(F.col("_metadata.file_path"), r"/part_name=([^/]+)/[^/]*$", 1)
    lines = (
        lines.select(
            F.when(folder_part != "", F.url_decode(folder_part))
            .otherwise(F.col("_metadata.file_name"))
            .alias("part_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            *[F.col(n) for n in VISIT_FIELDS],
        )
    )
    splits = lines.groupBy("part_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("part_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id")
    shifts = F.broadcast(splits.select("part_name", "block_start", shift.alias("shift")))
    return lines.join(shifts, ["part_name", "block_start"]).select(
        "part_name", (F.col("row_id") + F.col("shift")).cast("int").alias("line_no"), *VISIT_FIELDS
    )
