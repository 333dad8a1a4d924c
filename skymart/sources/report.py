"""Reading the e-mail campaign report as landed by the export: `;`-separated UTF-8 text with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skymart.operators.mailing import report_text
from skymart.schemas import REPORT_COLUMNS


# A null marker that report text never holds: only an unquoted empty field then reads as NULL, and a
# quoted empty field ("") as ''. With the default marker '' both would read as NULL.
NO_NULL_MARKER = "\u0001"


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The report's 37 columns as text, nothing inferred.

    Quoted values may hold `;`, doubled quotes and line breaks, so records can span lines; any line
    ending is accepted and a byte-order mark is dropped. Such files are read whole per file, so the
    export's parts give the parallelism. The header is checked before anything else runs.
    """
    header = (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
        .columns
    )
    names = [h.lstrip("﻿") for h in header]
    missing = [c for c in REPORT_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"report lacks columns: {', '.join(missing)}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = (
        spark.read.schema(schema)
        .option("enforceSchema", False)  # a file with its columns in another order is refused
        .option("sep", ";")
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .option("nullValue", NO_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return report_text(df)
