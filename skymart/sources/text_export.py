"""Text sinks: tab-separated bulk-load files and `;`-separated reject folders.

Bulk-load files are UTF-8, LF-terminated, one header line per file, no quoting and no index column.
Backslash, tab and LF inside a value are written as `\\\\`, `\\t` and `\\n`, so no value can break a
line or a field; readers undo the escapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymart.functions.dates import second_text
from skymart.functions.numbers import plain_number
from skymart.functions.log_text import array_text, escape_tsv, unescape_tsv


def text_columns(df: DataFrame, escape_quotes: bool = False) -> DataFrame:
    """Every column as its bulk-load text: ids as digits, dates `yyyy-MM-dd`, times to the second,
    arrays as list text (`['a','b']`, `[1,2]`), strings escaped; NULL as ''.

    With `escape_quotes`, a single quote inside a string value is also written as `\\'`.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, T.ArrayType):
            text = array_text(c, t.elementType)
        elif isinstance(t, T.StringType):
            text = escape_tsv(c, quote=escape_quotes)
        elif isinstance(t, T.TimestampNTZType):
            text = second_text(c)
        elif isinstance(t, T.DoubleType):
            text = plain_number(c)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(field.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str, escape_quotes: bool = False) -> str:
    """Write `df` as tab-separated bulk-load text into the new folder `path`."""
    (
        text_columns(df, escape_quotes)
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read bulk-load text back as strings, with the escapes undone and empty fields as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )
    return df.select(*[F.coalesce(unescape_tsv(F.col(c)), F.lit("")).alias(c) for c in columns])


def write_rejects(text: DataFrame, path: str) -> str:
    """Save a batch that failed to load as `;`-separated text with a header (quoted where needed)."""
    (
        text.write.mode("errorifexists")
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_rejects(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a reject folder back as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
