"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart.session import run_folder

#: What `bytes.split()` splits on: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to the session's shared folder and read back, so that later steps never repeat it."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The column's text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def map_texts(df: DataFrame, function: Callable[[bytes], tuple], schema: str) -> DataFrame:
    """Each row's columns but the last, followed by the values that `function` makes of the last one.

    The last column is text and reaches `function` as UTF-8 bytes; `schema` names and types the new
    columns. Rows are worked on one by one inside Arrow batches, so a batch bounds the memory.
    """
    passed = df.columns[:-1]
    made = StructType.fromDDL(schema)
    types, names = [f.type for f in to_arrow_schema(made)], [*passed, *made.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(text.as_py()) for text in batch.column(len(passed)).cast(pa.binary())]
            columns = zip(*rows) if rows else [[] for _ in types]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(passed)], *arrays], names=names)

    return df.mapInArrow(run, StructType([*df.schema.fields[:-1], *made.fields]))


def one_row_each(docs: DataFrame, chosen: DataFrame, id_column: str, digest: Column) -> DataFrame:
    """The rows of `docs` whose id and text digest are in `chosen` (`doc_id`, `text_sha256`, `copies`), each once.

    Ids may be null or repeat, so a document is known by its id and its text's digest together. Rows
    that repeat both are one document (`copies` counts them); only those go through a second grouping.
    """
    columns = docs.columns
    wanted = chosen.select(
        F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__key"), F.col("copies").alias("__copies")
    )
    wanted = wanted.hint("merge")  # whole texts are on the other side and must never be broadcast
    keyed = docs.withColumn("__digest", digest)
    found = keyed.join(wanted, (F.col("__digest") == F.col("__key")) & F.col(id_column).eqNullSafe(F.col("__id")))
    single = found.where("__copies = 1").select(*columns)
    several = found.where("__copies > 1").dropDuplicates(["__id", "__key"]).select(*columns)
    return single.union(several)
