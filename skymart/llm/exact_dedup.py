"""Exact duplicates of texts, found with grouped aggregations that no large group of copies can skew.

Texts are equal when they are identical after lower-casing A-Z. The copies of a text are combined in
three steps, each of which groups by the whole text and not only by its digest:

1. every task combines the copies among its own rows before anything is shuffled;
2. each digest is dealt out over `salts` groups, so the copies of one text meet in several tasks;
3. the few rows left per text, one for each salt at most, meet in one group.

Only built-in functions are used, so the whole job runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm.common import one_row_each, read_table, text_digest, whole_text

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What `duplicate_documents` returns, for DuckDB over the documents table.
DUPLICATE_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS t FROM documents
), g AS (
  SELECT t, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY t
)
SELECT d.doc_id, g.keep_id, g.group_size, d.doc_id = g.keep_id AS kept, sha256(d.t) AS text_sha256
FROM d JOIN g USING (t)
"""


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and every other letter as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `copies`.

    The row with the largest id stays (`keep_id`). A null text counts as empty; a null id loses to any
    other. Of rows that repeat both id and text (`copies` counts them), one stays. An empty table gives
    an empty result, and other columns of `docs` are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), lower_ascii(whole_text(text_column)).alias("body"))
    keyed = rows.withColumn("text_sha256", text_digest(F.col("body")))
    salted = (
        keyed.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = (
        salted.groupBy("text_sha256", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("text_sha256", "keep_id", "group_size")
    )
    members = keyed.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("copies"))
    return (
        members.join(groups, "text_sha256")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
            "copies",
        )
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns: one for each text, also of empty and null ones."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept")
    return one_row_each(docs, kept, id_column, text_digest(lower_ascii(whole_text(text_column))))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("text_sha256"))).drop("copies")
