"""Jobs over the log export and the stored visits: scans, checks, the incremental load and the weekly chain.

The weekly chain appends the new purchase visits and then rebuilds the orders mart over all stored
visits; `orders_mart_upsert` instead recomputes only the booking keys the new batch touches.
Tables written by these functions live in a fresh folder under the session's shared folder, with the
landed `visits` table as their read-only starting content.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import row_digest
from skymart.operators import ingest as ingest_ops
from skymart.operators import log_lines as log_ops
from skymart.operators.joins import with_likely_keys, without_keys
from skymart.operators.orders import BOOKING_KEY, aggregate_mart, booked_pairs, orders_mart as mart_over, read_mart
from skymart.operators.visits import distinct_visits
from skymart.plans.orders import orders_mart_sql
from skymart.plans.mailing import MAILING_STATS_SQL, stats_frame
from skymart.schemas import MAILING_STATS_NAMES, VISIT_FIELDS, VISITS_SCHEMA
from skymart.session import run_folder
from skymart.sources.tables import REMOVED, AppendTable, SnapshotTable, in_days, read_input
from skymart.sources.text_export import read_tsv, write_tsv

DEFAULT_AS_OF = dt.date(2024, 10, 13)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "visit_log")


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "visits")


def visits_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> AppendTable:
    """A visits table whose starting content is the landed `visits` table; appends go to `location`."""
    return AppendTable(
        location or run_folder(spark, "visits"), VISITS_SCHEMA, seeds=[f"{tables_dir.rstrip('/')}/visits.parquet"]
    )


def stored_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored visits table as its readers see it."""
    return visits_table(spark, tables_dir).read(spark)


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.data_lines(_log(spark, tables_dir)).select(*log_ops.LINE_ID, *VISIT_FIELDS)


def log_purchase_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.purchase_lines(_log(spark, tables_dir)).select(*log_ops.LINE_ID, *VISIT_FIELDS)


def log_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = log_ops.clean_text(log_ops.data_lines(_log(spark, tables_dir)))
    return lines.select(*log_ops.LINE_ID, "purchaseDateTime", "productsName")


def log_parse_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.parsed_lines(_log(spark, tables_dir))


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.quarantine(_log(spark, tables_dir))


def log_parts_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.parts_summary(_log(spark, tables_dir))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.repeated_lines(_log(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.high_water_mark(_visits(spark, tables_dir))


def incremental_window(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    window = log_ops.load_window(_visits(spark, tables_dir), as_of)
    lines = log_ops.in_window(_log(spark, tables_dir), window)
    return lines.select(*log_ops.LINE_ID, "visitID", log_ops.iso_date("date").alias("date"))


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.late_lines(_log(spark, tables_dir), _visits(spark, tables_dir))


def visits_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_visits(_visits(spark, tables_dir))


def duplicate_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit ids stored more than once, with copies and distinct versions (two partial aggregations)."""
    rows = _visits(spark, tables_dir).select("visitID", row_digest(VISIT_FIELDS).alias("digest"))
    versions = rows.groupBy("visitID", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("visitID").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("copies") > 1)


def run_ingest(spark: SparkSession, table: AppendTable, log: DataFrame, as_of: dt.date) -> ingest_ops.IngestResult:
    return ingest_ops.ingest_visits(table, log, as_of, reject_dir=f"{table.location}_rejects")


def ingest_visits(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append the export's new purchase visits to the visits table; returns the appended rows."""
    table = visits_table(spark, tables_dir)
    result = run_ingest(spark, table, _log(spark, tables_dir), as_of)
    return table.read_batches(spark, [result.batch] if result.batch else [])


def ingest_visits_rerun(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the load twice with the same date; the second finds an empty window and writes nothing."""
    table = visits_table(spark, tables_dir)
    log = _log(spark, tables_dir)
    run_ingest(spark, table, log, as_of)
    second = run_ingest(spark, table, log, as_of)
    if second.batch is not None:
        raise RuntimeError("a rerun with the same run date appended rows")
    return table.read(spark)


def ingest_visits_resume(
    spark: SparkSession,
    tables_dir: str,
    stop_day: dt.date = dt.date(2024, 10, 5),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """A load that stopped after `stop_day`, then a restart for `as_of`; returns both runs' rows."""
    table = visits_table(spark, tables_dir)
    log = _log(spark, tables_dir)
    first = run_ingest(spark, table, log, stop_day + dt.timedelta(days=1))
    second = run_ingest(spark, table, log, as_of)
    return table.read_batches(spark, [b for b in (first.batch, second.batch) if b])


def weekly_job(
    log: DataFrame,
    visits: AppendTable,
    mart: SnapshotTable,
    as_of: dt.date,
    reject_dir: str,
    initial: dt.date | None = None,
) -> DataFrame:
    """The weekly chain on given tables: append new purchase visits, then rebuild the orders mart.

    The mart is rebuilt only when the load succeeded (a failed load raises before it) and replaced as
    a new committed version, ordered by visitID. `initial` is the first date to load into an empty
    visits table.
    """
    spark = log.sparkSession
    ingest_ops.ingest_visits(visits, log, as_of, reject_dir, initial)
    rebuild_mart(spark, visits, mart)
    return read_mart(spark, mart)


def rebuild_mart(spark: SparkSession, visits: AppendTable, mart: SnapshotTable) -> None:
    """Store the mart over all visits as a new complete version, which records the visit batches it covers."""
    covers = visits.batches(spark)
    mart.replace(mart_over(visits.read(spark), keep_key=True), sort_key="visitID", covers=covers)


def refreshed_mart(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> SnapshotTable:
    """The mart that the weekly chain over the landed tables stores, in fresh folders of the shared folder."""
    table = visits_table(spark, tables_dir)
    mart = SnapshotTable(run_folder(spark, "orders_mart"))
    weekly_job(_log(spark, tables_dir), table, mart, as_of, f"{table.location}_rejects")
    return mart


def weekly_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The weekly chain over the landed tables: load new visits, then rebuild the mart."""
    return read_mart(spark, refreshed_mart(spark, tables_dir, as_of))


def weekly_first_load(
    spark: SparkSession,
    tables_dir: str,
    initial_date: dt.date = dt.date(2024, 9, 24),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The weekly chain of a site without earlier visits: its table starts empty and `initial_date` opens the window."""
    table = AppendTable(run_folder(spark, "first_visits"), VISITS_SCHEMA)
    mart = SnapshotTable(run_folder(spark, "orders_mart"))
    return weekly_job(_log(spark, tables_dir), table, mart, as_of, f"{table.location}_rejects", initial_date)


def batch_keys(batch: DataFrame) -> DataFrame:
    """Distinct booking keys named by a batch, in its purchases or its product lines."""
    keys = batch.select(F.explode(F.array_union("purchaseID", "productsPurchaseID")).alias("purchase_key"))
    return keys.distinct()


def recompute_keys(visits: DataFrame, keys: DataFrame) -> DataFrame:
    """Mart rows for `keys` only, computed over every stored visit that carries one of them.

    A line only pairs with a key of its own visit's purchases, so visits are looked up by these as they are read, and
    hardly any others are deduplicated and unnested. A visit found by several purchases counts once, as a repeated row.
    """
    named = visits.select("*", F.explode("purchaseID").alias("purchase_key"))
    carrying = with_likely_keys(named, keys, ["purchase_key"]).drop("purchase_key")
    pairs = booked_pairs(distinct_visits(carrying), dedupe=False).join(keys, "purchase_key", "left_semi")
    return aggregate_mart(pairs, keep_key=True)


def update_mart(spark: SparkSession, visits: AppendTable, mart: SnapshotTable) -> None:
    """Bring the stored `mart` up to date with every visit batch that it does not cover yet.

    That includes batches whose own run stopped before it came to the mart. Only bookings that occur in such a
    batch, or in rows that it replaced, are computed anew; rows of other bookings stay as they are.
    """
    covered = mart.covered(spark)
    pending = [batch for batch in visits.batches(spark) if batch not in covered]
    if not pending:
        return
    touched = [visits.read_batches(spark, pending)]
    for batch in pending:
        days = visits.replaced_days(spark, batch)
        if days:
            touched.append(visits.read(spark, before=batch).where(in_days("date", days)))
    keys = batch_keys(reduce(DataFrame.unionByName, touched))
    rows = recompute_keys(visits.read(spark), keys)
    if len(touched) > 1:  # bookings of replaced visits may have no visit left
        rows = keys.join(rows, BOOKING_KEY, "left").withColumn(REMOVED, F.col("visitID").isNull())
    mart.merge(rows, sort_key="visitID", covers=pending)


def backfill_late_visits(log: DataFrame, visits: AppendTable, mart: SnapshotTable, reject_dir: str) -> DataFrame:
    """Load visits that reached the log after their day was loaded, and bring the stored `mart` up to date.

    The late visits are appended to `visits` in one write; of the mart only their bookings are computed
    anew. A second run finds no late visit and changes nothing, unless the first one stopped before it came to
    the mart: then it completes the mart. Returns the mart's current rows.
    """
    ingest_ops.ingest_late_visits(visits, log, reject_dir)
    update_mart(log.sparkSession, visits, mart)
    return read_mart(log.sparkSession, mart)


def reload_days(
    log: DataFrame, visits: AppendTable, mart: SnapshotTable, reject_dir: str, first: dt.date, last: dt.date
) -> DataFrame:
    """Replace the stored visits of given days by the log's, after an incomplete load, and update the `mart`.

    A booking that only removed visits carried disappears from the mart. When a run stops between the two
    tables, the next one completes the mart. Returns the mart's current rows.
    """
    ingest_ops.reload_visit_days(visits, log, reject_dir, first, last)
    update_mart(log.sparkSession, visits, mart)
    return read_mart(log.sparkSession, mart)


def erase_clients(
    log: DataFrame, visits: AppendTable, mart: SnapshotTable, clients: Sequence[int], target: str
) -> tuple[DataFrame, AppendTable, SnapshotTable]:
    """The log, visits and mart without the given client ids, stored anew under the folder `target`.

    The new tables never held an erased row. Once they are complete, the folders that `visits` and `mart` have
    written in this run are deleted. Folders of earlier runs are not: delete what `stored_folders` of both, the
    visits' seeds and the old log still name, once the new tables are in use. A failed run loses nothing. Mart
    rows of bookings that no erased visit carried are copied, the others computed from the visits that remain.
    """
    spark, ids = log.sparkSession, [Decimal(client) for client in clients]
    erased = F.coalesce(F.col("clientID").try_cast("decimal(20,0)").isin(ids), F.lit(False))
    log.where(~erased).write.parquet(f"{target}/visit_log")
    stored = visits.read(spark)
    remaining = AppendTable(f"{target}/visits", visits.schema)
    remaining.append(stored.where(~erased), sort_key="visitID")
    keys = batch_keys(stored.where(erased))
    untouched = without_keys(mart.read(spark, key=[BOOKING_KEY]), keys, [BOOKING_KEY])
    new_mart = SnapshotTable(f"{target}/orders_mart")
    new_rows = untouched.unionByName(recompute_keys(remaining.read(spark), keys))
    new_mart.replace(new_rows, sort_key="visitID", covers=remaining.batches(spark))
    visits.delete_written(spark)
    mart.delete_written(spark)
    return spark.read.schema(log.schema).parquet(f"{target}/visit_log"), remaining, new_mart


def orders_mart_upsert(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Update the stored mart after a load by recomputing only the keys the new batch touches."""
    table = visits_table(spark, tables_dir)
    mart_table = SnapshotTable(run_folder(spark, "orders_mart"))
    rebuild_mart(spark, table, mart_table)
    run_ingest(spark, table, _log(spark, tables_dir), as_of)
    update_mart(spark, table, mart_table)
    return read_mart(spark, mart_table)


def visit_batch_export_tsv(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the loaded batch as bulk-load text and read it back as text."""
    batch = ingest_visits(spark, tables_dir, as_of)
    path = write_tsv(batch, run_folder(spark, "visit_batch_tsv"), escape_quotes=True)
    return read_tsv(spark, path, list(VISIT_FIELDS))


def mailing_stats_export_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mailing statistics as bulk-load text and read it back as text."""
    path = write_tsv(stats_frame(spark, tables_dir), run_folder(spark, "mailing_stats_tsv"))
    return read_tsv(spark, path, list(MAILING_STATS_NAMES))


# Expected results as DuckDB SQL over the landed `visit_log` and `visits` tables.
_HEADER = " AND ".join(f"coalesce({n} = 'ym:s:{n}', false)" for n in VISIT_FIELDS)
_FIELDS = ", ".join(VISIT_FIELDS)
_DATA = f"(SELECT * FROM visit_log WHERE NOT ({_HEADER}))"
_DATE = "CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"

LOG_SCAN_SQL = f"SELECT part_name, line_no, {_FIELDS} FROM {_DATA}"

STORED_VISITS_SQL = f"SELECT {_FIELDS} FROM visits"

LOG_PURCHASE_VISITS_SQL = (
    f"SELECT part_name, line_no, {_FIELDS} FROM {_DATA} WHERE purchaseID IS DISTINCT FROM '[]'"
)

LOG_CLEAN_TEXT_SQL = f"""SELECT part_name, line_no, replace(purchaseDateTime, '\\', '') AS purchaseDateTime,
  replace(productsName, '"', '') AS productsName FROM {_DATA}"""

LOG_PARTS_SUMMARY_SQL = f"""SELECT part_name, count(*) AS lines, bool_or({_HEADER}) AS has_header,
  count(*) FILTER (WHERE NOT ({_HEADER})) AS data_lines,
  count(*) FILTER (WHERE NOT ({_HEADER}) AND purchaseID IS DISTINCT FROM '[]') AS purchase_lines,
  min(CASE WHEN NOT ({_HEADER}) THEN {_DATE} END) AS first_date,
  max(CASE WHEN NOT ({_HEADER}) THEN {_DATE} END) AS last_date
FROM visit_log GROUP BY part_name"""

REPEATED_LOG_LINES_SQL = f"""SELECT min({{'p': part_name, 'l': line_no}})['p'] AS first_part,
  min({{'p': part_name, 'l': line_no}})['l'] AS first_line, visitID, date, count(*) AS copies,
  count(DISTINCT part_name) AS parts
FROM {_DATA} GROUP BY ALL HAVING count(*) > 1""".replace(
    "GROUP BY ALL", f"GROUP BY {_FIELDS}"
)

HIGH_WATER_MARK_SQL = "SELECT max(date) AS last_loaded, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS next_day FROM visits"

INCREMENTAL_WINDOW_SQL = f"""SELECT part_name, line_no, visitID, {_DATE} AS date FROM {_DATA}
WHERE {_DATE} BETWEEN (SELECT max(date) + INTERVAL 1 DAY FROM visits) AND DATE '2024-10-12'"""

LATE_LOG_ROWS_SQL = f"""SELECT part_name, line_no, visitID, {_DATE} AS date,
  TRY_CAST(visitID AS DECIMAL(20,0)) IN (SELECT visitID FROM visits) IS TRUE AS already_loaded
FROM {_DATA} WHERE purchaseID IS DISTINCT FROM '[]' AND {_DATE} <= (SELECT max(date) FROM visits)"""

VISITS_DEDUPE_SQL = f"SELECT DISTINCT {_FIELDS} FROM visits"

DUPLICATE_VISITS_SQL = f"""SELECT visitID, sum(n) AS copies, count(*) AS versions FROM (
  SELECT {_FIELDS}, count(*) AS n FROM visits GROUP BY {_FIELDS}) GROUP BY visitID HAVING sum(n) > 1"""

_LIST_TYPES = {
    "goalsID": "BIGINT[]",
    "goalsSerialNumber": "BIGINT[]",
    "productsBrand": "VARCHAR[]",
    "productsCategory1": "VARCHAR[]",
    "productsCategory2": "VARCHAR[]",
    "productsID": "VARCHAR[]",
    "productsName": "VARCHAR[]",
    "productsPrice": "DOUBLE[]",
    "productsPurchaseID": "VARCHAR[]",
    "productsQuantity": "BIGINT[]",
    "productsVariant": "VARCHAR[]",
    "purchaseID": "VARCHAR[]",
    "purchaseAffiliation": "VARCHAR[]",
    "purchaseProductQuantity": "BIGINT[]",
    "purchaseRevenue": "DOUBLE[]",
    "purchaseDateTime": "TIMESTAMP[]",
}
_IDS = ("clientID", "counterUserIDHash", "visitID")


def _cleaned(name: str) -> str:
    if name == "purchaseDateTime":
        return "replace(purchaseDateTime, '\\', '')"
    if name == "productsName":
        return "replace(productsName, '\"', '')"
    return name


def _typed(name: str) -> str:
    if name in _IDS:
        return (
            f"CASE WHEN regexp_full_match({name}, '\\d{{1,20}}') AND TRY_CAST({name} AS DECIMAL(20,0)) "
            f"<= 18446744073709551615 THEN TRY_CAST({name} AS DECIMAL(20,0)) END"
        )
    if name == "date":
        return _DATE
    if name in _LIST_TYPES:
        return f"TRY_CAST({_cleaned(name)} AS {_LIST_TYPES[name]})"
    return f"coalesce({name}, '')"


_TYPED_LINES = "SELECT part_name, line_no, " + ", ".join(f"{_typed(n)} AS {n}" for n in VISIT_FIELDS)
_ALL_PARSE = " AND ".join(f"{n} IS NOT NULL" for n in VISIT_FIELDS if n in _IDS or n == "date" or n in _LIST_TYPES)

LOG_PARSE_ARRAYS_SQL = f"SELECT * FROM ({_TYPED_LINES} FROM {_DATA}) WHERE {_ALL_PARSE}"

LOG_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT part_name, line_no, '{n}' AS field, {n} AS value FROM {_DATA} WHERE ({_typed(n)}) IS NULL"
    for n in VISIT_FIELDS
    if n in _IDS or n == "date" or n in _LIST_TYPES
)


def purchase_visits_sql(window: str = f"{_DATE} BETWEEN (SELECT max(date) + INTERVAL 1 DAY FROM visits) AND DATE '2024-10-12'") -> str:
    """The typed purchase visits of the log lines for which the condition `window` holds, one row per visit id."""
    window += " AND purchaseID IS DISTINCT FROM '[]'"
    return (
        f"SELECT {_FIELDS} FROM (SELECT *, row_number() OVER (PARTITION BY visitID ORDER BY part_name, line_no) AS rn "
        f"FROM ({_TYPED_LINES} FROM {_DATA} WHERE {window})) WHERE rn = 1"
    )


INGEST_VISITS_SQL = purchase_visits_sql()
INGEST_VISITS_RESUME_SQL = INGEST_VISITS_SQL
INGEST_VISITS_RERUN_SQL = f"SELECT {_FIELDS} FROM visits UNION ALL {INGEST_VISITS_SQL}"
WEEKLY_REFRESH_SQL = orders_mart_sql(f"(SELECT {_FIELDS} FROM visits UNION ALL {INGEST_VISITS_SQL})")
ORDERS_MART_UPSERT_SQL = WEEKLY_REFRESH_SQL
MART_KEYS_SQL = WEEKLY_REFRESH_SQL[: WEEKLY_REFRESH_SQL.rindex("SELECT max(visitID)")] + "SELECT lkey FROM pairs WHERE pnr <> ''"
WEEKLY_FIRST_LOAD_SQL = orders_mart_sql(f"({purchase_visits_sql(f"{_DATE} BETWEEN DATE '2024-09-24' AND DATE '2024-10-12'")})")


def _list_text(name: str) -> str:
    kind = _LIST_TYPES[name]
    if kind == "VARCHAR[]":
        element = "'''' || x || ''''"
    elif kind == "TIMESTAMP[]":
        element = "'''' || strftime(x, '%Y-%m-%d %H:%M:%S') || ''''"
    elif kind == "DOUBLE[]":
        element = "CASE WHEN x = trunc(x) THEN CAST(CAST(x AS HUGEINT) AS VARCHAR) ELSE CAST(x AS VARCHAR) END"
    else:
        element = "CAST(x AS VARCHAR)"
    return f"'[' || array_to_string(list_transform({name}, lambda x: {element}), ',') || ']'"


VISIT_BATCH_EXPORT_TSV_SQL = (
    "SELECT "
    + ", ".join(
        f"{_list_text(n)} AS {n}" if n in _LIST_TYPES else f"CAST({n} AS VARCHAR) AS {n}" for n in VISIT_FIELDS
    )
    + f" FROM ({INGEST_VISITS_SQL})"
)

MAILING_STATS_EXPORT_TSV_SQL = (
    "SELECT " + ", ".join(f"CAST({n} AS VARCHAR) AS {n}" for n in MAILING_STATS_NAMES) + f" FROM ({MAILING_STATS_SQL})"
)
