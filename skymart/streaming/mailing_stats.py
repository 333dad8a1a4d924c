"""Mailing statistics kept current by Structured Streaming as report rows land.

Each micro-batch is cleaned and tagged exactly as the daily job does (the lookup is a static table)
and appended to the statistics table as one folder named by the batch id; a micro-batch replayed
after a restart is not written twice, and one that was cut short is written anew. A row with an invalid date
makes its micro-batch fail, which stops the stream before anything of that batch is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skymart.operators.mailing import HISTORY_START, mailing_stats
from skymart.streaming.sessions import start_with
from skymart.sources.tables import AppendTable


def _append_to(table: AppendTable):
    def append(rows: DataFrame, batch_id: int) -> None:
        table.append_once(rows, f"stream-{batch_id:012d}", sort_key="date")

    return append


def start_mailing_stats(
    report: DataFrame,
    lookup: DataFrame,
    table: AppendTable,
    checkpoint: str,
    as_of: dt.date,
    since: dt.date = HISTORY_START,
) -> StreamingQuery:
    """Start appending the statistics of `report` (a streaming DataFrame of report rows) to `table`."""
    writer = (
        mailing_stats(report, lookup, as_of, since)
        .writeStream.foreachBatch(_append_to(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_with(report.sparkSession, writer.start)
