"""Command-line entry points for the scheduled jobs; the run date is always passed in.

    python -m skymart mailing-stats --report R --lookup L --stats S --as-of 2024-10-13
    python -m skymart weekly --log G --visits V [--visits-seed OLD] --mart M --rejects J --as-of 2024-10-13
        [--initial 2023-06-01]

(or `spark-submit --py-files skymart.zip skymart/__main__.py ...` on a cluster).

Inputs are Parquet folders, or for `--report-csv` and `--log-tsv` the landed text files.
"""

from __future__ import annotations

import argparse
import datetime as dt

from skymart.operators.mailing import mailing_stats
from skymart.plans.ingest import weekly_job
from skymart.plans.mailing import refresh_mailing_stats
from skymart.schemas import VISITS_SCHEMA
from skymart.session import build_session
from skymart.sources.log_export import read_log_parts
from skymart.sources.report import read_report_csv
from skymart.sources.tables import AppendTable, SnapshotTable


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="skymart")
    jobs = top.add_subparsers(dest="job", required=True)
    daily = jobs.add_parser("mailing-stats", help="replace the mailing statistics table")
    daily.add_argument("--report", help="report as a Parquet folder of text columns")
    daily.add_argument("--report-csv", help="report as landed ';'-separated files")
    daily.add_argument("--lookup", required=True, help="campaign lookup (Parquet)")
    daily.add_argument("--stats", required=True, help="location of the statistics table")
    daily.add_argument("--as-of", required=True, type=_date, help="run date; loads up to the day before")
    weekly = jobs.add_parser("weekly", help="load new purchase visits, then rebuild the orders mart")
    weekly.add_argument("--log", help="log export as a Parquet folder of text lines")
    weekly.add_argument("--log-tsv", help="log export as landed tab-separated parts")
    weekly.add_argument("--visits", required=True, help="location new visit batches are appended to")
    weekly.add_argument("--visits-seed", action="append", default=[], help="earlier visits locations")
    weekly.add_argument("--mart", required=True, help="location of the orders mart table")
    weekly.add_argument("--rejects", required=True, help="folder for batches that fail to load")
    weekly.add_argument("--as-of", required=True, type=_date, help="run date; loads up to the day before")
    weekly.add_argument("--initial", type=_date, help="first date to load when there are no visits yet")
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"skymart-{args.job}")
    if args.job == "mailing-stats":
        report = read_report_csv(spark, args.report_csv) if args.report_csv else spark.read.parquet(args.report)
        stats = mailing_stats(report, spark.read.parquet(args.lookup), args.as_of)
        refresh_mailing_stats(stats, SnapshotTable(args.stats))
    else:
        log = read_log_parts(spark, args.log_tsv) if args.log_tsv else spark.read.parquet(args.log)
        visits = AppendTable(args.visits, VISITS_SCHEMA, seeds=args.visits_seed)
        weekly_job(log, visits, SnapshotTable(args.mart), args.as_of, args.rejects, args.initial)
