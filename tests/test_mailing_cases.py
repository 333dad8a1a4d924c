"""Hand-traced mailing cases. The lookup, names and report rows are made up for the tests."""

import datetime as dt
import unicodedata

import pytest

from skymart.operators import mailing as ops
from skymart.schemas import REPORT_COLUMNS
from skymart.sources.report import read_report_csv
from skymart.sources.tables import SnapshotTable

AS_OF = dt.date(2024, 10, 13)
LOOKUP_ROWS = [("Boarding notice", "boarding", True), ("🎈 Акция", "spring-sale", False)]


def report(spark, rows):
    full = []
    for r in rows:
        base = {c: "" for c in REPORT_COLUMNS}
        base.update({"ReportDate": "02.03.2024", "ReportSends": "1", "ReportStartDate": "1.3.2024 9:05"})
        base.update(r)
        full.append(tuple(base[c] for c in REPORT_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in REPORT_COLUMNS))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP_ROWS, "mailing_name string, utm_campaign string, transactional boolean")


def stats(spark, lookup, rows):
    return ops.mailing_stats(report(spark, rows), lookup, AS_OF).collect()


def test_transactional_promotional_and_near_miss(spark, lookup):
    rows = stats(
        spark,
        lookup,
        [
            {"ReportMessageName": "Boarding notice"},
            {"ReportMessageName": "🎈 Акция"},
            {"ReportMessageName": "boarding notice"},
            {"ReportMessageName": "Акция"},
        ],
    )
    tags = {r["mailing_name"]: (r["utm_source"], r["utm_medium"], r["utm_campaign"]) for r in rows}
    assert tags == {
        "Boarding notice": ("booking", "email", "boarding"),
        "🎈 Акция": ("", "", "spring-sale"),
        "boarding notice": ("", "", ""),
        "Акция": ("", "", ""),
    }


def test_dates_blanks_and_rounding(spark, lookup):
    rows = stats(
        spark,
        lookup,
        [
            {"ReportDate": "2.3.2024", "ReportStartDate": "1.3.2024 9:5", "ReportSends": "12.0"},
            {"ReportDate": "02.03.2024", "ReportStartDate": "", "ReportSends": "2.5", "ReportOpens": "3.5"},
            {"ReportMessageName": None, "ReportSends": None, "ReportStartDate": None},
        ],
    )
    assert {r["date"] for r in rows} == {dt.date(2024, 3, 2)}
    assert sorted(r["start_date"] for r in rows) == ["", "", "2024-03-01 09:05"]
    assert sorted(r["send"] for r in rows) == [0, 2, 12]
    assert sorted(r["opened"] for r in rows) == [0, 0, 4]
    assert "" in {r["mailing_name"] for r in rows}


def test_window_and_repeats(spark, lookup):
    rows = stats(
        spark,
        lookup,
        [{"ReportDate": "31.05.2023"}, {"ReportDate": "01.06.2023"}, {"ReportDate": "12.10.2024"},
         {"ReportDate": "13.10.2024"}, {"ReportDate": "12.10.2024"}],
    )
    assert sorted(r["date"] for r in rows) == [dt.date(2023, 6, 1), dt.date(2024, 10, 12), dt.date(2024, 10, 12)]


def test_invalid_date_fails_and_keeps_old_table(spark, lookup, tmp_path):
    table = SnapshotTable(str(tmp_path / "stats"))
    table.replace(ops.mailing_stats(report(spark, [{}]), lookup, AS_OF))
    bad = ops.mailing_stats(report(spark, [{}, {"ReportDate": "31.02.2024"}]), lookup, AS_OF)
    with pytest.raises(Exception, match="invalid report date"):
        table.replace(bad)
    assert table.read(spark).count() == 1


def test_missing_column_fails(spark, lookup):
    with pytest.raises(ops.ReportFormatError):
        ops.mailing_stats(report(spark, [{}]).drop("ReportClicks"), lookup, AS_OF)
    with pytest.raises(ops.ReportFormatError):
        ops.report_projection(report(spark, [{}]).drop("ReportCTOR"))


def test_csv_file_format(spark, lookup, tmp_path):
    header = ";".join(REPORT_COLUMNS)
    values = {c: "" for c in REPORT_COLUMNS}
    values.update({"ReportDate": "02.03.2024", "ReportSends": "5", "ReportStartDate": "1.3.2024 9:05"})
    values["ReportMessageName"] = '"Name; with ""quotes""\nand a line feed"'
    line = ";".join(values[c] for c in REPORT_COLUMNS)
    path = tmp_path / "report.csv"
    path.write_bytes(("﻿" + header + "\r\n" + line + "\r\n").encode("utf-8"))
    df = read_report_csv(spark, str(path))
    assert df.columns == list(REPORT_COLUMNS)
    rows = ops.mailing_stats(df, lookup, AS_OF).collect()
    assert len(rows) == 1
    assert rows[0]["mailing_name"] == 'Name; with "quotes"and a line feed'
    assert rows[0]["send"] == 5


def test_small_stored_lookup_is_broadcast(spark, lookup, tmp_path):
    lookup.write.parquet(str(tmp_path / "lookup"))
    stored = spark.read.parquet(str(tmp_path / "lookup"))
    plan = ops.mailing_stats(report(spark, [{}]), stored, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _normal(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def test_near_misses_match_brute_force(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    from skymart.plans.mailing import lookup_near_misses
    from skymart.sources.tables import read_input

    got = {(r["mailing_name"], r["lookup_name"], r["report_rows"]) for r in lookup_near_misses(spark, tables).collect()}
    names = {}
    for r in read_input(spark, tables, "mailing_report").select("ReportMessageName").collect():
        name = (r[0] or "").replace("\r", "").replace("\n", "")
        names[name] = names.get(name, 0) + 1
    lookup = [r[0] for r in read_input(spark, tables, "campaign_lookup").select("mailing_name").collect()]
    expected = {
        (n, entry, count)
        for n, count in names.items()
        if n not in lookup
        for entry in lookup
        if _normal(n) == _normal(entry)
    }
    assert got == expected and expected


def test_problem_list_per_row(spark):
    rows = report(
        spark,
        [
            {"ReportDate": "", "ReportMessageName": None, "ReportStartDate": "  "},
            {"ReportDate": "31.02.2024", "ReportStartDate": "1.3.2024 25:00", "ReportSends": "2.5"},
            {"ReportMessageName": "two\nlines", "ReportOpens": "abc", "ReportClicks": ""},
            {},
        ],
    )
    found = sorted((r["report_date"], r["problem"], r["field"]) for r in ops.report_problems(rows).collect())
    blanks = ("ReportDelivered", "ReportOpens", "ReportClicks", "ReportUnsubscribes")
    expected = (
        [("", "bad_date", "ReportDate"), ("", "blank_start", "ReportStartDate"), ("", "blank_name", "ReportMessageName")]
        + [("", "blank_counter", c) for c in blanks]
        + [
            ("31.02.2024", "bad_date", "ReportDate"),
            ("31.02.2024", "bad_start", "ReportStartDate"),
            ("31.02.2024", "fraction_counter", "ReportSends"),
            ("31.02.2024", "blank_name", "ReportMessageName"),
        ]
        + [("31.02.2024", "blank_counter", c) for c in blanks]
        + [("02.03.2024", "line_break", "ReportMessageName"), ("02.03.2024", "bad_counter", "ReportOpens")]
        + [("02.03.2024", "blank_counter", c) for c in ("ReportDelivered", "ReportClicks", "ReportUnsubscribes")]
        + [("02.03.2024", "blank_name", "ReportMessageName")]
        + [("02.03.2024", "blank_counter", c) for c in blanks]
    )
    assert found == sorted(expected)


def test_mailing_stream_restarts_without_repeating_rows(spark, lookup, tmp_path):
    from skymart.schemas import MAILING_STATS_SCHEMA
    from skymart.sources.tables import AppendTable
    from skymart.streaming.mailing_stats import start_mailing_stats

    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "cp")
    table = AppendTable(str(tmp_path / "stats"), MAILING_STATS_SCHEMA)
    first = report(spark, [{"ReportMessageName": "Boarding notice"}, {}])
    later = report(spark, [{"ReportMessageName": "🎈 Акция"}, {}])

    def run(schema):
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        query = start_mailing_stats(rows, lookup, table, checkpoint, AS_OF)
        query.processAllAvailable()
        query.stop()

    first.write.mode("append").parquet(folder)
    run(first.schema)
    later.write.mode("append").parquet(folder)
    run(first.schema)
    names = sorted(r["mailing_name"] for r in table.read(spark).collect())
    assert names == ["", "", "Boarding notice", "🎈 Акция"]


def test_daily_entry_point(spark, data_dir, tmp_path):
    from skymart.cli import main
    from skymart.checking import differences
    from skymart.plans.mailing import MAILING_STATS_SQL

    tables = f"{data_dir}/sf0.01"
    main(
        [
            "mailing-stats",
            "--report", f"{tables}/mailing_report.parquet",
            "--lookup", f"{tables}/campaign_lookup.parquet",
            "--stats", str(tmp_path / "stats"),
            "--as-of", "2024-10-13",
        ]
    )
    stats = SnapshotTable(str(tmp_path / "stats")).read(spark)
    assert differences(stats, MAILING_STATS_SQL, tables, ["mailing_report", "campaign_lookup"]) == {}


def test_lookup_with_a_repeated_name_is_rejected(spark):
    # Made-up lookup rows: one mailing name mapped to two campaigns.
    twice = spark.createDataFrame(
        [("Boarding notice", "boarding", True), ("Boarding notice", "other", False)],
        "mailing_name string, utm_campaign string, transactional boolean",
    )
    with pytest.raises(ValueError, match="repeated keys"):
        ops.mailing_stats(report(spark, [{}]), twice, AS_OF)
