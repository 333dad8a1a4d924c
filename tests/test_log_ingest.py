"""Log export scanning, typing and the incremental visit load. All log lines are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skymart.operators import log_lines as logs
from skymart.operators.ingest import IngestError, ingest_visits
from skymart.schemas import LOG_HEADER_PREFIX, VISIT_FIELDS, VISITS_SCHEMA
from skymart.sources.log_export import read_log_parts
from skymart.sources.tables import AppendTable
from skymart.sources.text_export import read_rejects, read_tsv, write_tsv

HEADER = [LOG_HEADER_PREFIX + n for n in VISIT_FIELDS]


def line(visit_id, date="2024-10-06", purchase="['k1&PNR&N']", **fields):
    base = {
        "clientID": "18446744073709551615",
        "counterUserIDHash": "7",
        "visitID": str(visit_id),
        "date": date,
        "lastsignTrafficSource": "ad",
        "lastsignAdvEngine": None,
        "UTMMedium": "",
        "UTMSource": "",
        "UTMCampaign": "",
        "goalsID": "[1,2]",
        "goalsSerialNumber": "[1,2]",
        "productsBrand": "['b']",
        "productsCategory1": "['ticket']",
        "productsCategory2": "['x']",
        "productsID": "['AA-BB']",
        "productsName": "['Seat \"A\"']",
        "productsPrice": "[10.5]",
        "productsPurchaseID": purchase,
        "productsQuantity": "[1]",
        "productsVariant": "['ECO']",
        "purchaseID": purchase,
        "purchaseAffiliation": "['web']",
        "purchaseProductQuantity": "[1]",
        "purchaseRevenue": "[100]",
        "purchaseDateTime": "[\\'2024-10-06 10:00:00\\']",
    }
    base.update(fields)
    return [base[n] for n in VISIT_FIELDS]


def log_df(spark, parts):
    rows = []
    for part, lines in parts.items():
        for n, fields in enumerate(lines):
            rows.append((part, n, *fields))
    schema = "part_name string, line_no int, " + ", ".join(f"{n} string" for n in VISIT_FIELDS)
    return spark.createDataFrame(rows, schema)


def stored(spark, tmp_path, last_date=dt.date(2024, 10, 5)):
    """A visits table whose only stored row is dated `last_date`."""
    seed = spark.range(1).select(
        *[
            (F.lit(last_date) if f.name == "date" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in VISITS_SCHEMA.fields
        ]
    )
    seed_path = str(tmp_path / "seed")
    seed.write.parquet(seed_path)
    return AppendTable(str(tmp_path / "visits"), VISITS_SCHEMA, seeds=[seed_path])


def test_headers_dropped_by_value_wherever_they_occur(spark):
    df = log_df(spark, {"p0": [HEADER, line(1)], "p1": [line(2), HEADER, line(3)], "p2": [line(4)]})
    assert sorted(r["visitID"] for r in logs.data_lines(df).collect()) == ["1", "2", "3", "4"]


def test_purchase_filter_and_cleaning(spark):
    df = log_df(spark, {"p": [line(1), line(2, purchase="[]")]})
    kept = logs.clean_text(logs.purchase_lines(df)).collect()
    assert [r["visitID"] for r in kept] == ["1"]
    assert kept[0]["purchaseDateTime"] == "['2024-10-06 10:00:00']"
    assert kept[0]["productsName"] == "['Seat A']"


def test_typing_keeps_unsigned_ids_and_parses_lists(spark):
    df = log_df(spark, {"p": [line(1, productsName="['a, b','c']")]})
    row = logs.parsed_lines(df).collect()[0]
    assert str(row["clientID"]) == "18446744073709551615"
    assert row["productsName"] == ["a, b", "c"]
    assert row["purchaseDateTime"] == [dt.datetime(2024, 10, 6, 10, 0, 0)]
    assert row["productsPrice"] == [10.5] and row["goalsID"] == [1, 2]
    assert row["lastsignAdvEngine"] == ""


def test_quarantine_names_each_failing_field(spark):
    df = log_df(
        spark,
        {"p": [line(1, productsName="['a'", visitID="18446744073709551616"), line(2, date="2024-02-30"), line(3)]},
    )
    bad = {(r["line_no"], r["field"], r["value"]) for r in logs.quarantine(df).collect()}
    assert bad == {(0, "productsName", "['a'"), (0, "visitID", "18446744073709551616"), (1, "date", "2024-02-30")}
    assert [r["line_no"] for r in logs.parsed_lines(df).collect()] == [2]


def test_incremental_load_window_dedupe_and_rerun(spark, tmp_path):
    table = stored(spark, tmp_path)
    df = log_df(
        spark,
        {
            "p0": [HEADER, line(1, date="2024-10-05"), line(2, date="2024-10-06"), line(3, date="2024-10-11")],
            "p1": [line(2, date="2024-10-06"), line(4, date="2024-10-12"), line(5, purchase="[]")],
        },
    )
    first = ingest_visits(table, df, dt.date(2024, 10, 12), str(tmp_path / "rejects"))
    assert first.window == (dt.date(2024, 10, 6), dt.date(2024, 10, 11))
    loaded = table.read_batch(spark, first.batch).collect()
    assert sorted(int(r["visitID"]) for r in loaded) == [2, 3]
    again = ingest_visits(table, df, dt.date(2024, 10, 12), str(tmp_path / "rejects"))
    assert again.batch is None
    later = ingest_visits(table, df, dt.date(2024, 10, 13), str(tmp_path / "rejects"))
    assert [int(r["visitID"]) for r in table.read_batch(spark, later.batch).collect()] == [4]
    assert table.read(spark).count() == 1 + 3


def test_failed_batch_goes_to_rejects_and_table_is_unchanged(spark, tmp_path):
    table = stored(spark, tmp_path)
    df = log_df(spark, {"p": [line(1), line(2, productsName="['a'"), line(3, purchase="[]", productsName="['a'")]})
    with pytest.raises(IngestError) as failure:
        ingest_visits(table, df, dt.date(2024, 10, 13), str(tmp_path / "rejects"))
    assert table.batches(spark) == []
    rejected = read_rejects(spark, failure.value.reject_path, list(VISIT_FIELDS)).collect()
    assert sorted(r["visitID"] for r in rejected) == ["1", "2"]
    assert {r["productsName"] for r in rejected} == {"['Seat A']", "['a'"}


def test_empty_table_needs_an_initial_date(spark):
    with pytest.raises(ValueError):
        logs.load_window(spark.createDataFrame([], VISITS_SCHEMA), dt.date(2024, 10, 13))


def test_adjacent_windows_select_their_union(spark):
    df = log_df(spark, {"p": [line(i, date=f"2024-10-{i:02d}") for i in range(1, 13)]})
    a = {r["line_no"] for r in logs.in_window(df, (dt.date(2024, 10, 2), dt.date(2024, 10, 5))).collect()}
    b = {r["line_no"] for r in logs.in_window(df, (dt.date(2024, 10, 6), dt.date(2024, 10, 9))).collect()}
    ab = {r["line_no"] for r in logs.in_window(df, (dt.date(2024, 10, 2), dt.date(2024, 10, 9))).collect()}
    assert a | b == ab and not a & b


def test_raw_parts_read_with_line_numbers(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "part-0.tsv").write_text("\t".join(HEADER) + "\n" + "\t".join(x or "" for x in line(1)) + "\n")
    (folder / "part-1.tsv").write_text("\n".join("\t".join(x or "" for x in line(i)) for i in (2, 3)) + "\n")
    df = read_log_parts(spark, str(folder))
    got = sorted((r["part_name"], r["line_no"], r["visitID"]) for r in logs.data_lines(df).collect())
    assert got == [("part-0.tsv", 1, "1"), ("part-1.tsv", 0, "2"), ("part-1.tsv", 1, "3")]


def test_tsv_export_round_trip_with_escapes(spark, tmp_path):
    # Made-up values holding a tab, a line feed, a backslash and a quote.
    rows = [("a\tb", "c\nd", "e\\tf", "it's", "")]
    df = spark.createDataFrame(rows, "v1 string, v2 string, v3 string, v4 string, v5 string")
    path = write_tsv(df, str(tmp_path / "out"), escape_quotes=True)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert "\r" not in text and text.splitlines()[0] == "v1\tv2\tv3\tv4\tv5"
    back = read_tsv(spark, path, list(df.columns)).collect()
    assert [tuple(r) for r in back] == rows


def test_line_numbers_hold_when_a_part_is_split_across_tasks(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    lines = ["\t".join(x or "" for x in line(i)) for i in range(4000)]
    (folder / "part-big.tsv").write_text("\t".join(HEADER) + "\n" + "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 1
        df = read_log_parts(spark, str(folder))
        got = sorted((r["line_no"], r["visitID"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(0, HEADER[2])] + [(i + 1, str(i)) for i in range(4000)]
    shuffles = [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in x]
    assert shuffles and "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_list_text_of_any_length_and_content(spark):
    """Made-up list texts: very long ones, backslashes, control characters and a stray line feed."""
    from pyspark.sql import types as T

    from skymart.functions.log_text import parse_id, parse_list

    many = "[" + ",".join(["'x'"] * 100_000) + "]"
    rows = [(0, many), (1, "['" + "y" * 1_000_000 + "']"), (2, r"['a\bc','d\'e','f\\n\\']"), (3, "['a\tb']"), (4, "['a']\n"), (5, "['a'")]
    df = spark.createDataFrame(rows, "n int, text string")
    parsed, ok = parse_list("text", T.StringType())
    got = {r["n"]: (r["ok"], r["parsed"]) for r in df.select("n", ok.alias("ok"), parsed.alias("parsed")).collect()}
    assert got[0] == (True, ["x"] * 100_000) and got[1] == (True, ["y" * 1_000_000])
    assert got[2] == (True, [r"a\bc", "d'e", r"f\\n" + "\\\\"]) and got[3] == (True, ["a\tb"])
    assert got[4] == got[5] == (False, None)
    ids = spark.createDataFrame([("12\n",), ("12",)], "text string")
    assert [r[0] for r in ids.select(parse_id("text")[1]).collect()] == [False, True]


@pytest.mark.parametrize("order", [[0, 1], [1, 0]])
def test_a_cut_repeat_fails_the_load_in_any_place(spark, tmp_path, order):
    copies = [line(5), line(5, productsName="['a'")]
    log = log_df(spark, {"part1": [copies[i] for i in order]})
    table = stored(spark, tmp_path)
    before = table.read(spark).count()
    with pytest.raises(IngestError) as error:
        ingest_visits(table, log, dt.date(2024, 10, 8), str(tmp_path / "rejects"))
    assert read_rejects(spark, error.value.reject_path, list(VISIT_FIELDS)).count() == 2
    assert table.read(spark).count() == before


def test_doubles_are_written_as_plain_numbers(spark):
    from skymart.functions import plain_number

    written = {6811.0: "6811", 1e7: "10000000", 99.5: "99.5", 0.0: "0", -0.05: "-0.05", 1.25e-7: "0.000000125"}
    written |= {1e22: "1" + "0" * 22, 1.5e20: "15" + "0" * 19, 12345678.9: "12345678.9", 5e-324: "0." + "0" * 323 + "49"}
    rows = spark.createDataFrame([(x,) for x in [*written, None, 0.1 + 0.2]], "x double")
    got = {r["x"]: r["text"] for r in rows.select("x", plain_number(F.col("x")).alias("text")).collect()}
    assert got.pop(None) is None
    for x, text in got.items():
        assert float(text) == x and "E" not in text and text in (written.get(x, text), "0." + "0" * 323 + "5")
