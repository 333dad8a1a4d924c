"""Stored table layouts: committed versions, merges by key, batches and seeds."""

import pytest

from skymart.sources.tables import REMOVED, AppendTable, SnapshotTable, clustered


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_replace_and_merge(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "t"))
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), sort_key="k")
    table.merge(spark.createDataFrame([("b", 20), ("c", 3)], "k string, v long"))
    table.merge(spark.createDataFrame([("c", 30)], "k string, v long"))
    assert rows(table.read(spark, key=["k"])) == [("a", 1), ("b", 20), ("c", 30)]
    table.replace(spark.createDataFrame([("z", 9)], "k string, v long"))
    assert rows(table.read(spark, key=["k"])) == [("z", 9)]


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "t"))
    table.replace(spark.createDataFrame([("a", 1)], "k string, v long"))
    half = tmp_path / "t" / "version=99999999999999999999-aaaaaaaa-full"
    spark.createDataFrame([("x", 0)], "k string, v long").write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    assert rows(table.read(spark)) == [("a", 1)]


def test_failed_replace_keeps_the_current_version(spark, tmp_path):
    from pyspark.sql import functions as F

    table = SnapshotTable(str(tmp_path / "t"))
    table.replace(spark.createDataFrame([("a", 1)], "k string, v long"))
    bad = spark.createDataFrame([("b", 2)], "k string, v long").withColumn("v", F.raise_error(F.lit("made up failure")))
    with pytest.raises(Exception, match="made up failure"):
        table.replace(bad)
    assert rows(table.read(spark)) == [("a", 1)]


def test_append_table_reads_seeds_and_batches(spark, tmp_path):
    seed = str(tmp_path / "seed")
    spark.createDataFrame([("s", 0)], "k string, v long").write.parquet(seed)
    table = AppendTable(str(tmp_path / "t"), spark.createDataFrame([], "k string, v long").schema, seeds=[seed])
    first = table.append(spark.createDataFrame([("a", 1)], "k string, v long"))
    table.append(spark.createDataFrame([("b", 2)], "k string, v long"), sort_key="k")
    assert rows(table.read(spark)) == [("a", 1), ("b", 2), ("s", 0)]
    assert rows(table.read_batch(spark, first)) == [("a", 1)]


def test_weekly_entry_point_loads_then_rebuilds(spark, data_dir, tmp_path):
    import datetime as dt

    from skymart.cli import main
    from skymart.checking import differences
    from skymart.plans.ingest import WEEKLY_REFRESH_SQL
    from skymart.operators.orders import read_mart

    tables = f"{data_dir}/sf0.01"
    args = [
        "weekly",
        "--log", f"{tables}/visit_log.parquet",
        "--visits", str(tmp_path / "visits"),
        "--visits-seed", f"{tables}/visits.parquet",
        "--mart", str(tmp_path / "mart"),
        "--rejects", str(tmp_path / "rejects"),
        "--as-of", dt.date(2024, 10, 13).isoformat(),
    ]
    main(args)
    mart = read_mart(spark, SnapshotTable(str(tmp_path / "mart")))
    assert differences(mart, WEEKLY_REFRESH_SQL, tables, ["visits", "visit_log"]) == {}
    main(args)
    assert len(AppendTable(str(tmp_path / "visits"), mart.schema).batches(spark)) == 1


def test_jdbc_read_needs_exactly_one_of_table_and_query(spark):
    from skymart.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none:", query="select 1", table="t")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none:")


def test_keys_with_the_same_parts_survive_an_update(spark, tmp_path):
    from test_orders_mart_cases import visit
    from visit_rows import make_visits

    from skymart.operators.orders import orders_mart, read_mart
    from skymart.plans.ingest import recompute_keys

    visits = make_visits(spark, [visit(1, ["p&Q"], ["p&Q:seat:s:"]), visit(2, ["p&Q&"], ["p&Q&:seat:s:"])])
    mart = SnapshotTable(str(tmp_path / "mart"))
    mart.replace(orders_mart(visits, keep_key=True))
    mart.merge(recompute_keys(visits, spark.createDataFrame([("p&Q",)], "purchase_key string")))
    assert sorted(int(r["visitID"]) for r in read_mart(spark, mart).collect()) == [1, 2]


def test_reading_takes_the_same_plan_after_any_number_of_merges(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "t"))
    table.replace(spark.createDataFrame([("a", 0), ("b", 0)], "k string, v int"))
    depths = set()
    for n in (1, 2, 3):
        table.merge(spark.createDataFrame([("a", n)], "k string, v int"))
        found = table.read(spark, key=["k"])
        depths.add(len(found._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        assert sorted(map(tuple, found.collect())) == [("a", n), ("b", 0)]
    assert len(depths) == 1
    table.compact(spark, ["k"])
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 3), ("b", 0)]


def test_weekly_job_fills_an_empty_visits_table(spark, tmp_path):
    import datetime as dt

    from test_log_ingest import line, log_df

    from skymart.plans.ingest import weekly_job
    from skymart.schemas import VISITS_SCHEMA

    log = log_df(spark, {"a": [line(1, date="2024-10-05"), line(2), line(3, purchase="['k3&PNR3&N']")]})
    visits, mart = AppendTable(str(tmp_path / "visits"), VISITS_SCHEMA), SnapshotTable(str(tmp_path / "mart"))
    rows = weekly_job(log, visits, mart, dt.date(2024, 10, 13), str(tmp_path / "rejects"), dt.date(2024, 10, 6)).collect()
    assert sorted(int(r["visitID"]) for r in rows) == [2, 3]


def test_a_heavy_day_is_spread_over_files_in_order(spark, tmp_path):
    """Rows made up for this test; half of them fall on one day."""
    import datetime as dt

    from pyspark.sql import functions as F

    days = [dt.date(2024, 1, 1 + (i % 20 if i % 2 else 9)) for i in range(4000)]
    df = spark.createDataFrame([(day, i) for i, day in enumerate(days)], "date date, n long")
    clustered(df, "date", 8).write.parquet(str(tmp_path / "t"))
    files = spark.read.parquet(str(tmp_path / "t")).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count_if(F.col("date") == days[0]).alias("heavy")
    )
    spans = files.orderBy("file").collect()
    assert all(a["last"] <= b["first"] for a, b in zip(spans, spans[1:]))
    assert sum(r["heavy"] > 0 for r in spans) >= 4 and max(r["heavy"] for r in spans) < 1000


def test_last_day_is_noted_with_each_batch(spark, tmp_path):
    import datetime as dt

    def day_rows(*days):
        return spark.createDataFrame([(dt.date(2024, 1, d),) for d in days], "date date")

    day_rows(3, 9).write.parquet(str(tmp_path / "seed"))
    table = AppendTable(str(tmp_path / "t"), day_rows().schema, seeds=[str(tmp_path / "seed")])
    assert table.last_day(spark) == dt.date(2024, 1, 9)
    first = table.append(day_rows(12, 10), day_column="date")
    assert (tmp_path / "t" / "last_day" / first).exists() and table.last_day(spark) == dt.date(2024, 1, 12)
    table.append(day_rows(15))  # not noted, so looked up
    assert table.last_day(spark) == dt.date(2024, 1, 15)
    table.append(day_rows(), replaces=[dt.date(2024, 1, 15)], day_column="date")
    assert table.last_day(spark) == dt.date(2024, 1, 12)
    assert rows(table.read(spark)) == [(dt.date(2024, 1, d),) for d in (3, 9, 10, 12)]
    assert AppendTable(str(tmp_path / "empty"), day_rows().schema).last_day(spark) is None


def test_reading_a_merged_table_shuffles_only_the_merges(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "t"))
    table.replace(spark.range(5000).selectExpr("id AS k", "0 AS v"))
    table.merge(spark.createDataFrame([(3, 1, False), (9, None, True), (None, 7, None)], f"k long, v int, {REMOVED} boolean"))
    merged = table.read(spark, ["k"])
    assert merged.count() == 5000 and merged.where("k = 9").isEmpty()
    assert rows(merged.where("v > 0 AND k IS NOT NULL")) == [(3, 1)]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
