"""Joins with many keys: exact results, and hardly any row of the large side is shuffled. All rows are made up."""

import pytest
from test_mart_updates import revenues, visit
from visit_rows import make_visits

from skymart.operators.joins import with_likely_keys, without_keys
from skymart.operators.orders import aggregate_mart, booked_pairs, orders_mart
from skymart.operators.visits import distinct_stored_visits, distinct_visits
from skymart.plans.ingest import recompute_keys
from skymart.sources.tables import SnapshotTable


@pytest.fixture
def no_broadcast(spark):
    """Every table counts as too large to broadcast, and the plan that runs is the one first made."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def counted_rows(df, step, metric, least_columns=0):
    """The sum of `metric` over all nodes named `step` in the plan of `df`, once it has run."""

    def below(node):
        counts = node.nodeName() == step and node.output().length() >= least_columns
        own = node.metrics().apply(metric).value() if counts else 0
        children = node.children()
        return own + sum(below(children.apply(i)) for i in range(children.length()))

    return below(df._jdf.queryExecution().executedPlan())


def shuffled_rows(df, least_columns=0):
    """How many rows the shuffles of `df` have written, once it has run."""
    return counted_rows(df, "Exchange", "shuffleRecordsWritten", least_columns)


def test_rows_without_keys_are_exact(spark):
    rows = spark.createDataFrame([(i % 700, str(i % 3)) for i in range(3000)] + [(None, "0"), (None, None)], "a int, b string")
    keys = spark.createDataFrame([(i, "1") for i in range(0, 700, 2)] + [(None, "0")], "a int, b string")
    wanted = [(i % 700, str(i % 3)) for i in range(3000) if i % 700 % 2 or i % 3 != 1] + [(None, None)]
    assert sorted(map(repr, map(tuple, without_keys(rows, keys, ["a", "b"]).collect()))) == sorted(map(repr, wanted))
    assert without_keys(rows, keys.limit(0), ["a", "b"]).count() == 3002
    likely = with_likely_keys(rows, keys, ["a", "b"])
    assert likely.join(keys, ["a", "b"], "left_semi").count() == rows.join(keys, ["a", "b"], "left_semi").count()


def test_a_merged_table_is_read_without_shuffling_its_complete_version(spark, tmp_path, no_broadcast):
    table = SnapshotTable(str(tmp_path / "table"))
    table.replace(spark.range(5000).selectExpr("id AS key", "'old' AS value"))
    table.merge(spark.range(4990, 5010).selectExpr("id AS key", "'new' AS value"))
    current = table.read(spark, ["key"])
    found = current.collect()
    assert len(found) == 5010 and sum(r["value"] == "new" for r in found) == 20
    assert shuffled_rows(current) < 500


def test_bookings_are_recomputed_without_shuffling_other_visits(spark, no_broadcast):
    rows = [visit(i, 1, f"k{i // 2}&P&N", float(i)) for i in range(2000)]
    both = visit(5000, 2, "k3&P&N", 1.0)
    both |= {"purchaseID": ["k3&P&N", "k4&P&N"], "productsPurchaseID": ["k3&P&N", "k4&P&N"], "productsCategory1": ["seat", "seat"]}
    keys = spark.createDataFrame([("k3&P&N",), ("k4&P&N",), ("none&P&N",)], "purchase_key string")
    mart = recompute_keys(make_visits(spark, [*rows, both, both]), keys)
    assert revenues(mart) == {"k3": (7.0, 3), "k4": (9.0, 3)}
    mart.collect()
    assert shuffled_rows(mart) < 200


def test_visits_whose_id_occurs_once_are_not_shuffled_to_be_compared(spark, no_broadcast):
    rows = [visit(i, 1, f"k{i}&P&N", float(i)) for i in range(2000)]
    again = [rows[7], rows[7], visit(8, 2, "k8&P&N", 1.0)]  # two copies, and another version of visit 8
    visits = make_visits(spark, [*rows, *again])
    found = distinct_stored_visits(visits)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, distinct_visits(visits).collect()))
    assert found.count() == 2001
    assert shuffled_rows(found, least_columns=3) < 100


def test_the_mart_takes_one_row_for_each_booking_of_a_visit(spark, no_broadcast):
    many = visit(1, 1, "a&P&N", 5.0)
    many |= {
        "purchaseID": ["a&P&N", "b&P&N", "a&P&N", "none&P&N", "c&&N"],
        "productsPurchaseID": ["b&P&N", *["a&P&N"] * 300, "other&P&N", "c&&N", None, "b&P&N"],
        "productsCategory1": ["ticket", "seat", "ticket", None, *["meal"] * 200],
        "productsID": ["AAA-BBB", "s1", "BBB-AAA", "CCC-DDD"],
        "productsVariant": ["flex", "window", "basic"],
        "purchaseRevenue": [5.0],
    }
    visits = make_visits(spark, [many, visit(2, 3, "b&P&N", 9.0), visit(3, 3, "d&P&N", 1.0)])
    mart = orders_mart(visits, keep_key=True)
    by_line = aggregate_mart(booked_pairs(visits), keep_key=True)
    assert sorted(map(tuple, mart.collect())) == sorted(map(tuple, by_line.collect()))
    assert {r["purchase_key"]: (r["ticket"], r["meal"], r["type"], r["tariff"]) for r in mart.collect()} == {
        "a&P&N": (1, 200, "RT", "basic"),
        "b&P&N": (1, 0, "RT", "flex"),
        "d&P&N": (0, 0, "", ""),
    }
    assert counted_rows(mart, "Generate", "numOutputRows") < 20
