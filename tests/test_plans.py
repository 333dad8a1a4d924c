"""Plan shape and partitioning independence of the main jobs."""

from visit_rows import make_visits
from test_orders_mart_cases import CASES

from skymart.checking import normalised_rows
from skymart.operators.orders import orders_mart
from skymart.plans import orders
from skymart.sources.tables import read_input


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_and_no_window(spark, sf01):
    plan = plan_text(orders_mart(read_input(spark, sf01, "visits")))
    assert "Window" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate" in plan


def test_mart_scan_reads_only_needed_columns_without_dedupe(spark, sf01):
    plan = plan_text(orders_mart(read_input(spark, sf01, "visits"), dedupe=False))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "goalsID" not in scan and "productsName" not in scan


def test_results_do_not_depend_on_partitioning(spark, sf01):
    visits = read_input(spark, sf01, "visits")
    base = normalised_rows(orders_mart(visits).collect())
    shuffled = visits.repartition(13).sortWithinPartitions("clientID")
    assert normalised_rows(orders_mart(shuffled).collect()) == base


def test_modes_agree_on_well_ordered_visits(spark):
    ordered = [c for c in CASES if c["visitID"] not in (4, 5)]
    visits = make_visits(spark, ordered)
    a = normalised_rows(orders_mart(visits, "position").collect())
    b = normalised_rows(orders_mart(visits, "running").collect())
    assert a == b


def test_hot_key_is_reduced_before_the_shuffle(spark):
    # Made-up visits: one booking key is carried by a third of them, as a test booking would be.
    from test_orders_mart_cases import visit

    rows = [visit(i, ["A"] if i % 3 == 0 else [f"pay{i}&PNR{i}&N"], ["A:ticket:AA-BB:ECO"] if i % 3 == 0 else [f"pay{i}&PNR{i}&N:seat:s:"]) for i in range(300)]
    visits = make_visits(spark, rows).repartition(6)
    mart = orders_mart(visits)
    plan = plan_text(mart)
    shuffle = plan.index("Exchange hashpartitioning(purchase_key")
    assert "partial_count" in plan[shuffle:] or "partial_max" in plan[shuffle:]
    hot = [r for r in mart.collect() if r["PaymentID"] == "payA"]
    assert len(hot) == 1 and hot[0]["ticket"] == 100


def test_repeated_visits_are_found_without_shuffling_unused_columns(spark, sf01):
    """Only what the report uses and a digest leave the scan's stage."""
    plan = orders.route_demand(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    first_aggregate = [part for part in plan.splitlines() if "Aggregate" in part and "digest" in part][-1]
    assert "productsID" in first_aggregate
    for unused in ("UTMCampaign", "productsName", "productsPrice", "goalsID", "purchaseAffiliation"):
        assert unused not in first_aggregate
