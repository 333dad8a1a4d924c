"""Connected client groups and the bounded-error estimates, against brute force."""

import pytest

from skymart.operators.graphs import connected_groups
from skymart.operators.order_reports import revenue_quantiles_by_route
from skymart.operators.sketches import clients_per_campaign, distinct_bookings_by_day
from skymart.sources.tables import read_input


def test_groups_follow_chains_through_shared_keys(spark):
    edges = [(5, "k1"), (3, "k1"), (3, "k2"), (9, "k2"), (9, "k3"), (1, "k4"), (2, "k4"), (7, "k5")]
    df = spark.createDataFrame(edges, "clientID long, purchase_key string")
    got = {(r["clientID"], r["group_id"], r["group_size"]) for r in connected_groups(df).collect()}
    assert got == {(5, 3, 3), (3, 3, 3), (9, 3, 3), (1, 1, 2), (2, 1, 2), (7, 7, 1)}


def test_long_chain_is_one_group(spark):
    """Ids fall and rise again along the chain, the slowest order for spreading a least id."""
    order = [*range(1000, 0, -2), *range(1, 1000, 2)]
    edges = [(c, f"k{i + d}") for i, c in enumerate(order) for d in (0, 1)]
    df = spark.createDataFrame(edges, "clientID long, purchase_key string")
    got = connected_groups(df).collect()
    assert len(got) == 1000
    assert {(r["group_id"], r["group_size"]) for r in got} == {(1, 1000)}


def test_campaign_client_estimates_within_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    visits = read_input(spark, tables, "visits")
    exact = {
        r["UTMCampaign"]: r["n"]
        for r in visits.selectExpr("coalesce(UTMCampaign, '') AS UTMCampaign", "clientID")
        .distinct()
        .groupBy("UTMCampaign")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    for r in clients_per_campaign(visits).collect():
        n = exact[r["UTMCampaign"]]
        assert abs(r["clients"] - n) <= (0 if n < 1000 else 0.05 * n)


def test_daily_booking_estimates_within_bound(spark, data_dir):
    visits = read_input(spark, f"{data_dir}/sf0.1", "visits")
    exact = {
        r["date"]: r["n"]
        for r in visits.selectExpr("date", "explode(purchaseID) AS k").distinct().groupBy("date").count()
        .withColumnRenamed("count", "n").collect()
    }
    for r in distinct_bookings_by_day(visits).collect():
        assert abs(r["bookings"] - exact.get(r["date"], 0)) <= 0.05 * exact.get(r["date"], 0)


@pytest.mark.parametrize("q", [0.5, 0.9])
def test_revenue_quantiles_rank_error(spark, q):
    rows = [("A", "B", float(v)) for v in range(1, 2001)] + [("C", "D", float(v)) for v in (5, 1, 3)]
    mart = spark.createDataFrame(rows, "departure string, arrival string, Revenue double")
    for r in revenue_quantiles_by_route(mart).collect():
        values = sorted(v for d, a, v in rows if (d, a) == (r["departure"], r["arrival"]))
        estimate = r["p50"] if q == 0.5 else r["p90"]
        rank = sum(1 for v in values if v <= estimate)
        assert abs(rank - q * len(values)) <= max(1, 0.01 * len(values))
