"""Jobs that change a stored orders mart. All visits, log lines and clients are made up for the tests."""

import datetime as dt

import pytest
from test_log_ingest import line, log_df
from visit_rows import make_visits

from skymart.operators.ingest import IngestError, ingest_late_visits, ingest_visits, reload_visit_days
from skymart.operators.orders import read_mart
from skymart.plans.ingest import backfill_late_visits, erase_clients, rebuild_mart, reload_days, update_mart
from skymart.schemas import VISITS_SCHEMA
from skymart.sources.tables import AppendTable, SnapshotTable


def visit(visit_id, client, key, revenue):
    return {
        "visitID": visit_id,
        "clientID": client,
        "purchaseID": [key],
        "purchaseRevenue": [revenue],
        "purchaseDateTime": [dt.datetime(2024, 10, 1, 9)],
        "productsPurchaseID": [key],
        "productsCategory1": ["seat"],
    }


@pytest.fixture
def tables(spark, tmp_path):
    """Client 1 shares booking `s&P&N` with client 2 and has `a&P&N` alone; `b&P&N` is client 2's."""
    visits, mart = AppendTable(str(tmp_path / "visits"), VISITS_SCHEMA), SnapshotTable(str(tmp_path / "mart"))
    rows = [visit(10, 1, "s&P&N", 90.0), visit(11, 2, "s&P&N", 40.0), visit(12, 1, "a&P&N", 5.0), visit(13, 2, "b&P&N", 6.0)]
    visits.append(make_visits(spark, rows))
    rebuild_mart(spark, visits, mart)
    return visits, mart


def revenues(mart):
    return {r["PaymentID"]: (r["Revenue"], r["seat"] + r["ticket"]) for r in mart.collect()}


def test_late_visits_join_their_bookings_once(spark, tmp_path, tables):
    visits, mart = tables
    log = log_df(
        spark,
        {
            "p0": [
                line(20, "2024-09-20", "['s&P&N']"),  # late, of a stored booking
                line(20, "2024-09-20", "['s&P&N']"),  # the same visit again
                line(10, "2024-09-30", "['a&P&N']"),  # already stored
                line(21, "2024-10-01", "['n&P&N']"),  # late, of a new booking
                line(22, "2024-10-02", "['w&P&N']"),  # left to the next weekly load
            ]
        },
    )
    wanted = {"s": (100.0, 3), "a": (5.0, 1), "b": (6.0, 1), "n": (100.0, 1)}
    assert revenues(backfill_late_visits(log, visits, mart, str(tmp_path / "rejects"))) == wanted
    assert visits.read(spark).count() == 6
    batches = visits.batches(spark)
    assert revenues(backfill_late_visits(log, visits, mart, str(tmp_path / "rejects"))) == wanted
    assert visits.batches(spark) == batches


def test_an_unparseable_late_visit_changes_nothing(spark, tmp_path, tables):
    visits, mart = tables
    before = revenues(read_mart(spark, mart))
    log = log_df(spark, {"p0": [line(20, "2024-09-20"), line(21, "2024-09-20", productsName="['a'")]})
    with pytest.raises(IngestError):
        backfill_late_visits(log, visits, mart, str(tmp_path / "rejects"))
    assert visits.read(spark).count() == 4
    assert revenues(read_mart(spark, mart)) == before


def test_erased_clients_leave_no_trace_and_shared_bookings_stay(spark, tmp_path, tables):
    visits, mart = tables
    log = log_df(spark, {"p0": [line(30, clientID="1"), line(31, clientID="2"), line(32, clientID="11")]})
    new_log, new_visits, new_mart = erase_clients(log, visits, mart, [1, 1, 999], str(tmp_path / "erased"))
    assert revenues(read_mart(spark, new_mart)) == {"s": (40.0, 1), "b": (6.0, 1)}
    assert {int(r["visitID"]) for r in new_visits.read(spark).collect()} == {11, 13}
    assert {r["visitID"] for r in new_log.collect()} == {"31", "32"}
    assert visits.stored_folders(spark) == mart.stored_folders(spark) == []


def test_folders_of_earlier_runs_are_named_but_never_deleted(spark, tmp_path, tables):
    visits, mart = (AppendTable(tables[0].location, VISITS_SCHEMA), SnapshotTable(tables[1].location))
    log = log_df(spark, {"p0": [line(30, clientID="1")]})
    erase_clients(log, visits, mart, [1], str(tmp_path / "erased"))
    assert len(visits.stored_folders(spark)) == len(mart.stored_folders(spark)) == 1
    assert visits.read(spark).count() == 4


def test_stopped_updates_are_completed_by_the_next_run(spark, tmp_path, tables):
    """Both loads store their visits and stop before they come to the mart."""
    visits, mart = tables
    before, rejects = revenues(read_mart(spark, mart)), str(tmp_path / "rejects")
    log = log_df(spark, {"p0": [line(20, "2024-09-20", "['s&P&N']"), line(22, "2024-10-02", "['w&P&N']")]})
    assert ingest_late_visits(visits, log, rejects)
    assert ingest_visits(visits, log, dt.date(2024, 10, 3), rejects).batch
    assert revenues(read_mart(spark, mart)) == before
    completed = revenues(backfill_late_visits(log, visits, mart, rejects))
    assert completed == {**before, "s": (100.0, 3), "w": (100.0, 1)}
    versions = mart._versions(spark)
    update_mart(spark, visits, mart)
    assert mart._versions(spark) == versions


def test_days_are_reloaded(spark, tmp_path, tables):
    """The stored visits are all of 2024-10-01. Booking `a` goes, `s` and `b` take what the log has."""
    visits, mart = tables
    kept = {**visit(14, 3, "s&P&N", 30.0), "date": dt.date(2024, 9, 1)}
    visits.append(make_visits(spark, [kept]))
    rebuild_mart(spark, visits, mart)
    rejects, days = str(tmp_path / "rejects"), (dt.date(2024, 9, 30), dt.date(2024, 10, 5))
    lines = [
        line(13, "2024-10-01", "['b&P&N']"),
        line(14, "2024-10-01", "['x&P&N']"),  # stored under a day that stays
        line(23, "2024-10-01", "['n&P&N']"),
        line(24, "2024-10-06", "['l&P&N']"),  # outside the range
    ]
    log = log_df(spark, {"p0": lines})
    reload_visit_days(visits, log, rejects, *days)  # stops before it comes to the mart
    assert {int(r["visitID"]) for r in visits.read(spark).collect()} == {13, 14, 23}
    wanted = {"s": (30.0, 1), "b": (100.0, 1), "n": (100.0, 1)}
    for _ in range(2):
        assert revenues(reload_days(log, visits, mart, rejects, *days)) == wanted
        assert visits.read(spark).count() == 3
    bad = log_df(spark, {"p0": [line(30, "2024-09-01", productsName="['a'")]})
    with pytest.raises(IngestError):
        reload_days(bad, visits, mart, rejects, dt.date(2024, 9, 1), dt.date(2024, 9, 1))
    assert visits.read(spark).count() == 3 and revenues(read_mart(spark, mart)) == wanted
    assert reload_visit_days(visits, log, rejects, dt.date(2024, 1, 1), dt.date(2024, 1, 9)) is None
