"""Hand-traced cases for the orders mart in both line alignments.

A capital letter stands for a full booking key, `A` = `payA&PNRA&NAMEA`; a line is
`key:category:product id:variant`. All rows are made up for the tests.
"""

import datetime as dt

import pytest
from visit_rows import make_visits

from skymart.operators.arrival_order import orders_mart_arrival_order
from skymart.operators.order_reports import ticket_routes
from skymart.operators.orders import orders_mart
from skymart.operators.visits import distinct_visits

T0 = dt.datetime(2024, 10, 1, 10, 0, 0)


def key(letter):
    return f"pay{letter}&PNR{letter}&NAME{letter}"


def visit(visit_id, purchases, lines, revenue=None, times=None, client=1):
    keys = [key(p) if len(p) == 1 else p for p in purchases]
    parsed = [line.split(":") for line in lines]
    return {
        "visitID": visit_id,
        "clientID": client,
        "purchaseID": keys,
        "purchaseRevenue": revenue if revenue is not None else [100.0] * len(keys),
        "purchaseDateTime": times if times is not None else [T0] * len(keys),
        "productsPurchaseID": [key(k) if len(k) == 1 else k for k, _, _, _ in parsed],
        "productsCategory1": [c for _, c, _, _ in parsed],
        "productsID": [p for _, _, p, _ in parsed],
        "productsVariant": [v for _, _, _, v in parsed],
        "productsQuantity": [1] * len(parsed),
        "productsPrice": [1.0] * len(parsed),
    }


CASES = [
    visit(1, ["A"], ["A:ticket:AA-BB:ECO", "A:ticket:BB-AA:PLUS", "A:seat:s:"]),
    visit(2, ["B"], ["B:meal:m:", "B:ticket:AA-CC:ECO"]),
    visit(3, ["C", "D"], ["C:ticket:AA-BB:ECO", "D:ticket:BB-AA:BIZ"]),
    visit(4, ["E", "F"], ["F:luggage:l:", "E:ticket:AA-DD:ECO"]),
    visit(5, ["G"], ["Z:seat:s:", "G:ticket:AA-EE:ECO"]),
    visit(6, ["H", "H"], ["H:ticket:AA-FF:ECO", "H:ticket:AA-FF:ECO"]),
    visit(7, ["pay7"], ["pay7:ticket:AA-BB:ECO"]),
    visit(8, ["I"], []),
    visit(9, ["J"], ["J:other:x:"], revenue=[], times=[]),
    visit(10, ["K"], ["K:pets:p:"], revenue=[50.0], times=[dt.datetime(2024, 10, 1, 23, 0, 0)]),
    visit(11, ["K"], ["K:pets:p:"], revenue=[40.0], times=[dt.datetime(2024, 10, 2, 1, 0, 0)]),
]


@pytest.fixture(scope="module")
def marts(spark):
    visits = make_visits(spark, CASES)
    out = {}
    for mode in ("position", "running"):
        rows = orders_mart(visits, mode).collect()
        out[mode] = {r["PaymentID"][3:]: r.asDict() for r in rows}
    return out


def counts(row):
    from skymart.schemas import TRACKED_CATEGORIES

    return {c: row[c] for c in TRACKED_CATEGORIES if row[c]}


@pytest.mark.parametrize("mode", ["position", "running"])
def test_round_trip_and_first_line(marts, mode):
    a = marts[mode]["A"]
    assert counts(a) == {"ticket": 2, "seat": 1}
    assert (a["departure"], a["arrival"], a["tariff"], a["type"]) == ("AA", "BB", "PLUS", "RT")
    b = marts[mode]["B"]
    assert counts(b) == {"ticket": 1, "meal": 1}
    assert (b["departure"], b["arrival"], b["tariff"], b["type"]) == ("", "", "ECO", "OW")


@pytest.mark.parametrize("mode", ["position", "running"])
def test_opposite_one_ways_are_round_trips(marts, mode):
    c, d = marts[mode]["C"], marts[mode]["D"]
    assert (c["departure"], c["arrival"], c["tariff"], c["type"]) == ("AA", "BB", "ECO", "RT")
    assert (d["departure"], d["arrival"], d["tariff"], d["type"]) == ("BB", "AA", "BIZ", "RT")


def test_out_of_order_lines(marts):
    e, f = marts["position"]["E"], marts["position"]["F"]
    assert counts(e) == {"ticket": 1} and (e["departure"], e["arrival"], e["type"]) == ("AA", "DD", "OW")
    assert counts(f) == {"luggage": 1} and (f["departure"], f["tariff"], f["type"]) == ("", "", "")
    e, f = marts["running"]["E"], marts["running"]["F"]
    assert counts(e) == {"luggage": 1} and e["type"] == ""
    assert counts(f) == {"ticket": 1} and (f["departure"], f["arrival"]) == ("AA", "DD")


def test_unmatched_line(marts):
    g = marts["position"]["G"]
    assert counts(g) == {"ticket": 1} and (g["departure"], g["arrival"], g["type"]) == ("AA", "EE", "OW")
    assert counts(marts["running"]["G"]) == {"seat": 1}


@pytest.mark.parametrize("mode", ["position", "running"])
def test_repeated_purchase_key_counts_lines_once(marts, mode):
    h = marts[mode]["H"]
    assert counts(h) == {"ticket": 2}
    assert (h["departure"], h["arrival"], h["tariff"], h["type"]) == ("AA", "FF", "ECO", "OW")


@pytest.mark.parametrize("mode", ["position", "running"])
def test_dropped_keys(marts, mode):
    assert "7" not in {k[-1] for k in marts[mode]} and "I" not in marts[mode]


@pytest.mark.parametrize("mode", ["position", "running"])
def test_short_arrays_read_defaults(marts, mode):
    j = marts[mode]["J"]
    assert counts(j) == {} and j["Revenue"] == 0.0
    assert (j["purchaseDate"], j["purchaseTime"]) == (dt.date(1970, 1, 1), "00:00:00")


@pytest.mark.parametrize("mode", ["position", "running"])
def test_key_in_two_visits_takes_independent_maxima(marts, mode):
    k = marts[mode]["K"]
    assert counts(k) == {"pets": 2}
    assert (int(k["visitID"]), k["Revenue"]) == (11, 50.0)
    assert (k["purchaseDate"], k["purchaseTime"]) == (dt.date(2024, 10, 2), "23:00:00")


def test_repeated_visit_rows_count_once(spark):
    rows = [visit(1, ["A"], ["A:ticket:AA-BB:ECO", "A:seat:s:"])] * 3
    mart = orders_mart(make_visits(spark, rows)).collect()
    assert len(mart) == 1 and (mart[0]["ticket"], mart[0]["seat"]) == (1, 1)


def _running_counts_brute_force(rows):
    """Brute force of running counts over the copies of one visit id, in arrival order."""
    purchases = [(r, j) for r in rows for j in range(len(r["purchaseID"]))]
    out = []
    for n, (r, j) in enumerate(purchases, start=1):
        for i, line_key in enumerate(r["productsPurchaseID"]):
            if line_key == r["purchaseID"][j]:
                out.append((r, n, line_key))
    pairs = []
    for k, (r, n, line_key) in enumerate(out, start=1):
        cats = r["productsCategory1"]
        cat = cats[k - 1] if k <= len(cats) else ""
        rev = r["purchaseRevenue"][n - 1] if n <= len(r["purchaseRevenue"]) else 0.0
        pairs.append((line_key, cat, rev))
    return pairs


def test_arrival_order_reads_past_the_end_for_copies(spark):
    rows = [visit(1, ["A"], ["A:ticket:AA-BB:ECO", "A:seat:s:", "A:meal:m:"])] * 2
    mart = orders_mart_arrival_order(make_visits(spark, rows)).collect()
    pairs = _running_counts_brute_force(rows)
    expected = {c: sum(1 for _, cat, _ in pairs if cat == c) for c in ("ticket", "seat", "meal")}
    assert len(mart) == 1
    assert {c: mart[0][c] for c in expected} == expected
    assert mart[0]["Revenue"] == max(r for _, _, r in pairs)


def test_wall_clock_times_ignore_the_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York (clocks jump from 02:00 to 03:00).
    gap = dt.datetime(2024, 3, 10, 2, 30, 0)
    visits = make_visits(spark, [visit(1, ["A"], ["A:ticket:AA-BB:ECO"], times=[gap])])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = orders_mart(visits).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row["purchaseDate"], row["purchaseTime"]) == (dt.date(2024, 3, 10), "02:30:00")


def test_a_copy_that_reads_past_the_arrays_counts_with_its_defaults(spark):
    visits = make_visits(spark, [visit(20, ["L"], ["L:seat:s:"], revenue=[-5.0])] * 4)
    assert [r["Revenue"] for r in orders_mart_arrival_order(visits).collect()] == [0.0]
    assert [r["Revenue"] for r in orders_mart_arrival_order(visits.limit(1)).collect()] == [-5.0]


@pytest.mark.parametrize("mode", ["position", "running"])
def test_ticket_without_product_id_has_no_trip_type(spark, mode):
    visits = make_visits(spark, [visit(1, ["A", "B"], ["A:ticket::ECO", "B:ticket:AA-BB:ECO", "B:ticket::ECO"])])
    assert {r["PaymentID"]: r["type"] for r in orders_mart(visits, mode).collect()} == {"payA": "", "payB": "OW"}
    assert [r["type"] for r in ticket_routes(visits).orderBy("line_pos").collect()] == ["OW", "OW", "OW"]


def test_repeated_visits_are_told_from_similar_ones(spark):
    """Rows that differ in one array's end, or in what stands in which array, are not repeats."""
    rows = [
        {"visitID": 1, "productsBrand": ["a", "b"], "productsCategory1": ["c"]},
        {"visitID": 1, "productsBrand": ["a"], "productsCategory1": ["b", "c"]},
        {"visitID": 1, "productsBrand": ["a", None], "productsCategory1": ["b", "c"]},
        {"visitID": 1, "productsBrand": ["a"], "productsCategory1": ["b", "c"], "UTMSource": None},
    ]
    visits = make_visits(spark, rows)
    assert distinct_visits(visits.union(visits)).count() == len(rows)
