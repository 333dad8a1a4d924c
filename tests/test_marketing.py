"""Audiences, offers and channels: worked cases, a brute-force chain, and forecasts held against what followed."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from skymart.operators import clients, revenue
from skymart.operators.bundles import product_bundles
from skymart.operators.orders import orders_mart
from skymart.operators.source_paths import removal_effect_attribution
from skymart.sources.tables import read_input
from visit_rows import make_visits

DAY = dt.date(2024, 10, 1)


def day(n):
    return DAY + dt.timedelta(n)


def test_a_cart_is_left_until_the_client_buys(spark):
    cart = {"productsID": ["A-B", "meal"], "productsPrice": [100.0, 5.0], "productsQuantity": [2]}
    lines = make_visits(
        spark,
        [
            {"visitID": 1, "clientID": 1, "date": day(1), "productsID": ["old"]},
            {"visitID": 2, "clientID": 1, "date": day(3), **cart},
            {"visitID": 2, "clientID": 1, "date": day(3), **cart},
            {"visitID": 3, "clientID": 2, "date": day(3), **cart},
            {"visitID": 4, "clientID": 2, "date": day(3), "purchaseID": ["p&Q&X"]},
            {"visitID": 5, "clientID": 3, "date": day(3), **cart},
            {"visitID": 7, "clientID": 4, "date": day(-9), **cart},
            {"visitID": 8, "clientID": 5, "date": day(5), **cart},
            {"visitID": 9, "clientID": 6, "date": day(4), **cart},
        ],
    )
    stored = make_visits(
        spark, [{"visitID": 6, "clientID": 3, "date": day(4)}, {"visitID": 10, "clientID": 6, "date": day(3)}]
    )
    got = clients.abandoned_carts(lines, stored, as_of=day(5), days=7).collect()
    assert sorted((int(r.clientID), int(r.visitID), r.cart_date, r.products, r.cart_value) for r in got) == [
        (1, 2, day(3), ["A-B", "meal"], 200.0),
        (6, 9, day(4), ["A-B", "meal"], 200.0),
    ]


@pytest.mark.parametrize("values", [[3], [1, 1, 1], [*range(100)], [5] * 40 + [1] * 7 + [9, 9, 12]])
def test_scores_count_lower_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = Counter(tuple(r) for r in df.select("v", clients.score(df, df["v"])).collect())
    assert got == Counter((v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values)


def test_bundles_of_four_bookings(spark):
    rows = [(1, 2, 0), (1, 1, 0), (1, 0, 1), (0, 0, 0)]
    mart = spark.createDataFrame(rows, "ticket int, meal int, seat int")
    got = {tuple(r) for r in product_bundles(mart, 2, ["ticket", "meal", "seat"]).collect()}
    assert got == {("ticket", "meal", 2, 2 / 3, (2 / 3) / (2 / 4)), ("meal", "ticket", 2, 1.0, 1 / (3 / 4))}
    assert product_bundles(mart, 4, ["ticket", "meal", "seat"]).count() == 4


def plain_attribution(rows):
    """The same from lists of whole paths, with chances found by repeated steps instead of equations."""
    visits = {}
    for client, visit, date, source, bought in rows:
        d, s, b = visits.get((client, visit), (date, source, False))
        visits[client, visit] = min(d, date), min(s, source), b or bought
    per_client = defaultdict(list)
    for (client, visit), (date, source, bought) in visits.items():
        per_client[client].append((date, visit, source, bought))
    moves = Counter()
    for path in per_client.values():
        at = None
        for _, _, source, bought in sorted(path):
            moves[at, source] += 1
            at = source
            if bought:
                moves[source, True] += 1
                at = None
        if at is not None:
            moves[at, False] += 1
    out = Counter()
    for (a, _), n in moves.items():
        out[a] += n

    def chance(without=None):
        here, sold = {None: 1.0}, 0.0
        for _ in range(400):
            after = Counter()
            for (a, b), n in moves.items():
                share = here.get(a, 0) * n / out[a]
                if b is True:
                    sold += share
                elif b is not False and b != without:
                    after[b] += share
            here = after
        return sold

    sources = {v[1] for v in visits.values()}
    effects = {s: 1 - chance(s) / chance() for s in sources}
    purchases = sum(v[2] for v in visits.values())
    return {s: (sum(v[1] == s for v in visits.values()), e, purchases * e / sum(effects.values())) for s, e in effects.items()}


def test_removal_effects_match_plain_paths(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(12), rng.randrange(60), rng.randrange(6), rng.choice(["ad", "email", "sale", ""]), rng.random() < 0.3)
        for _ in range(200)
    ]
    lines = make_visits(
        spark,
        [
            {"clientID": c, "visitID": v, "date": day(d), "lastsignTrafficSource": s, "purchaseID": ["k"] if b else []}
            for c, v, d, s, b in rows
        ],
    )
    got = {r.source: tuple(r)[1:] for r in removal_effect_attribution(lines.union(lines)).collect()}
    want = plain_attribution(rows)
    assert got.keys() == want.keys()
    for source, figures in want.items():
        assert got[source] == pytest.approx(figures, abs=2e-9)


def test_removal_effects_without_purchases_are_null(spark):
    lines = make_visits(spark, [{"visitID": 1}, {"visitID": 2, "lastsignTrafficSource": "ad"}])
    assert sorted(tuple(r) for r in removal_effect_attribution(lines).collect()) == [("ad", 1, None, None), ("direct", 1, None, None)]


def test_each_purchase_has_one_outcome(spark):
    bought = {"purchaseID": ["p&Q&X"], "productsPurchaseID": ["p&Q&X"], "productsCategory1": ["meal"]}
    visits = make_visits(
        spark,
        [
            {"visitID": 1, **bought, "purchaseRevenue": [10.0]},
            {"visitID": 2, "date": day(-1), **bought, "purchaseRevenue": [10.0]},
            {"visitID": 3, **bought, "purchaseRevenue": [4.0]},
            {"visitID": 4, "purchaseID": ["a", "b&B", "b&B", "c&C"], "productsPurchaseID": ["b&B"], "purchaseRevenue": [1.0, 2.0, 3.0]},
        ],
    )
    found = revenue.revenue_reconciliation(visits.union(visits))
    october, september = day(0), dt.date(2024, 9, 1)
    assert {tuple(r) for r in found.collect()} == {
        (september, "in_mart", 1, 10.0),
        (october, "in_mart", 1, 2.0),
        (october, "other_visit", 2, 14.0),
        (october, "no_booking_code", 1, 1.0),
        (october, "repeated_in_visit", 1, 3.0),
        (october, "no_product_line", 1, 0.0),
    }
    revenue.check_with_mart(found, orders_mart(visits))
    with pytest.raises(ValueError, match="reconciled"):
        revenue.check_with_mart(found, orders_mart(visits.where("visitID <> 4")))


def test_chances_hold_for_the_next_month(spark, data_dir):
    visits = read_input(spark, f"{data_dir}/sf0.1", "visits")
    start, stop = dt.date(2024, 9, 1), dt.date(2024, 10, 1)
    before, later = visits.where(visits["date"] < start), visits.where((visits["date"] >= start) & (visits["date"] < stop))
    booked = {r[0] for r in orders_mart(later).select("clientID").distinct().collect()}
    chances = dict(tuple(r) for r in clients.rebooking_propensity(visits, start, 30).collect())
    assert chances.keys() == {r[0] for r in orders_mart(before).select("clientID").distinct().collect()}
    assert chances == dict(tuple(r) for r in clients.rebooking_propensity(before, start, 30).collect())

    share = sum(c in booked for c in chances) / len(chances)
    error = sum((p - (c in booked)) ** 2 for c, p in chances.items()) / len(chances)
    assert error <= 1.01 * share * (1 - share)
    yes, no = Counter(p for c, p in chances.items() if c in booked), Counter(p for c, p in chances.items() if c not in booked)
    right = sum(n * m * (1.0 if p > q else 0.5 if p == q else 0.0) for p, n in yes.items() for q, m in no.items())
    assert right / (yes.total() * no.total()) >= 0.52


def test_empty_tables_give_empty_results(spark):
    none = make_visits(spark, [])
    mart = orders_mart(none)
    assert clients.abandoned_carts(none, none, DAY, 7).count() == 0
    assert clients.client_segments(mart, DAY).count() == 0
    assert clients.rebooking_propensity(none, DAY, 30).count() == 0
    assert product_bundles(mart, 200).count() == 0
    assert removal_effect_attribution(none).count() == 0
    assert revenue.revenue_reconciliation(none).count() == 0
    revenue.check_with_mart(revenue.revenue_reconciliation(none), mart)
