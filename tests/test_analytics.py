"""Sketches, basket mining, components and models against exact or brute-force answers."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from shopstar.plans import jobs


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return [tuple(r) for r in jobs.lines(spark, sf001).select(
        "order_id", "customer_id", "order_date", "sku_id", "total", "return_q").collect()]


def test_approx_distinct_customers_within_5_percent(spark, sf001, lines):
    exact = defaultdict(set)
    for o, c, d, *_ in lines:
        exact[d.replace(day=1)].add(c)
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_monthly(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, cs in exact.items():
        assert abs(got[m] - len(cs)) <= 0.05 * len(cs)


def test_quantiles_within_rank_error(spark, sf001):
    totals = sorted(r.total for r in jobs._order_facts(spark, sf001).collect() if r.total > 0)
    n = len(totals)
    for r in jobs.approx_order_total_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.total]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf001, lines):
    counts = Counter(x[3] for x in lines)
    n = len(lines)
    got = {r.sku_id: r.lines_estimate for r in jobs.approx_top_skus(spark, sf001).collect()}
    for sku, c in counts.items():
        if c >= 0.01 * n:
            assert sku in got
        if c < 0.005 * n:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - counts[sku]) <= 0.001 * n


def _baskets(lines):
    b = defaultdict(set)
    for o, c, d, s, *_ in lines:
        b[(o, c, d)].add(s)
    return list(b.values())


def test_basket_pairs_and_sets_brute_force(spark, sf001, lines):
    baskets = _baskets(lines)
    pairs = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    want = {p: c for p, c in pairs.items() if c >= 20}
    got = {(r.sku_a, r.sku_b): r.orders for r in jobs.basket_pairs(spark, sf001).collect()}
    assert got == want
    min_count = math.ceil(0.001 * len(baskets))
    sets = {tuple(r.items): r.orders for r in jobs.frequent_sku_sets(spark, sf001).collect()}
    singles = Counter(s for b in baskets for s in b)
    assert {k[0]: v for k, v in sets.items() if len(k) == 1} == {s: c for s, c in singles.items() if c >= min_count}
    for items, c in list(sets.items())[:200]:
        assert c == sum(1 for b in baskets if set(items) <= b) and c >= min_count


def test_components_brute_force(spark, sf001):
    edges = [(r.sku_a, r.sku_b) for r in jobs.basket_pairs(spark, sf001).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in parent}
    size = Counter(comp.values())
    got = {r.sku_id: (r.component, r.size) for r in jobs.sku_co_purchase_components(spark, sf001).collect()}
    assert got == {n: (c, size[c]) for n, c in comp.items()}


def test_return_risk_auc(spark, sf001):
    scores = {(r.order_id, r.customer_id, r.order_date, r.sku_id): r.score
              for r in jobs.return_risk_model(spark, sf001).collect()}
    labels = {(o, c, d, s): rq > 0 for o, c, d, s, _, rq in
              [tuple(r) for r in jobs.lines(spark, sf001).select(
                  "order_id", "customer_id", "order_date", "sku_id", "total", "return_q").collect()]}
    keys = [k for k in labels if str(k[2]) >= "2025-01-01"]
    assert set(scores) == set(keys)
    pos = [scores[k] for k in keys if labels[k]]
    neg = [scores[k] for k in keys if not labels[k]]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert all(0.0 <= v <= 1.0 for v in scores.values())
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_forecast_and_segments_shapes(spark, sf001):
    import datetime as dt

    fc = jobs.daily_sales_forecast(spark, sf001).collect()
    future = [r for r in fc if r.gross_sales is None]
    last = max(r.order_date for r in fc if r.gross_sales is not None)
    assert len(future) == 28 and min(r.order_date for r in future) == last + dt.timedelta(days=1)
    assert all(r.forecast >= 0 for r in fc)
    known = [r.order_date for r in jobs.lines(spark, sf001).select("order_date").distinct().collect()]
    first = min(d for d in known if d.year >= 1900)
    assert min(r.order_date for r in fc) == first and len(fc) == (last - first).days + 1 + 28
    rfm = {r.customer_id for r in jobs.customer_rfm(spark, sf001).collect()}
    seg = jobs.customer_segments_kmeans(spark, sf001).collect()
    assert {r.customer_id for r in seg} == rfm and len(seg) == len(rfm)
    assert {r.segment for r in seg} <= {0, 1, 2, 3}
