"""Properties of the facts over generated order lines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.operators import conform, facts

ROW = ("file_name string, exported_at timestamp, row_no int, order_id string, customer string, "
       "order_date timestamp_ntz, sku_id string, sales double, quantity int, returned_quantity int, "
       "net_sales double, shipping_fee double, total double")

# Made-up orders: each has one customer and date, a few lines, shared order amounts.
order = st.tuples(
    st.sampled_from(["O1", "O2", "O3", "O4", "O5"]),
    st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3", "S4"]), st.integers(0, 400).map(lambda x: x / 2),
                       st.integers(1, 5)), min_size=1, max_size=4, unique_by=lambda t: t[0]),
    st.integers(0, 500), st.integers(0, 60), st.integers(0, 1000),
)


def _rows(orders):
    out, seen = [], set()
    for i, (oid, lines, net, ship, total) in enumerate(orders):
        if oid in seen:
            continue
        seen.add(oid)
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
        for j, (sku, sales, qty) in enumerate(lines):
            out.append(("f.xlsx", dt.datetime(2024, 6, 1), 100 * i + j, oid, f"c{i}", day, sku, sales, qty, 0,
                        float(net), float(ship), float(total)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(order, min_size=1, max_size=5))
def test_fact_invariants(spark, orders):
    data = _rows(orders)
    df = spark.createDataFrame(data, ROW)
    lines = conform.conformed_lines(df)
    order_fact = {r.order_id: r for r in facts.total_by_order(lines).collect()}
    line_fact = facts.sales_by_sku(lines).collect()
    # Gross sales are conserved in the order fact.
    assert sum(r.sales for r in order_fact.values()) == sum(r.sales for r in lines.collect())
    # The per-line shares of a paid order add up to its promotion.
    shares = {}
    for r in line_fact:
        shares[r.order_id] = shares.get(r.order_id, 0.0) + r.promotion
    for oid, total in shares.items():
        assert abs(total - order_fact[oid].promotion) < 1e-6
    # Input order and partitioning do not change the facts.
    shuffled = spark.createDataFrame(list(reversed(data)), ROW).repartition(3)
    again = facts.sales_by_sku(conform.conformed_lines(shuffled))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, line_fact))
    assert F is not None
