"""Hand-derived cases for the sales rules: promotion, both facts, rounding, two-date orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.operators import conform, facts

ROW = ("file_name string, exported_at timestamp, row_no int, order_id string, customer string, "
       "order_date timestamp_ntz, sku_id string, sales double, quantity int, returned_quantity int, "
       "net_sales double, shipping_fee double, total double")
T0 = dt.datetime(2024, 6, 30, 12, 0)


def rows(spark, data):
    full = [("f1.xlsx", T0, i + 2, *r) for i, r in enumerate(data)]
    return spark.createDataFrame(full, ROW)


# Made-up order lines: (order, customer, time, sku, sales, qty, returned, net_sales, shipping, total).
GOLDEN = [
    ("A1", "c1", dt.datetime(2024, 1, 5, 10, 30), "S1", 100.0, 1, 0, 270.0, 20.0, 290.0),
    ("A1", "c1", dt.datetime(2024, 1, 5, 10, 30), "S2", 200.0, 2, 1, 270.0, 20.0, 290.0),
    ("B1", "c2", dt.datetime(2024, 2, 29), "S1", 100.0, 1, 0, 0.0, 0.0, 0.0),
    ("C1", "c1", dt.datetime(2024, 3, 1), "S1", 50.0, 1, 0, 140.0, 0.0, 140.0),
    ("C1", "c1", dt.datetime(2024, 3, 1), "S2", 50.0, 1, 0, 140.0, 0.0, 140.0),
    ("C1", "c1", dt.datetime(2024, 3, 1), "S3", 50.0, 1, 0, 140.0, 0.0, 140.0),
    ("D1", "c3", dt.datetime(2024, 4, 1), "S1", 10.5, 1, 0, 20.0, 0.0, 23.0),
    ("D1", "c3", dt.datetime(2024, 4, 1), "S2", 10.0, 1, 0, 21.0, 0.0, 24.0),
    ("E1", "c4", dt.datetime(2024, 5, 1), "S1", 60.0, 1, 0, 40.0, 0.0, 80.0),
    ("E1", "c4", dt.datetime(2024, 5, 1), "S2", 40.0, 1, 0, 40.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def lines(spark):
    return conform.conformed_lines(rows(spark, GOLDEN)).cache()


def test_line_fact_default_and_share(lines):
    got = {(r.order_id, r.sku_id): (r.sales, r.promotion) for r in facts.sales_by_sku(lines).collect()}
    share = {(r.order_id, r.sku_id): r.sales for r in facts.sales_by_sku(lines, "share").collect()}
    want = {("A1", "S1"): (70, 15, 85), ("A1", "S2"): (170, 15, 185), ("C1", "S1"): (40, 10 / 3, 47),
            ("C1", "S2"): (40, 10 / 3, 47), ("C1", "S3"): (40, 10 / 3, 47), ("D1", "S1"): (14, -1.5, 13),
            ("D1", "S2"): (13, -1.5, 12), ("E1", "S1"): (0, 60, 0)}
    assert set(got) == set(want)
    for k, (sales, promo, share_sales) in want.items():
        assert got[k][0] == sales and got[k][1] == pytest.approx(promo) and share[k] == share_sales


def test_order_fact(lines):
    got = {r.order_id: (r.sales, r.quantity, r.return_q, r.net_sales, r.shipping_fee, r.total, r.promotion)
           for r in facts.total_by_order(lines).collect()}
    assert got == {"A1": (300, 3, 1, 270, 20, 290, 30.0), "B1": (100, 1, 0, 0, 0, 0, 100.0),
                   "C1": (150, 3, 0, 140, 0, 140, 10.0), "D1": (21, 2, 0, 21, 0, 24, -3.0),
                   "E1": (100, 2, 0, 40, 0, 40, 60.0)}


def test_two_date_order_is_two_orders_and_one_divisor(spark):
    data = [("F1", "c5", dt.datetime(2024, 6, 1), "S1", 100.0, 1, 0, 90.0, 0.0, 90.0),
            ("F1", "c5", dt.datetime(2024, 6, 2), "S2", 50.0, 1, 0, 45.0, 0.0, 45.0)]
    l = conform.conformed_lines(rows(spark, data))
    got = sorted((r.sku_id, r.sales, r.promotion) for r in facts.sales_by_sku(l).collect())
    assert got == [("S1", 90, 5.0), ("S2", 45, 2.5)]


def test_latest_copy_and_quarantine(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    line = ("A1", "c1", dt.datetime(2024, 1, 1), "S1", 10.0, 1, 0, 10.0, 0.0, 10.0)
    later = ("A1", "c1", dt.datetime(2024, 1, 1, 9), "S1", 10.0, 1, 1, 10.0, 0.0, 10.0)
    data = [("a.xlsx", t1, 2, *line), ("a.xlsx", t1, 2, *line), ("b.xlsx", t2, 5, *later),
            # Made-up bad rows: overlong sku, blank customer, quantity out of SMALLINT range.
            ("b.xlsx", t2, 6, "A2", "c1", t2, "X" * 21, 1.0, 1, 0, 1.0, 0.0, 1.0),
            ("b.xlsx", t2, 7, "A3", None, t2, "S1", 1.0, 40000, 0, 1.0, 0.0, 1.0),
            ("b.xlsx", t2, 7, "A3", None, t2, "S1", 1.0, 40000, 0, 1.0, 0.0, 1.0)]
    df = spark.createDataFrame(data, ROW)
    got = conform.conformed_lines(df).collect()
    assert [(r.return_q, r.source_file, r.source_row) for r in got] == [(1, "b.xlsx", 5)]
    bad = sorted((r.row_no, tuple(r.reasons)) for r in conform.quarantine(df).collect())
    assert bad == [(6, ("too_long:sku_id",)), (7, ("null:customer", "out_of_range:quantity"))]


def test_smallint_overflow_is_reported(spark):
    data = [("Q1", "c", dt.datetime(2024, 1, 1), f"S{i}", 1.0, 20000, 0, 1.0, 0.0, 1.0) for i in range(2)]
    l = conform.conformed_lines(rows(spark, data))
    orders = facts.total_by_order(l)
    assert facts.overflows(orders).count() == 1
    assert orders.first().quantity is None
    assert F is not None


def test_overflowing_order_is_not_published(spark):
    from shopstar.plans import pipelines
    from shopstar.plans.mart import Mart
    from shopstar.session import new_run_dir

    data = [("Q1", "c", dt.datetime(2024, 1, 1), f"S{i}", 1.0, 20000, 0, 1.0, 0.0, 1.0) for i in range(2)]
    l = conform.conformed_lines(rows(spark, data))
    dates = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date_id date")
    mart = Mart(spark, new_run_dir(spark, "overflow-test"))
    result = pipelines.load_total_by_order(mart, l, dates)
    assert not result.published and set(result.violations) == {"overflow"}
    assert not mart.exists("total_by_order")


def test_case_insensitive_keys_on_request(spark):
    # Made-up lines whose order ids differ only by case.
    data = [("a1", "c1", dt.datetime(2024, 1, 1), "S1", 10.0, 1, 0, 10.0, 0.0, 10.0),
            ("A1", "C1", dt.datetime(2024, 1, 1), "s1", 10.0, 1, 1, 10.0, 0.0, 10.0)]
    df = rows(spark, data)
    assert conform.conformed_lines(df).count() == 2
    merged = conform.conformed_lines(df, collation="UNICODE_CI_AI").collect()
    assert len(merged) == 1 and merged[0].return_q == 1
    assert facts.total_by_order(conform.conformed_lines(df, collation="UNICODE_CI_AI")).count() == 1
