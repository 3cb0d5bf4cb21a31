"""Hand-worked cases: sales as reported over time, orders split by spelling, monthly measures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.operators import conform, reports

ROW = ("file_name string, exported_at timestamp, row_no int, order_id string, customer string, "
       "order_date timestamp_ntz, sku_id string, sales double, quantity int, returned_quantity int, "
       "net_sales double, shipping_fee double, total double")
JAN, FEB, APR = (dt.date(2024, m, 1) for m in (1, 2, 4))


def typed(spark, data):
    """Made-up export rows: (export month, order, customer, sku, sales, quantity, returned, total)."""
    rows = [(f"{m}.xlsx", dt.datetime(m.year, m.month, 15), i, o, c, dt.datetime(2024, 1, 5), s, g, q, r, t, 0.0, t)
            for i, (m, o, c, s, g, q, r, t) in enumerate(data)]
    return conform.typed_lines(spark.createDataFrame(rows, ROW))


def test_sales_as_reported_at_each_month_end(spark):
    lines = typed(spark, [
        (JAN, "A", "c", "S1", 100.0, 1, 0, 90.0),
        (FEB, "A", "c", "S1", 100.0, 1, 1, 90.0),  # returned in February
        (APR, "A", "c", "S2", 50.0, 2, 0, 50.0),  # arrives late
    ]).withColumn("export_month", F.trunc("exported_at", "month"))
    got = reports.monthly_sales_as_reported(lines, [APR, JAN, FEB]).collect()
    assert sorted(map(tuple, got)) == [
        (JAN, JAN, 1, 100, 1, 0), (JAN, FEB, 1, 100, 1, 1), (JAN, APR, 2, 150, 3, 1)
    ]


def test_orders_split_by_spelling(spark):
    lines = typed(spark, [
        (JAN, "A", "Ann", "S1", 100.0, 1, 0, 120.0),
        (FEB, "A", "ann ", "S1", 100.0, 1, 0, 120.0),  # the same line under another spelling
        (FEB, "A", "ann ", "S2", 50.0, 1, 0, 120.0),
        (JAN, "B", "bob", "S1", 10.0, 1, 0, 10.0),
    ])
    got = reports.split_customer_orders(lines).collect()
    assert [tuple(r) for r in got] == [("A", "ann", dt.date(2024, 1, 5), 2, 3, 2, 250, 150, -20 + 30, 30)]


def test_monthly_measures(spark):
    day = dt.date(2024, 1, 5)
    star = spark.createDataFrame(
        [("A", "c", day, "x", 100, 2, 1, 10.0), ("A", "c", day, "x", 50, 2, 0, 10.0), ("A", "c", day, None, 0, 0, 0, 5.0),
         ("B", "c", day, "x", 50, 1, 0, 0.0)],
        "order_id string, customer_id string, order_date date, sku_brand string, gross_sales int, quantity int, "
        "return_q int, promotion double",
    )
    got = {r.sku_brand: tuple(r)[2:] for r in reports.monthly_kpis(star).collect()}
    assert got["x"] == (2, 200, pytest.approx(0.1), pytest.approx(0.2), 100.0)
    assert got[None] == (1, 0, None, None, 0.0)
