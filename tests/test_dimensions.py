"""Calendar and product dimensions: insert-only, rerun-safe, run-by-run product loads."""

import datetime as dt

from shopstar.operators import dimensions
from shopstar.plans import pipelines
from shopstar.plans.mart import Mart
from shopstar.session import new_run_dir

SHEET = ("file_name string, exported_at timestamp, row_no int, sku_id string, sku_name string, brand string, "
         "item_id string, category string, list_price double")


def test_calendar_bounds_and_names(spark):
    cal = dimensions.calendar(spark, 2024).orderBy("date_id").collect()
    assert len(cal) == 731
    assert tuple(cal[0]) == (dt.date(2024, 1, 1), 2024, 1, "Jan", 1, "Mon")
    assert tuple(cal[-1]) == (dt.date(2025, 12, 31), 2025, 12, "Dec", 31, "Wed")


def test_calendar_reruns_add_nothing_then_only_new_days(spark):
    mart = Mart(spark, new_run_dir(spark, "dim-date-test"))
    empty = spark.createDataFrame([], dimensions.calendar(spark, 2024).schema)
    assert pipelines.load_dim_date(spark, mart, empty, 2024).count() == 731
    assert pipelines.load_dim_date(spark, mart, empty, 2024).count() == 731
    assert pipelines.load_dim_date(spark, mart, empty, 2025).count() == 731 + 365


def test_product_runs(spark):
    t = [dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)]
    existing = spark.createDataFrame([("S1", "One", "BrandA", "1")], "sku_id string, sku_name string, "
                                     "sku_brand string, item_id string")
    # Made-up sheet rows covering renames, blanks, overlong brands and a repeated new key.
    sheet = spark.createDataFrame([
        ("p1.xlsx", t[0], 2, "S1", "One renamed", "BrandA", "1", "c", 1.0),
        ("p1.xlsx", t[0], 3, "S2", "Two", "BrandB", "2", "c", 1.0),
        ("p1.xlsx", t[0], 4, "S4", "Four", None, "4", "c", 1.0),
        ("p1.xlsx", t[0], 5, "S5", "Five", "BrandNameTooLong", "5", "c", 1.0),
        ("p1.xlsx", t[0], 6, "S6", "Six", "NA", "6", None, 1.0),
        ("p2.xlsx", t[1], 2, "S3", "Three", "BrandC", "3", "c", 1.0),
        ("p2.xlsx", t[1], 3, "S3", "Three again", "BrandC", "3", "c", 1.0),
        ("p2.xlsx", t[1], 4, "S7", "Seven", "NA", "7", "c", 1.0),
        ("p3.xlsx", t[2], 2, "S3", "Three", "BrandC", "3", "c", 1.0),
        ("p3.xlsx", t[2], 3, "S2", "Two renamed", "BrandB", "2", "c", 1.0),
    ], SHEET)
    load = dimensions.SkuLoad(sheet, existing)
    dim = {r.sku_id: tuple(r) for r in load.dimension.collect()}
    assert dim == {"S1": ("S1", "One", "BrandA", "1"), "S2": ("S2", "Two", "BrandB", "2"),
                   "S3": ("S3", "Three", "BrandC", "3")}
    assert [tuple(r) for r in load.duplicates.collect()] == [("p2.xlsx", "S3", 2)]
    assert load.failed_runs == [2]
    rejects = [(r.row_no, tuple(r.reasons)) for r in dimensions.overlong_products(sheet).collect()]
    assert rejects == [(5, ("too_long:brand",))]
    missing = sorted((r.row_no, tuple(r.missing)) for r in dimensions.incomplete_products(sheet).collect())
    assert missing == [(4, ("brand",)), (6, ("category",))]


def test_dim_sku_load_is_rerun_safe(spark):
    mart = Mart(spark, new_run_dir(spark, "dim-sku-test"))
    existing = spark.createDataFrame([("S1", "One", "BrandA", "1")], "sku_id string, sku_name string, "
                                     "sku_brand string, item_id string")
    sheet = spark.createDataFrame([("p1.xlsx", dt.datetime(2024, 1, 1), 2, "S2", "Two", "B", "2", "c", 1.0)], SHEET)
    first, _ = pipelines.load_dim_sku(mart, sheet, existing)
    assert first.count() == 2
    again, _ = pipelines.load_dim_sku(mart, sheet, existing)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in first.collect())


def test_incremental_fact_append_is_rerun_safe(spark):
    mart = Mart(spark, new_run_dir(spark, "incremental-test"))
    cols = "order_id string, customer_id string, order_date date, total int"
    d = dt.date(2024, 1, 1)
    existing = spark.createDataFrame([("A", "c", d, 10)], cols)
    batch = spark.createDataFrame([("A", "c", d, 99), ("B", "c", d, 5)], cols)
    first = pipelines.append_new_facts(mart, "orders", existing, batch, ["order_id", "customer_id", "order_date"])
    assert [tuple(r) for r in first.collect()] == [("B", "c", d, 5)]
    again = pipelines.append_new_facts(mart, "orders", existing, batch, ["order_id", "customer_id", "order_date"])
    assert again.count() == 0
    assert sorted(tuple(r) for r in mart.read("orders").collect()) == [("A", "c", d, 10), ("B", "c", d, 5)]


def test_dim_sku_stop_before_log_is_redone(spark):
    mart = Mart(spark, new_run_dir(spark, "dim-sku-stop"))
    existing = spark.createDataFrame([("S1", "One", "BrandA", "1")], "sku_id string, sku_name string, "
                                     "sku_brand string, item_id string")
    t = [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]
    # Made-up files: the first repeats a new key (fails), the second adds that key.
    sheet = spark.createDataFrame([
        ("p1.xlsx", t[0], 2, "S2", "Two", "B", "2", "c", 1.0),
        ("p1.xlsx", t[0], 3, "S2", "Two bis", "B", "2", "c", 1.0),
        ("p1.xlsx", t[0], 4, "S3", "Three", "B", "3", "c", 1.0),
        ("p2.xlsx", t[1], 2, "S2", "Two", "B", "2", "c", 1.0),
    ], SHEET)
    first, _ = pipelines.load_dim_sku(mart, sheet, existing)
    want = sorted(tuple(r) for r in first.collect())
    assert [r[0] for r in want] == ["S1", "S2"]
    # Rows that a stopped load wrote without finishing are not part of the table.
    stray = spark.createDataFrame([("S9", "Nine", "B", "9")], "sku_id string, sku_name string, sku_brand string, item_id string")
    stray.write.parquet(mart.path("dim_sku/stopped"))
    again, _ = pipelines.load_dim_sku(mart, sheet, existing)
    assert sorted(tuple(r) for r in again.collect()) == want
