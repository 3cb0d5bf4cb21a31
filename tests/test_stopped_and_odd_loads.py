"""Loads that were stopped half-way, and single odd values that must not stop a load."""

import datetime as dt

from pyspark.sql import functions as F

from shopstar.operators import baskets, conform
from shopstar.operators.posts import caption_words
from shopstar.plans import pipelines
from shopstar.plans.mart import Mart
from shopstar.session import new_run_dir
from shopstar.sources.csv_files import parse_csv_text

KEY = ["order_id"]


def facts(spark, *ids):
    return spark.createDataFrame([(i, 1) for i in ids], "order_id string, sales int")


def ids(df):
    return sorted(r.order_id for r in df.collect())


def test_leftovers_of_a_stopped_create_are_not_the_table(spark):
    mart = Mart(spark, new_run_dir(spark, "mart"))
    facts(spark, "half").write.parquet(mart.path("t/version=stopped"))
    facts(spark, "half").write.parquet(mart.path("t/_temporary/0"))
    assert ids(mart.create_if_absent("t", facts(spark, "a", "b"))) == ["a", "b"]
    assert ids(mart.create_if_absent("t", facts(spark, "c"))) == ["a", "b"]


def test_rows_appended_to_a_published_fact_are_seen_and_not_repeated(spark):
    mart = Mart(spark, new_run_dir(spark, "mart"))
    mart.publish_together({"t": facts(spark, "a", "b")})
    batch = facts(spark, "b", "c")
    assert ids(pipelines.append_new_facts(mart, "t", facts(spark), batch, KEY)) == ["c"]
    assert ids(mart.read("t")) == ["a", "b", "c"]
    assert ids(pipelines.append_new_facts(mart, "t", facts(spark), batch, KEY)) == []
    assert ids(mart.read("t")) == ["a", "b", "c"]


def test_an_amount_beyond_int_is_set_aside(spark):
    row = ("f.xlsx", dt.datetime(2024, 1, 2), 2, "o1", "c", dt.datetime(2024, 1, 1), "s1", 10.0, 1, 0, 10.0, 0.0, 10.0)
    names = ["file_name", "exported_at", "row_no", "order_id", "customer", "order_date", "sku_id", "sales", "quantity",
             "returned_quantity", "net_sales", "shipping_fee", "total"]
    rows = spark.createDataFrame([row, ("f.xlsx", row[1], 3, "o2", *row[4:7], 3e9, *row[8:])], names)
    assert [r.order_id for r in conform.conformed_lines(rows).collect()] == ["o1"]
    assert [(r.row_no, r.reasons) for r in conform.quarantine(rows).collect()] == [(3, ["out_of_range:sales"])]


def test_long_fields_and_lone_carriage_returns_stay_whole():
    long = "x" * 200_000
    parsed = parse_csv_text(f'a,b\r\n{long},one\rtwo\r\n"three\rfour\r\nfive",6\n', 2)
    assert parsed == {"records": [[long, "one\rtwo"], ["three\rfour\r\nfive", "6"]], "bad": []}


def test_pairs_of_large_equal_orders(spark):
    rows = [(f"o{o}", "c", dt.date(2024, 1, 1), f"s{s:02}") for o in range(20) for s in range(40)]
    lines = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, sku_id string")
    pairs = baskets.basket_pairs(lines, 20)
    assert pairs.count() == 780 and pairs.where("orders <> 20 or sku_a >= sku_b").count() == 0


def test_non_breaking_spaces_separate_words(spark):
    words = spark.range(1).select(caption_words(F.lit("One two  three")).alias("w")).first().w
    assert words == ["one", "two", "three"]
