"""Physical-plan properties: filters reach the scans, and the sales path stays on the JVM."""

from shopstar.operators import conform, facts
from shopstar.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_path_has_no_python(spark, sf0001):
    lines = conform.conformed_lines(spark.read.parquet(f"{sf0001}/order_lines.parquet"))
    for df in (facts.sales_by_sku(lines), facts.total_by_order(lines)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.post_search(spark, sf0001))
    assert "PushedFilters: [IsNotNull(captured_at), GreaterThanOrEqual(captured_at" in plan
    from pyspark.sql import functions as F

    from shopstar.functions.dates import utc_instant

    rows = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    old = conform.conformed_lines(rows.where(F.col("exported_at") < utc_instant(jobs.INCREMENTAL_SPLIT)))
    assert "LessThan(exported_at" in _plan(old)


def test_projection_is_pruned(spark, sf0001):
    plan = _plan(jobs.post_count_per_page(spark, sf0001))
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan


def test_pages_reach_python_a_few_at_a_time(spark, sf0001):
    plan = _plan(jobs.truncated_posts(spark, sf0001))
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_rows_are_dealt_out_before_the_latest_copy_is_chosen(spark, sf0001):
    plan = _plan(conform.conformed_lines(spark.read.parquet(f"{sf0001}/order_lines.parquet")))
    assert "Aggregate" in plan and "Aggregate" not in plan.rsplit("Exchange", 1)[-1]


def test_copies_dealt_out_by_part_are_shuffled_once(spark, sf0001):
    rows = conform.typed_lines(spark.read.parquet(f"{sf0001}/order_lines.parquet"))
    latest = conform.latest_copy(rows, by=["order_date"])
    assert _plan(latest).count("Exchange") == 1
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, conform.latest_copy(rows).collect()))
