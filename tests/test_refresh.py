"""The nightly refresh: counts against SQL and the replayed product load, and rerun safety."""

import os

from shopstar.plans import jobs, pipelines, sql_statements
from shopstar.plans.mart import Mart
from shopstar.session import new_run_dir
from shopstar.sources.tables import read_table
from tests.compare import duck
from tests.test_product_runs_brute_force import replay


def test_refresh_counts_and_rerun(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    _, dim, _ = replay(base)
    con = duck(base)
    con.execute(f"CREATE TABLE cal AS {sql_statements.LOAD_DIM_DATE}")
    con.execute("CREATE TABLE skus (sku_id VARCHAR)")
    con.executemany("INSERT INTO skus VALUES (?)", [(k,) for k in dim])
    line_ok, line_bad = con.execute(f"""
        SELECT count(*) FILTER (WHERE c.date_id IS NOT NULL AND s.sku_id IS NOT NULL),
               count(*) FILTER (WHERE c.date_id IS NULL OR s.sku_id IS NULL)
        FROM ({sql_statements.SALES_BY_SKU}) f
        LEFT JOIN cal c ON c.date_id = f.order_date LEFT JOIN skus s ON s.sku_id = f.sku_id""").fetchall()[0]
    order_ok, order_bad = con.execute(f"""
        SELECT count(*) FILTER (WHERE c.date_id IS NOT NULL), count(*) FILTER (WHERE c.date_id IS NULL)
        FROM ({sql_statements.TOTAL_BY_ORDER}) f LEFT JOIN cal c ON c.date_id = f.order_date""").fetchall()[0]
    want = {("dim_date", 1461, 0), ("dim_sku", len(dim), 0), ("sales_by_sku", line_ok, line_bad),
            ("total_by_order", order_ok, order_bad)}

    mart = Mart(spark, new_run_dir(spark, "refresh-test"))

    def run():
        return {tuple(r) for r in pipelines.refresh(
            spark, mart, read_table(spark, base, "order_lines"), read_table(spark, base, "product_sheet"),
            read_table(spark, base, "sku_dimension"), read_table(spark, base, "date_dimension"), 2025).collect()}

    assert run() == want
    assert run() == want
    assert mart.read("sales_by_sku").count() == line_ok


def test_star_view_attributes(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    _, dim, _ = replay(base)
    rows = jobs.sales_star_view(spark, base).collect()
    assert len(rows) == jobs._line_facts(spark, base).count()
    for r in rows:
        d = dim.get(r.sku_id)
        assert (r.sku_name, r.sku_brand, r.item_id) == (d[1:] if d else (None, None, None))
        if r.order_date.year in (2023, 2024, 2025, 2026):
            assert r.date_year == r.order_date.year and r.date_month == r.order_date.month
        else:
            assert r.date_year is None


def test_monthly_sales_by_brand_from_star_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    want = {}
    for r in jobs.sales_star_view(spark, base).collect():
        key = (r.order_date.replace(day=1), r.sku_brand)
        n, u, s = want.get(key, (0, 0, 0))
        want[key] = (n + 1, u + r.quantity, s + r.sales)
    got = {(r.month, r.sku_brand): (r.lines, r.units, r.sales)
           for r in jobs.monthly_sales_by_brand(spark, base).collect()}
    assert got == want


def test_csv_round_trip_of_given_dimension(spark, data_root):
    for scale in ("sf0.01", "odd"):
        base = os.path.join(data_root, scale)
        src = {tuple(None if v == "" else v for v in r)
               for r in spark.read.parquet(f"{base}/sku_dimension.parquet").collect()}
        assert {tuple(r) for r in jobs.csv_round_trip(spark, base).collect()} == src


def test_refresh_after_a_stop_midway(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    inputs = [read_table(spark, base, t) for t in ("order_lines", "product_sheet", "sku_dimension",
                                                    "date_dimension")]
    clean = Mart(spark, new_run_dir(spark, "refresh-clean"))
    want = {tuple(r) for r in pipelines.refresh(spark, clean, *inputs, 2025).collect()}

    stopped = Mart(spark, new_run_dir(spark, "refresh-stopped"))
    # The first attempt stops after the dimensions and one unpublished fact write.
    pipelines.load_dim_date(spark, stopped, inputs[3], 2025)
    pipelines.load_dim_sku(stopped, inputs[1], inputs[2])
    lines, _ = pipelines.stage_order_lines(stopped, inputs[0])
    from shopstar.operators import facts
    facts.sales_by_sku(lines).write.parquet(stopped.path("sales_by_sku/version=stopped"))
    got = {tuple(r) for r in pipelines.refresh(spark, stopped, *inputs, 2025).collect()}
    assert got == want
    for name in pipelines.MART_TABLES:
        assert sorted(map(tuple, stopped.read(name).collect())) == sorted(map(tuple, clean.read(name).collect()))
