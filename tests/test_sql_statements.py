"""Spark jobs against their plain-SQL statements at sf0.01."""

import os

import pytest

from shopstar.plans import jobs, sql_statements
from tests.compare import assert_same, duck

CASES = [
    ("ingest_order_exports", sql_statements.CONFORMED_LINES),
    ("line_key_violations", sql_statements.LINE_KEY_VIOLATIONS),
    ("quarantine_bad_lines", sql_statements.QUARANTINE_BAD_LINES),
    ("order_promotion", sql_statements.ORDER_PROMOTION),
    ("load_total_by_order", sql_statements.TOTAL_BY_ORDER),
    ("load_sales_by_sku", sql_statements.SALES_BY_SKU),
    ("negative_line_sales", sql_statements.NEGATIVE_LINE_SALES),
    ("fact_orphans", sql_statements.FACT_ORPHANS),
    ("fact_reconciliation", sql_statements.FACT_RECONCILIATION),
    ("load_dim_date", sql_statements.LOAD_DIM_DATE),
    ("incomplete_products", sql_statements.INCOMPLETE_PRODUCTS),
    ("product_sheet_rejects", sql_statements.PRODUCT_SHEET_REJECTS),
    ("two_date_orders", sql_statements.TWO_DATE_ORDERS),
    ("duplicate_export_lines", sql_statements.DUPLICATE_EXPORT_LINES),
    ("late_arriving_lines", sql_statements.LATE_ARRIVING_LINES),
    ("return_updates", sql_statements.RETURN_UPDATES),
    ("order_amount_inconsistency", sql_statements.ORDER_AMOUNT_INCONSISTENCY),
    ("lines_per_order_histogram", sql_statements.LINES_PER_ORDER_HISTOGRAM),
    ("customer_identity_variants", sql_statements.CUSTOMER_IDENTITY_VARIANTS),
    ("daily_sales_summary", sql_statements.DAILY_SALES_SUMMARY),
    ("weekday_sales", sql_statements.WEEKDAY_SALES),
    ("top_skus_by_sales", sql_statements.TOP_SKUS_BY_SALES),
    ("customer_order_summary", sql_statements.CUSTOMER_ORDER_SUMMARY),
    ("return_rate_by_sku", sql_statements.RETURN_RATE_BY_SKU),
    ("promotion_depth_by_month", sql_statements.PROMOTION_DEPTH_BY_MONTH),
    ("monthly_cohort_retention", sql_statements.MONTHLY_COHORT_RETENTION),
    ("customer_rfm", sql_statements.CUSTOMER_RFM),
    ("sku_rolling_7day_units", sql_statements.SKU_ROLLING_7DAY_UNITS),
    ("customer_running_spend", sql_statements.CUSTOMER_RUNNING_SPEND),
    ("per_column_guard", sql_statements.PER_COLUMN_GUARD),
    ("incremental_sales_by_sku", sql_statements.INCREMENTAL_SALES_BY_SKU),
    ("incremental_total_by_order", sql_statements.INCREMENTAL_TOTAL_BY_ORDER),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, duck(base)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql):
    base, con = scale
    assert_same(getattr(jobs, name)(spark, base), con, sql)
