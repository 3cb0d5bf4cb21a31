"""Runnable jobs: each takes a SparkSession and the folder of input tables.

The input folder holds one Parquet file per table (``order_lines``,
``product_sheet``, ``sku_dimension``, ``date_dimension``, ``page_captures``,
``csv_exports``, ``workbooks``).  Jobs that write tables do so under a fresh
folder in the session's checkpoint root, so runs never see each other's
tables; each returns the DataFrame a user would look at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.created_date import created_date, created_kind
from shopstar.functions.dates import utc_date, utc_instant, utc_wall_clock
from shopstar.operators import (baskets, changes, conform, dimensions, facts, integrity, mentions, models, posts, reports,
                                similarity, sketches, versions)
from shopstar.operators.conform import LINE_KEY, ORDER_KEY
from shopstar.plans import exports, pipelines, withdrawals, workbook
from shopstar.plans.mart import Mart
from shopstar.session import checkpoint_root, new_run_dir
from shopstar.sources.tables import read_table

# Default calendar year of the date-dimension load.
CALENDAR_YEAR = 2025
# Exports before this UTC instant form the existing facts; later ones the incremental batch.
INCREMENTAL_SPLIT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# UTC day whose order exports are taken back by default.
FAULTY_EXPORTS = dt.date(2024, 12, 14)


def _mart(spark: SparkSession, label: str) -> Mart:
    return Mart(spark, new_run_dir(spark, label))


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed order lines (latest valid copy per line key)."""
    return conform.conformed_lines(read_table(spark, base_dir, "order_lines"))


def reused_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed lines, checkpointed for jobs that read them several times.

    The line fact reads the lines three times (lines, order amounts, paid-line
    counts); one reliable checkpoint replaces three scans and de-duplications.
    """
    checkpoint_root(spark)
    return lines(spark, base_dir).checkpoint()


def _line_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.sales_by_sku(reused_lines(spark, base_dir))


def _order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.total_by_order(lines(spark, base_dir))


# --------------------------------------------------------------------------- ingest

def ingest_order_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, validate and de-duplicate export rows; write staging and rejects tables."""
    staged, _ = pipelines.stage_order_lines(_mart(spark, "ingest"), read_table(spark, base_dir, "order_lines"))
    return staged


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows failing typing or validation, with sorted reasons, written as the rejects table."""
    mart = _mart(spark, "quarantine")
    return mart.overwrite(conform.quarantine(read_table(spark, base_dir, "order_lines")), "staging_rejects")


# --------------------------------------------------------------------------- dimensions

def load_dim_date(spark: SparkSession, base_dir: str, year: int = CALENDAR_YEAR) -> DataFrame:
    """The date dimension after appending the unseen days of ``year`` and ``year + 1``."""
    existing = read_table(spark, base_dir, "date_dimension")
    return pipelines.load_dim_date(spark, _mart(spark, "dim-date"), existing, year)


def _sku_load(spark: SparkSession, base_dir: str) -> dimensions.SkuLoad:
    return dimensions.SkuLoad(read_table(spark, base_dir, "product_sheet"),
                              read_table(spark, base_dir, "sku_dimension"))


def load_dim_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension after applying every product sheet file in export order."""
    table, _ = pipelines.load_dim_sku(
        _mart(spark, "dim-sku"),
        read_table(spark, base_dir, "product_sheet"),
        read_table(spark, base_dir, "sku_dimension"),
    )
    return table


def dim_sku_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each product with the time it was valid, kept as a stored table."""
    return pipelines.load_dim_sku_history(_mart(spark, "sku-history"), read_table(spark, base_dir, "product_sheet"))


def incomplete_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product sheet rows the dimension load drops because a cell is blank, with the blank columns."""
    return dimensions.incomplete_products(read_table(spark, base_dir, "product_sheet"))


def product_sheet_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete product sheet rows set aside for breaking a column length, with reasons."""
    return dimensions.overlong_products(read_table(spark, base_dir, "product_sheet"))


def duplicate_new_sku_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """New SKU keys repeated within one product file: the condition that makes that file's load add nothing."""
    return _sku_load(spark, base_dir).duplicates


def sku_changes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the latest product sheet disagrees with the insert-only dimension."""
    sheet = read_table(spark, base_dir, "product_sheet")
    dim = _sku_load(spark, base_dir).dimension
    return dimensions.sku_changes(dim, dimensions.latest_sheet_values(sheet))


# --------------------------------------------------------------------------- facts

def order_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's inferred discount: gross line sales plus shipping minus the order total."""
    return facts.order_promotion(lines(spark, base_dir))


def load_sales_by_sku(spark: SparkSession, base_dir: str, deduct: str = "order") -> DataFrame:
    """The line fact; published only when its key checks pass against the given dimensions."""
    result = pipelines.load_sales_by_sku(
        _mart(spark, "sales-by-sku"),
        reused_lines(spark, base_dir),
        read_table(spark, base_dir, "date_dimension"),
        read_table(spark, base_dir, "sku_dimension"),
        deduct,
    )
    return result.table


def load_total_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact; published only when its key checks pass against the date dimension."""
    result = pipelines.load_total_by_order(
        _mart(spark, "total-by-order"), reused_lines(spark, base_dir), read_table(spark, base_dir, "date_dimension")
    )
    return result.table


def sales_mart_refresh(spark: SparkSession, base_dir: str, year: int = CALENDAR_YEAR) -> DataFrame:
    """The nightly run: dimensions, then both facts, orphans set aside."""
    return _refreshed(spark, base_dir, _mart(spark, "refresh"), year)


def _refreshed(spark: SparkSession, base_dir: str, mart: Mart, year: int = CALENDAR_YEAR) -> DataFrame:
    return pipelines.refresh(
        spark,
        mart,
        read_table(spark, base_dir, "order_lines"),
        read_table(spark, base_dir, "product_sheet"),
        read_table(spark, base_dir, "sku_dimension"),
        read_table(spark, base_dir, "date_dimension"),
        year,
    )


def sales_mart_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's history: one refresh per quarter on one lasting mart, with each table's row counts."""
    return pipelines.backfill(
        spark,
        _mart(spark, "backfill"),
        read_table(spark, base_dir, "order_lines"),
        read_table(spark, base_dir, "product_sheet"),
        read_table(spark, base_dir, "sku_dimension"),
        read_table(spark, base_dir, "date_dimension"),
    )


def sales_by_sku_change_feed(spark: SparkSession, base_dir: str, since: dt.datetime = INCREMENTAL_SPLIT) -> DataFrame:
    """What changed in the line fact since the exports before ``since``, applied to a stored copy of the old fact."""
    rows = read_table(spark, base_dir, "order_lines")
    checkpoint_root(spark)
    earlier = conform.conformed_lines(rows.where(F.col("exported_at") < utc_instant(since))).checkpoint()
    mart = _mart(spark, "sales-changes")
    copy = mart.create_if_absent("sales_by_sku", facts.sales_by_sku(earlier))
    feed = mart.overwrite(changes.change_feed(copy, _line_facts(spark, base_dir), LINE_KEY), "sales_by_sku_changes")
    pipelines.apply_changes(mart, "sales_by_sku", feed, LINE_KEY)
    return feed


def withdraw_order_exports(spark: SparkSession, base_dir: str, exported_on: dt.date = FAULTY_EXPORTS) -> DataFrame:
    """Orders that change when one day's exports are taken back out of the stored lines and facts."""
    rows = read_table(spark, base_dir, "order_lines")
    mart = _mart(spark, "withdrawal")
    withdrawals.load_orders(mart, rows)
    return withdrawals.withdraw_exports(spark, mart, rows, exported_on)


def net_sales_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each paid line earned, its order's promotion shared out in whole units."""
    return facts.net_sales_by_line(reused_lines(spark, base_dir))


def sales_with_product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-fact rows with the product as it was on the order day."""
    found = versions.product_versions(read_table(spark, base_dir, "product_sheet"))
    return versions.sales_with_versions(_line_facts(spark, base_dir), found)


def fact_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-fact rows whose date or SKU has no row in the given dimensions."""
    fact = _line_facts(spark, base_dir)
    out = integrity.orphans(fact, {
        "missing_date": (read_table(spark, base_dir, "date_dimension"), "order_date", "date_id"),
        "missing_sku": (read_table(spark, base_dir, "sku_dimension"), "sku_id", "sku_id"),
    })
    return out.select(*LINE_KEY, "missing_date", "missing_sku")


def sales_star_view(spark: SparkSession, base_dir: str, year: int = CALENDAR_YEAR) -> DataFrame:
    """Line-fact rows with calendar and product attributes (left joins: nothing dropped)."""
    return _with_attributes(spark, base_dir, _line_facts(spark, base_dir), year)


def _with_attributes(spark: SparkSession, base_dir: str, fact: DataFrame, year: int = CALENDAR_YEAR) -> DataFrame:
    cal = read_table(spark, base_dir, "date_dimension").select(*dimensions.DATE_COLUMNS)
    cal = cal.unionByName(dimensions.new_days(cal, dimensions.calendar(spark, year)))
    dim_sku = _sku_load(spark, base_dir).dimension
    return (
        fact.join(cal.select(F.col("date_id").alias("order_date"), "date_year", "date_month",
                             "date_monthname", "date_dayname"), "order_date", "left")
        .join(dim_sku, "sku_id", "left")
        .select(*fact.columns, "date_year", "date_month", "date_monthname", "date_dayname",
                "sku_name", "sku_brand", "item_id")
    )


def _split_lines(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, base_dir, "order_lines")
    cut = utc_instant(INCREMENTAL_SPLIT)
    checkpoint_root(spark)
    return (conform.conformed_lines(rows.where(F.col("exported_at") < cut)).checkpoint(),
            conform.conformed_lines(rows.where(F.col("exported_at") >= cut)).checkpoint())


def per_column_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch line-fact rows passing the original loader's per-column NOT IN guard."""
    old, new = _split_lines(spark, base_dir)
    return integrity.per_column_guard(facts.sales_by_sku(new), facts.sales_by_sku(old), LINE_KEY)


def incremental_sales_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch line-fact rows whose full line key is new to the existing fact, appended to it."""
    old, new = _split_lines(spark, base_dir)
    return pipelines.append_new_facts(_mart(spark, "incremental-sales"), "sales_by_sku",
                                      facts.sales_by_sku(old), facts.sales_by_sku(new), LINE_KEY)


def incremental_total_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch order-fact rows whose order key is new to the existing fact, appended to it."""
    old, new = _split_lines(spark, base_dir)
    return pipelines.append_new_facts(_mart(spark, "incremental-orders"), "total_by_order",
                                      facts.total_by_order(old), facts.total_by_order(new), ORDER_KEY)


def negative_line_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-fact rows driven below zero because every line loses the whole order promotion."""
    return facts.sales_by_sku_with_gross(reused_lines(spark, base_dir)).where(F.col("sales") < 0)


def fact_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-fact rows beside the line-fact rows of the same order."""
    l = reused_lines(spark, base_dir)
    orders = facts.total_by_order(l)
    per_order = facts.sales_by_sku(l).groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum("sales").alias("line_sales")
    )
    return orders.join(per_order, ORDER_KEY, "left").select(
        *ORDER_KEY,
        F.col("sales").alias("order_sales"),
        F.col("promotion").alias("order_promotion"),
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
        F.col("line_sales").cast("long").alias("line_sales"),
        (F.coalesce("line_rows", F.lit(0)) > 0).alias("paid"),
    )


# --------------------------------------------------------------------------- posts

# The search the capture tool ran: keyword and creation-date filter.
SEARCH_KEYWORD = "aurelio"
SEARCH_FROM = dt.date(2024, 1, 1)
SEARCH_TO = dt.date(2024, 12, 31)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_captures")


def extract_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post of every captured page."""
    return posts.extract_posts(_pages(spark, base_dir))


def truncated_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each post's caption is cut short behind a See more button (English or Thai)."""
    return posts.truncated_posts(_pages(spark, base_dir))


def post_count_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post containers on every captured page, 0 for empty or post-less pages."""
    return posts.post_count_per_page(_pages(spark, base_dir))


def distinct_created_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct creation labels on each page, the empty label included."""
    return posts.distinct_created_text(_pages(spark, base_dir))


def latest_capture_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of the most recent usable capture of each search url, so repeats count once."""
    return posts.latest_capture_posts(_pages(spark, base_dir))


def post_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post ever captured, with when it was first and last seen, kept as a stored table."""
    return pipelines.archive_posts(_mart(spark, "post-archive"), _pages(spark, base_dir))


def author_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and distinct search pages per author over the latest captures."""
    return posts.author_post_counts(latest_capture_posts(spark, base_dir))


def post_search(spark: SparkSession, base_dir: str, keyword: str = SEARCH_KEYWORD,
                date_from: dt.date = SEARCH_FROM, date_to: dt.date = SEARCH_TO) -> DataFrame:
    """Posts whose caption mentions the keyword, from pages captured within the date range."""
    return posts.post_search(spark, _pages(spark, base_dir), keyword, date_from, date_to)


def keyword_mentions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search keyword and capture day: captures, posts, and posts mentioning the keyword."""
    return posts.keyword_mentions_daily(spark, _pages(spark, base_dir))


def post_created_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's creation label resolved to a date relative to its capture time."""
    pages = _pages(spark, base_dir).select(
        "page_id", "html", "captured_at", utc_wall_clock(spark, "captured_at").alias("captured_utc")
    )
    p = posts.explode_posts(posts.with_posts(pages), keep=["page_id", "captured_at", "captured_utc"])
    resolved = p.select(
        "page_id", "post_idx", "created_text", "captured_at", "captured_utc",
        created_date(F.col("created_text"), F.col("captured_utc")).alias("created_date"),
        created_kind(F.col("created_text")).alias("label_kind"),
    )
    # A label naming a day after the capture cannot be right; flag it for review.
    return resolved.select(
        "page_id", "post_idx", "created_text", "captured_at", "created_date", "label_kind",
        (F.col("created_date") > F.to_date("captured_utc")).alias("after_capture"),
    )


def brand_mentions_in_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-capture posts mentioning each product brand (any case)."""
    brands = read_table(spark, base_dir, "sku_dimension").select(F.col("sku_brand").alias("brand"))
    brands = brands.where(F.col("brand").isNotNull()).distinct()
    return mentions.brand_mentions(latest_capture_posts(spark, base_dir), brands)


def brand_posts_vs_later_sales(spark: SparkSession, base_dir: str, first_week: dt.date = SEARCH_FROM) -> DataFrame:
    """A year of weekly new posts about each brand against its units sold up to four weeks later."""
    products = load_dim_sku(spark, base_dir).select("sku_id", F.col("sku_brand").alias("brand")).where("brand <> ''")
    brands = products.select("brand").distinct()
    seen = post_archive(spark, base_dir).withColumn("week", F.trunc(utc_date(spark, "first_captured_at"), "week"))
    posts_by_week = mentions.brand_mentions(seen, brands, ("week",))
    units = _line_facts(spark, base_dir).join(products, "sku_id").groupBy(
        "brand", F.trunc("order_date", "week").alias("week")).agg(F.sum("quantity").alias("units"))
    return mentions.posts_before_sales(posts_by_week, units, brands, first_week)


def near_duplicate_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of lightly edited or reposted captions across search pages."""
    return similarity.near_duplicate_captions(latest_capture_posts(spark, base_dir))


# --------------------------------------------------------------------------- line quality reports

def two_date_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids whose lines carry more than one order date."""
    return reports.two_date_orders(lines(spark, base_dir))


def duplicate_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines delivered by more than one valid export row, and whether the copies disagree."""
    return reports.duplicate_export_lines(conform.valid_rows_keyed(read_table(spark, base_dir, "order_lines")))


def late_arriving_lines(spark: SparkSession, base_dir: str, max_lag_days: int = 14) -> DataFrame:
    """Lines first exported more than ``max_lag_days`` after their order date."""
    rows = read_table(spark, base_dir, "order_lines")
    first_seen = conform.valid_rows_keyed(rows).groupBy(*LINE_KEY).agg(
        utc_date(spark, F.min("exported_at")).alias("first_export_date")
    )
    return reports.late_arriving_lines(first_seen, max_lag_days)


def return_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose returned quantity changed between their first and latest export."""
    return reports.return_updates(conform.typed_lines(read_table(spark, base_dir, "order_lines")))


def line_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key violations of the line grain within each export file."""
    return reports.line_key_violations(read_table(spark, base_dir, "order_lines"))


def order_amount_inconsistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose lines disagree on the order-level amounts."""
    return reports.order_amount_inconsistency(lines(spark, base_dir))


def lines_per_order_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have one line, two lines, and so on."""
    return reports.lines_per_order_histogram(lines(spark, base_dir))


def unmatched_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs sold on paid lines that the loaded product dimension does not hold."""
    return reports.unmatched_skus(lines(spark, base_dir), _sku_load(spark, base_dir).dimension)


def customer_identity_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer handles that differ only by case or outer white space."""
    return reports.customer_identity_variants(lines(spark, base_dir))


def split_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders split by two spellings of the buyer's handle, with their sales and promotion when whole."""
    return reports.split_customer_orders(conform.typed_lines(read_table(spark, base_dir, "order_lines")))


# --------------------------------------------------------------------------- dashboard measures

def monthly_sales_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-fact lines, units and sales by calendar month and brand (dashboard measure)."""
    return reports.monthly_sales_by_brand(sales_star_view(spark, base_dir))


def sales_star_view_monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion share, return rate and average basket by month and brand (dashboard measures)."""
    fact = facts.sales_by_sku(reused_lines(spark, base_dir), gross=True)
    return reports.monthly_kpis(_with_attributes(spark, base_dir, fact))


def monthly_sales_as_reported(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order month's sales as they stood at every later month end: how late lines restate them."""
    rows = read_table(spark, base_dir, "order_lines")

    def month(df: DataFrame) -> DataFrame:
        return df.withColumn("export_month", F.trunc(utc_date(spark, "exported_at"), "month"))

    months = [r.export_month for r in month(rows).select("export_month").distinct().collect()]  # calendar months
    return reports.monthly_sales_as_reported(month(conform.typed_lines(rows)), months)


def daily_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, cancellations, gross sales, order totals and promotion per order day."""
    return reports.daily_sales_summary(_order_facts(spark, base_dir))


def weekday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, gross sales and order totals per day of the week."""
    return reports.weekday_sales(_order_facts(spark, base_dir))


def top_skus_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty SKUs with the largest gross sales on paid orders."""
    return reports.top_skus_by_sales(lines(spark, base_dir))


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, paid orders, first and last dates, gross sales, spend, returns."""
    return reports.customer_order_summary(_order_facts(spark, base_dir))


def return_rate_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, units returned and the return rate per SKU."""
    return reports.return_rate_by_sku(lines(spark, base_dir))


def promotion_depth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion as a share of gross sales on paid orders, per month."""
    return reports.promotion_depth_by_month(_order_facts(spark, base_dir))


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since."""
    return reports.monthly_cohort_retention(_order_facts(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of paid orders per customer as of 2025-07-01."""
    return reports.customer_rfm(_order_facts(spark, base_dir))


def sku_rolling_7day_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per SKU on each selling day and over the trailing seven days."""
    return reports.sku_rolling_7day_units(lines(spark, base_dir))


def customer_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's cumulative spend after each order."""
    checkpoint_root(spark)
    return reports.customer_running_spend(_order_facts(spark, base_dir).checkpoint())  # read twice


# --------------------------------------------------------------------------- sketches and baskets

def approx_distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog, 1% error)."""
    return sketches.approx_distinct_customers_monthly(lines(spark, base_dir))


def approx_order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid order totals."""
    return sketches.approx_order_total_quantiles(_order_facts(spark, base_dir))


def approx_top_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter SKUs by line count from a bounded-memory Misra-Gries pass."""
    checkpoint_root(spark)
    return sketches.heavy_hitters(lines(spark, base_dir), "sku_id")


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU pairs bought together in at least 20 orders."""
    return baskets.basket_pairs(lines(spark, base_dir))


def frequent_sku_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SKU set bought together in at least 0.1% of orders."""
    return baskets.frequent_sku_sets(lines(spark, base_dir))


def sku_co_purchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU families: connected components of the frequent co-purchase pairs."""
    edges = baskets.basket_pairs(lines(spark, base_dir))
    return baskets.connected_components(edges).select(
        F.col("node").alias("sku_id"), "component", "size"
    )


# --------------------------------------------------------------------------- models

def customer_segments_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer segments from k-means on recency, frequency and monetary value."""
    return models.customer_segments(customer_rfm(spark, base_dir))


def return_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return-risk scores for 2025 lines from a model trained on earlier lines (model saved)."""
    sheet = read_table(spark, base_dir, "product_sheet")
    latest = dimensions.loadable_products(sheet).groupBy("sku_id").agg(
        F.max(F.struct("exported_at", "file_name", "row_no", "brand", "category", "list_price")).alias("w")
    ).select("sku_id", "w.brand", "w.category", "w.list_price")
    path = new_run_dir(spark, "return-risk") + "/model"
    scores, _ = models.return_risk(reused_lines(spark, base_dir), latest, path)
    return scores


def daily_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gross sales with a trend-and-season forecast for the following four weeks."""
    return models.daily_sales_forecast(lines(spark, base_dir))


# --------------------------------------------------------------------------- CSV exchange and warehouse export

def csv_schema_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of exported CSV files bound to the dimension's four string columns.

    Files with a record of the wrong width are refused whole and reported,
    with their bad record numbers, in a ``refused_files`` table.
    """
    rows, refused = exports.scan_csv_exports(spark, read_table(spark, base_dir, "csv_exports"))
    _mart(spark, "csv-scan").overwrite(refused, "refused_files")
    return rows


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension written as CSV with a header and read back."""
    return exports.csv_round_trip(spark, read_table(spark, base_dir, "sku_dimension"),
                                  new_run_dir(spark, "csv-round-trip"))


def _warehouse(spark: SparkSession) -> str:
    location = new_run_dir(spark, "warehouse")
    return exports.create_warehouse(spark, "shop_warehouse_" + location.rsplit("-", 1)[-1], location)


def _exported_dimension(spark: SparkSession, base_dir: str) -> exports.WarehouseLoad:
    dim = load_dim_sku(spark, base_dir)
    return exports.export_to_warehouse(dim, _warehouse(spark), "dim_sku", new_run_dir(spark, "exchange"))


def export_mart_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse's line fact after the whole star schema was copied there through CSV files."""
    mart = _mart(spark, "exported-mart")
    _refreshed(spark, base_dir, mart)
    return exports.export_mart(mart, _warehouse(spark), pipelines.MART_TABLES)["sales_by_sku"].table


def export_dim_sku_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse copy of the product dimension after a replace-all load through CSV."""
    return _exported_dimension(spark, base_dir).table


def warehouse_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of the warehouse table after the product export."""
    return _exported_dimension(spark, base_dir).audit


def export_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five product-dimension rows with the smallest sku_id: a repeatable preview."""
    return exports.preview(load_dim_sku(spark, base_dir), "sku_id")


# --------------------------------------------------------------------------- workbooks

def xlsx_sheet_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the ``transaction`` sheet of every raw order workbook."""
    return workbook.transaction_rows(read_table(spark, base_dir, "workbooks"))


def workbook_dim_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension built straight from the product sheets of the raw workbooks."""
    rows = workbook.as_product_rows(read_table(spark, base_dir, "workbooks"))
    table, _ = pipelines.load_dim_sku(_mart(spark, "workbook-dim-sku"), rows, read_table(spark, base_dir, "sku_dimension"))
    return table


def workbook_sales_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """The line fact built straight from the raw order workbooks."""
    rows = workbook.as_export_rows(read_table(spark, base_dir, "workbooks"))
    mart = _mart(spark, "workbook-sales")
    mart.overwrite(conform.quarantine(rows, workbook.whole_number_checks()), "staging_rejects")
    lines_ = conform.conformed_lines(rows, workbook.whole_number_checks())
    result = pipelines.load_sales_by_sku(mart, lines_, read_table(spark, base_dir, "date_dimension"),
                                         read_table(spark, base_dir, "sku_dimension"))
    return result.table


def workbook_total_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact built straight from the raw order workbooks."""
    rows = workbook.as_export_rows(read_table(spark, base_dir, "workbooks"))
    mart = _mart(spark, "workbook-orders")
    mart.overwrite(conform.quarantine(rows, workbook.whole_number_checks()), "staging_rejects")
    lines_ = conform.conformed_lines(rows, workbook.whole_number_checks())
    result = pipelines.load_total_by_order(mart, lines_, read_table(spark, base_dir, "date_dimension"))
    return result.table
