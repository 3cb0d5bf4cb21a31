"""Reports over the conformed lines and the two facts.

These are the dashboard measures and data-quality reports of the mart.
Every report is a grouped aggregate or a window over already-aggregated
rows, so hot keys (a customer or SKU holding a large share of all lines)
are reduced map-side before any shuffle.  Where a window would otherwise
run over one customer's whole history (running totals), the work is split
per day and stitched back with per-day offsets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.dates import month_start, weekday_name, weekday_no
from shopstar.functions.text import normalize_handle
from shopstar.operators.conform import LINE_KEY, ORDER_KEY, latest_copy
from shopstar.operators.facts import order_amounts


# --------------------------------------------------------------------------- line quality

def two_date_orders(lines: DataFrame) -> DataFrame:
    """Order ids whose lines carry more than one order date."""
    return (
        lines.groupBy("order_id")
        .agg(
            F.countDistinct("order_date").alias("dates"),
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("lines"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .where(F.col("dates") > 1)
    )


def duplicate_export_lines(typed_raw: DataFrame) -> DataFrame:
    """Line keys delivered by more than one valid row, and whether the copies disagree.

    ``typed_raw`` holds the valid rows with the line key, ``exported_at``,
    ``source_file`` and the raw (unrounded) measures prefixed ``raw_``.
    """
    raw = F.struct("raw_sales", "raw_quantity", "raw_returned_quantity", "raw_net_sales",
                   "raw_shipping_fee", "raw_total")
    return (
        typed_raw.groupBy(*LINE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("source_file").alias("files"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
            (F.min(raw) != F.max(raw)).alias("changed"),
        )
        .where(F.col("copies") > 1)
    )


def late_arriving_lines(first_seen: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Lines whose ``first_export_date`` lags the order date by more than ``max_lag_days``."""
    lag = F.datediff("first_export_date", "order_date")
    return (
        first_seen.select(*LINE_KEY, "first_export_date", lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def return_updates(typed: DataFrame) -> DataFrame:
    """Line keys whose returned quantity differs between the earliest and latest copy."""
    copy = F.struct("exported_at", "source_file", "source_row", "return_q")
    return (
        typed.groupBy(*LINE_KEY)
        .agg(F.min(copy).alias("e"), F.max(copy).alias("l"))
        .where(F.col("e.return_q") != F.col("l.return_q"))
        .select(
            *LINE_KEY,
            F.col("e.return_q").cast("int").alias("earliest_return_q"),
            F.col("l.return_q").cast("int").alias("latest_return_q"),
            F.col("e.exported_at").alias("earliest_exported_at"),
            F.col("l.exported_at").alias("latest_exported_at"),
        )
    )


def order_amount_inconsistency(lines: DataFrame) -> DataFrame:
    """Order keys whose lines disagree on the order-level amounts."""
    return (
        lines.groupBy(*ORDER_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("net_sales").alias("distinct_net_sales"),
            F.countDistinct("shipping_fee").alias("distinct_shipping_fee"),
            F.countDistinct("total").alias("distinct_total"),
        )
        .where((F.col("distinct_net_sales") > 1) | (F.col("distinct_shipping_fee") > 1)
               | (F.col("distinct_total") > 1))
    )


def lines_per_order_histogram(lines: DataFrame) -> DataFrame:
    per_order = lines.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def customer_identity_variants(lines: DataFrame) -> DataFrame:
    """Handles equal after trimming and lower-casing but written several ways."""
    return (
        lines.withColumn("normalized", normalize_handle(F.col("customer_id")))
        .groupBy("normalized")
        .agg(
            F.countDistinct("customer_id").alias("variants"),
            F.countDistinct(*ORDER_KEY).alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("variants") > 1)
    )


def split_customer_orders(typed: DataFrame) -> DataFrame:
    """Orders whose lines fall apart because the buyer's handle is written several ways.

    ``typed`` holds every valid copy of the lines.  The ``_split`` measures
    add up the orders that exact keys give; the ``_whole`` ones treat all
    spellings as one buyer, so a line exported under two of them counts once.
    """
    whole = order_amounts(latest_copy(typed.withColumn("customer_id", normalize_handle(F.col("customer_id")))))
    key = ["order_id", "normalized", "order_date"]
    split = (
        order_amounts(latest_copy(typed))
        .withColumn("normalized", normalize_handle(F.col("customer_id")))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n_lines").alias("lines_split"),
            F.sum("sales").alias("sales_split"),
            F.sum(F.col("promotion").cast("long")).alias("promotion_split"),
        )
        .where(F.col("variants") > 1)
    )
    return split.join(whole.withColumnRenamed("customer_id", "normalized"), key).select(
        *key, "variants", "lines_split", F.col("n_lines").alias("lines_whole"), "sales_split",
        F.col("sales").alias("sales_whole"), "promotion_split", F.col("promotion").cast("long").alias("promotion_whole"),
    )


# --------------------------------------------------------------------------- dashboard measures

def monthly_sales_by_brand(star: DataFrame) -> DataFrame:
    return (
        star.groupBy(month_start(F.col("order_date")).alias("month"), "sku_brand")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("long").alias("units"),
            F.sum("sales").cast("long").alias("sales"),
        )
    )


def monthly_kpis(star: DataFrame) -> DataFrame:
    """Promotion share, return rate and average basket per month and brand.

    ``star`` is the star view with each line's ``gross_sales``.  An order with
    several brands counts under each; a ratio over nothing is null.
    """
    sums = star.groupBy(month_start(F.col("order_date")).alias("month"), "sku_brand").agg(
        F.countDistinct(*ORDER_KEY).alias("orders"),
        F.sum("gross_sales").cast("long").alias("gross_sales"),
        F.sum("promotion").alias("promotion"),
        F.sum("return_q").alias("return_q"),
        F.sum("quantity").alias("quantity"),
    )
    return sums.select(
        "month", "sku_brand", "orders", "gross_sales",
        F.try_divide(F.col("promotion"), F.col("gross_sales")).alias("promotion_share"),
        F.try_divide(F.col("return_q"), F.col("quantity")).alias("return_rate"),
        F.try_divide(F.col("gross_sales"), F.col("orders")).alias("average_basket"),
    )


def monthly_sales_as_reported(typed: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each order month's sales as they stood at the end of each of ``months``.

    ``typed`` holds every valid copy of the lines with ``export_month``.  A
    copy counts from its month until a later month brings a newer one, so
    lines are summed by that span before the spans are spread over months.
    """
    copies = latest_copy(typed, [*LINE_KEY, "export_month"])
    until = F.lead("export_month").over(Window.partitionBy(*LINE_KEY).orderBy("export_month"))
    spans = copies.withColumn("until", until).groupBy(
        month_start(F.col("order_date")).alias("order_month"), "export_month", "until"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).alias(c) for c in ("sales", "quantity", "return_q")],
    )
    known = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    current = F.filter(known, lambda m: (m >= F.col("export_month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return spans.withColumn("as_of_month", F.explode(current)).groupBy("order_month", "as_of_month").agg(
        F.sum("lines").alias("lines"),
        F.sum("sales").alias("gross_sales"),
        F.sum("quantity").alias("units"),
        F.sum("return_q").alias("returned"),
    )


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("total") == 0, 1)).alias("cancelled"),
        F.sum("sales").cast("long").alias("gross_sales"),
        F.sum("total").cast("long").alias("order_total"),
        F.sum("promotion").alias("promotion"),
    )


def weekday_sales(orders: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return orders.groupBy(weekday_no(d).alias("weekday_no"), weekday_name(d).alias("dayname")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").cast("long").alias("gross_sales"),
        F.sum("total").cast("long").alias("order_total"),
    )


def top_skus_by_sales(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the largest gross sales on paid lines (ties by sku_id)."""
    per_sku = lines.where(F.col("total") > 0).groupBy("sku_id").agg(
        F.sum("sales").cast("long").alias("gross_sales"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct(*ORDER_KEY).alias("orders"),
    )
    top = per_sku.orderBy(F.desc("gross_sales"), F.asc("sku_id")).limit(n)
    # At most n rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("gross_sales"), F.asc("sku_id")))
    return top.select(rank.cast("int").alias("rank"), "sku_id", "gross_sales", "units", "orders")


def customer_order_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("total") > 0, 1)).alias("paid_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("sales").cast("long").alias("gross_sales"),
        F.sum("total").cast("long").alias("spend"),
        F.sum("return_q").cast("long").alias("returned_units"),
    )


def return_rate_by_sku(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("sku_id").agg(
        F.sum("quantity").cast("long").alias("units"), F.sum("return_q").cast("long").alias("returned")
    )
    rate = F.when(F.col("units") != 0, F.col("returned") / F.col("units"))
    return agg.select("sku_id", "units", "returned", rate.cast("double").alias("return_rate"))


def promotion_depth_by_month(orders: DataFrame) -> DataFrame:
    agg = orders.where(F.col("total") > 0).groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").cast("long").alias("gross_sales"),
        F.sum("promotion").alias("promotion"),
    )
    depth = F.when(F.col("gross_sales") != 0, F.col("promotion") / F.col("gross_sales"))
    return agg.select("month", "orders", "gross_sales", "promotion", depth.alias("depth"))


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per (first-purchase month, months since) over paid orders."""
    active = (
        orders.where(F.col("total") > 0)
        .select("customer_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    tagged = active.join(cohorts, "customer_id").select("customer_id", "cohort_month", offset.cast("int").alias("month_offset"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        tagged.groupBy("cohort_month", "month_offset")
        .agg(F.countDistinct("customer_id").alias("customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "customers", "cohort_size")
    )


def customer_rfm(orders: DataFrame, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Recency (days), frequency and monetary value of paid orders before ``as_of``."""
    paid = orders.where((F.col("total") > 0) & (F.col("order_date") < F.lit(as_of)))
    return paid.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").cast("long").alias("monetary"),
    )


# --------------------------------------------------------------------------- windows

def sku_rolling_7day_units(lines: DataFrame) -> DataFrame:
    """Units per SKU and day, and over the trailing seven days."""
    daily = lines.groupBy("sku_id", "order_date").agg(F.sum("quantity").cast("long").alias("units_day"))
    day_no = F.datediff("order_date", F.lit(dt.date(1970, 1, 1)))
    # After the daily aggregate a SKU holds at most one row per calendar day.
    w = Window.partitionBy("sku_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("sku_id", "order_date", "units_day", F.sum("units_day").over(w).alias("units_7d"))


def customer_running_spend(orders: DataFrame) -> DataFrame:
    """Cumulative spend after each order, per customer (order_date, then order_id).

    Computed in two levels so one very active customer is not one task: a
    window per (customer, day) numbers and sums orders within the day, a
    window over the customer's daily totals (one row per active day) gives
    the offsets, and a join stitches them together.
    """
    base = orders.select("customer_id", "order_id", "order_date", F.col("total").cast("long").alias("total"))
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    within = base.select(
        "customer_id", "order_id", "order_date",
        F.row_number().over(in_day).alias("seq_in_day"),
        F.sum("total").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("spend_in_day"),
    )
    per_day = base.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("day_orders"), F.sum("total").alias("day_total")
    )
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "customer_id", "order_date",
        F.coalesce(F.sum("day_orders").over(before), F.lit(0)).alias("orders_before"),
        F.coalesce(F.sum("day_total").over(before), F.lit(0)).alias("spend_before"),
    )
    return within.join(offsets, ["customer_id", "order_date"]).select(
        "customer_id", "order_id", "order_date",
        (F.col("orders_before") + F.col("seq_in_day")).cast("int").alias("order_seq"),
        (F.col("spend_before") + F.col("spend_in_day")).cast("long").alias("running_total"),
    )


def line_key_violations(rows: DataFrame) -> DataFrame:
    """Line keys held by more than one row of the same export file (nulls group together)."""
    return (
        rows.groupBy(
            "file_name", "order_id", F.col("customer").alias("customer_id"),
            F.to_date("order_date").alias("order_date"), "sku_id",
        )
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unmatched_skus(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """SKUs on paid lines with no product-dimension row: lines, units and gross sales each."""
    paid = lines.where(F.col("total") > 0)
    missing = paid.join(dimension.select("sku_id"), "sku_id", "left_anti")
    return missing.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("sales").cast("long").alias("gross_sales"),
    )
