"""Approximate aggregates with stated error bounds, for runs over all exports.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``)
  with 1% relative standard error;
* order-total quantiles: Greenwald-Khanna (``percentile_approx``) with rank
  error at most 1/``QUANTILE_ACCURACY`` of the rows;
* heavy-hitter SKUs: a frequent-items sketch (``approx_top_k``) that tracks
  ``HEAVY_HITTERS_TRACKED`` values.  Counts err by at most about 3.5 / that
  number of the rows, so SKUs are reported when their estimate reaches the
  midpoint between the report and the exclusion share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.dates import month_start

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_HITTERS_TRACKED = 10_000


def approx_distinct_customers_monthly(lines: DataFrame) -> DataFrame:
    return lines.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("long").alias("customers")
    )


def approx_order_total_quantiles(orders: DataFrame, quantiles=QUANTILES) -> DataFrame:
    paid = orders.where(F.col("total") > 0)
    q = paid.agg(
        F.percentile_approx(F.col("total").cast("double"), list(quantiles), QUANTILE_ACCURACY).alias("q")
    )
    probs = F.array(*[F.lit(float(p)) for p in quantiles])
    return q.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("total"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.total").cast("double").alias("total")
    )


def heavy_hitters(items: DataFrame, column: str, report_share: float = 0.01,
                  exclude_share: float = 0.005, tracked: int = HEAVY_HITTERS_TRACKED) -> DataFrame:
    """Values of ``column`` holding at least ``report_share`` of rows, with estimated counts.

    Values under ``exclude_share`` are not reported, as long as the counts' error stays
    below half the distance between the two shares.  Null counts as a value.
    """
    most = min(tracked, int(2 / exclude_share))
    found = items.agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top")
    )
    cut = F.col("rows") * ((report_share + exclude_share) / 2)
    return found.select("rows", F.explode("top").alias("t")).where(F.col("t.count") >= cut).select(
        F.col("t.item").alias(column), F.col("t.count").alias("lines_estimate")
    )
