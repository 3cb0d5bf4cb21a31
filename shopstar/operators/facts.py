"""Order promotion and the two fact tables.

The export does not state an order's discount, so it is inferred:

    P = sum(line sales) + mean(shipping_fee) - mean(total)

over the order's lines, rounded half away from zero.  ``net_sales``,
``shipping_fee`` and ``total`` are order-level amounts repeated on every line,
hence the means.

* The **order fact** (``total_by_order``) has one row per order key over all
  conformed lines, paid or cancelled, with line measures summed and order
  amounts averaged.  A cancelled (zero-total) order's promotion is its whole
  value.
* The **line fact** (``sales_by_sku``) keeps paid lines (``total > 0``).  By
  default each line loses the whole order promotion (``deduct="order"``);
  ``deduct="share"`` subtracts only the line's share.  The stored
  ``promotion`` is the share: P divided by the number of paid lines of the
  same ``order_id`` (whatever the customer or date).

Plan shape: order amounts are computed with aggregates that combine
map-side (one partial row per order per task) and joined back to the lines.
Unlike a window over the order, a very large order is never held by one
task: AQE's skew-join handling splits its lines over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.numeric import exact_div, ratio_round_half_away
from shopstar.operators.conform import LINE_KEY, ORDER_KEY

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _int(amount: Column) -> Column:
    """A long as INT, or null when it does not fit."""
    return F.when(amount.between(INT_MIN, INT_MAX), amount.cast("int"))


def order_amounts(lines: DataFrame) -> DataFrame:
    """Per order key: line count, summed line measures and exact order amounts.

    Output columns: order key, ``n_lines``, ``sales``, ``quantity``,
    ``return_q`` (longs), ``net_sales``, ``shipping_fee``, ``total`` (rounded
    means, int) and ``promotion`` (long).
    """
    agg = lines.groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("return_q").alias("return_q"),
        F.sum("net_sales").alias("sum_net_sales"),
        F.sum("shipping_fee").alias("sum_shipping_fee"),
        F.sum("total").alias("sum_total"),
    )
    n = F.col("n_lines")
    promo_num = F.col("sales") * n + F.col("sum_shipping_fee") - F.col("sum_total")
    return agg.select(
        *ORDER_KEY,
        "n_lines",
        "sales",
        "quantity",
        "return_q",
        ratio_round_half_away(F.col("sum_net_sales"), n).cast("int").alias("net_sales"),
        ratio_round_half_away(F.col("sum_shipping_fee"), n).cast("int").alias("shipping_fee"),
        ratio_round_half_away(F.col("sum_total"), n).cast("int").alias("total"),
        ratio_round_half_away(promo_num, n).alias("promotion"),
    )


def order_promotion(lines: DataFrame) -> DataFrame:
    """Inferred integer promotion per order key (may be negative; null beyond INT)."""
    return order_amounts(lines).select(*ORDER_KEY, _int(F.col("promotion")).alias("promotion"))


def total_by_order(lines: DataFrame) -> DataFrame:
    """The order fact: one row per order key over all lines, paid or not.

    ``sales`` is INT, ``quantity`` and ``return_q`` are SMALLINT; a sum outside
    that range is stored as null and reported by :func:`overflows`.
    """
    a = order_amounts(lines)

    def small(c: str):
        return F.when(F.col(c).between(SMALLINT_MIN, SMALLINT_MAX), F.col(c).cast("smallint")).alias(c)

    return a.select(
        *ORDER_KEY,
        _int(F.col("sales")).alias("sales"),
        small("quantity"),
        small("return_q"),
        "net_sales",
        "shipping_fee",
        "total",
        F.col("promotion").cast("double").alias("promotion"),
    )


def restated_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose lines, sales, returns or promotion differ between two states of the conformed lines.

    Each of the four appears as ``<name>_before`` and ``<name>_after``.  On the side where an
    order has no lines, ``lines`` is 0 and the others are null.
    """
    values = ["lines", "sales", "returned", "promotion"]

    def state(lines: DataFrame, side: str) -> DataFrame:
        a = order_amounts(lines)
        columns = [F.col("n_lines"), F.col("sales"), F.col("return_q"), _int(F.col("promotion")).cast("long")]
        return a.select(*ORDER_KEY, F.struct(*[c.alias(v) for v, c in zip(values, columns)]).alias(side))

    both = state(before, "before").join(state(after, "after"), ORDER_KEY, "full")

    def value(name: str, side: str) -> Column:
        found = F.col(f"{side}.{name}")
        return (F.coalesce(found, F.lit(0)) if name == "lines" else found).cast("long").alias(f"{name}_{side}")

    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *ORDER_KEY, *[value(name, side) for name in values for side in ("before", "after")]
    )


def overflows(fact: DataFrame) -> DataFrame:
    """Rows of either fact with an amount that its column cannot hold, and which is therefore null."""
    return fact.where(F.col("sales").isNull() | F.col("quantity").isNull() | F.col("return_q").isNull())


def enrich_paid_lines(lines: DataFrame) -> DataFrame:
    """Paid lines with their order's promotion ``P`` and paid-line count ``n``.

    ``P`` comes from all lines of the order key (paid or not), ``n`` counts
    paid lines per ``order_id``; the filter sits between the two on purpose.
    """
    promo = order_amounts(lines).select(*ORDER_KEY, F.col("promotion").alias("order_promotion"))
    paid = lines.where(F.col("total") > 0)
    per_order_id = paid.groupBy("order_id").agg(F.count(F.lit(1)).alias("paid_lines"))
    # Join the two small per-order tables first, so the lines shuffle once.
    order_side = promo.join(per_order_id, "order_id", "inner")
    return paid.join(order_side, ORDER_KEY, "inner")


def sales_by_sku(lines: DataFrame, deduct: str = "order", gross: bool = False) -> DataFrame:
    """The line fact: paid lines net of promotion, with the per-line share.

    ``deduct="order"`` subtracts the whole order promotion from every line;
    ``deduct="share"`` subtracts the line's share rounded half away from zero.
    ``gross`` adds the line's sales before any deduction as ``gross_sales``.
    """
    if deduct not in ("order", "share"):
        raise ValueError("deduct must be 'order' or 'share'")
    e = enrich_paid_lines(lines)
    p, n = F.col("order_promotion"), F.col("paid_lines")
    if deduct == "order":
        net = F.col("sales") - p
    else:
        net = F.col("sales") - ratio_round_half_away(p, n)
    return e.select(
        *LINE_KEY,
        _int(net).alias("sales"),
        "quantity",
        "return_q",
        (p.cast("double") / n.cast("double")).alias("promotion"),
        *([F.col("sales").alias("gross_sales")] if gross else []),
    )


def net_sales_by_line(lines: DataFrame) -> DataFrame:
    """What each paid line earned once its order's promotion is shared out in whole units.

    The paid lines of an order key share the promotion equally.  What does not divide
    goes, one unit each, to the lines with the smallest ``sku_id``, so the shares differ
    by one at most and add up to the promotion exactly, also when it is negative.
    """
    promo = order_amounts(lines).select(*ORDER_KEY, F.col("promotion").alias("order_promotion"))
    paid = lines.where(F.col("total") > 0)
    per_order = paid.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("paid_lines")).join(promo, ORDER_KEY)
    rank = F.row_number().over(Window.partitionBy(*ORDER_KEY).orderBy("sku_id"))
    p, n = F.col("order_promotion"), F.col("paid_lines")
    left_over = F.abs(p) % n
    share = F.signum(p).cast("long") * (exact_div(F.abs(p), n) + (F.col("rank") <= left_over).cast("long"))
    return paid.withColumn("rank", rank).join(per_order, ORDER_KEY).select(
        *LINE_KEY,
        F.col("sales").alias("gross_sales"),
        _int(share).alias("promotion_share"),
        _int(F.col("sales") - share).alias("net_sales"),
    )


def sales_by_sku_with_gross(lines: DataFrame) -> DataFrame:
    """Line fact rows (deduct="order") with the gross line sales and integer P."""
    e = enrich_paid_lines(lines)
    return e.select(
        *LINE_KEY,
        F.col("sales").alias("gross_sales"),
        _int(F.col("order_promotion")).alias("order_promotion"),
        _int(F.col("sales") - F.col("order_promotion")).alias("sales"),
    )
