"""Market-basket analysis of orders.

An order's basket is the set of its distinct SKUs.  Frequent SKU sets are mined
with Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``).  Pairs are counted
by joining each order's SKUs with themselves, after dropping SKUs that are in too
few orders to be part of a frequent pair.

SKU families are the connected components of the frequent-pair graph,
found by iterative minimum-label propagation with pointer jumping: each
round every node takes the smallest label among itself and its neighbours,
then the label of that label, so paths shrink geometrically and the number
of rounds grows with the logarithm of the diameter rather than the
diameter.  Each round's labels are checkpointed to keep the lineage short.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.conform import ORDER_KEY
from shopstar.session import checkpoint_root, new_run_dir

MIN_PAIR_ORDERS = 20
MIN_SET_SHARE = 0.001


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order key with ``items``: its distinct SKUs."""
    return lines.groupBy(*ORDER_KEY).agg(F.collect_set("sku_id").alias("items"))


def _frequent_sets(lines: DataFrame, min_count: int) -> DataFrame:
    b = baskets(lines).select("items").checkpoint()
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<string>, freq long")
    # FPGrowth keeps sets with freq >= ceil(minSupport * n); aim just under min_count.
    support = (min_count - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=min(max(support, 0.0), 1.0), minConfidence=1.0).fit(b)
    return model.freqItemsets


def frequent_sku_sets(lines: DataFrame, min_share: float = MIN_SET_SHARE) -> DataFrame:
    """Every SKU set contained in at least ``ceil(min_share * orders)`` baskets."""
    checkpoint_root(lines.sparkSession)
    m = baskets(lines).count()
    min_count = max(1, math.ceil(min_share * m))
    sets = _frequent_sets(lines, min_count)
    return sets.where(F.col("freq") >= min_count).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("orders")
    )


def basket_pairs(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Unordered SKU pairs bought together in at least ``min_orders`` orders."""
    bought = lines.select(*ORDER_KEY, "sku_id").distinct()
    common = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    bought = bought.join(common, "sku_id", "left_semi")
    a = bought.withColumnRenamed("sku_id", "sku_a")
    pairs = a.join(bought.withColumnRenamed("sku_id", "sku_b"), ORDER_KEY).where(F.col("sku_a") < F.col("sku_b"))
    counted = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders)


def connected_components(edges: DataFrame, src: str = "sku_a", dst: str = "sku_b") -> DataFrame:
    """``node, component, size``: component is the smallest node reachable from ``node``."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    # Read back from a table, so that conditions on the edges' columns end here; the planner
    # would otherwise carry them into the rounds, where those columns are gone.
    path = new_run_dir(spark, "edges")
    edges.select(src, dst).write.parquet(path)
    edges = spark.read.parquet(path)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        hop = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: also take the label held by the node named by the label.
        jump = hop.alias("h").join(hop.alias("t"), F.col("h.label") == F.col("t.node"), "left").select(
            F.col("h.node").alias("node"),
            F.least(F.col("h.label"), F.coalesce(F.col("t.label"), F.col("h.label"))).alias("label"),
        )
        new = jump.checkpoint()
        changed = new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label"))
        if changed.limit(1).count() == 0:
            labels = new
            break
        labels = new
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node"), F.col("label").alias("component"), F.col("size")
    )
