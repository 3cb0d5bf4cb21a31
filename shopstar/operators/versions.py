"""Every version of each product, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.dates import utc_date
from shopstar.operators.dimensions import loadable_products

VALUES = ["sku_name", "sku_brand", "item_id", "category", "list_price"]
VERSION_COLUMNS = ["sku_id", "version", *VALUES, "valid_from", "valid_to"]


def product_versions(sheet: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """One row per version of each product in ``sheet``, carried on from its open version.

    A version starts at a product's first row and wherever a value differs from the row
    before, files taken in export order.  ``valid_to`` is when the next version starts,
    null for the latest.  A file that lacks a product ends nothing, and a return to
    earlier values is a new version.  Of several rows of a product in one file, the last
    one counts.
    """
    value = F.struct(F.col("sku_name"), F.col("brand").alias("sku_brand"), "item_id", "category", "list_price")
    last_row = F.max(F.struct("row_no", "exported_at", value.alias("value"))).alias("w")
    rows = loadable_products(sheet).groupBy("sku_id", "file_name").agg(last_row).select(
        "sku_id", F.col("w.exported_at").alias("valid_from"), "file_name", F.col("w.value").alias("value"),
        F.lit(None).cast("int").alias("version"),
    )
    if open_versions is not None:
        # An open version holds the values of its product's last row, and comes before all new ones.
        carried = open_versions.select(
            "sku_id", "valid_from", F.lit(None).cast("string").alias("file_name"), F.struct(*VALUES).alias("value"), "version"
        )
        rows = carried.unionByName(rows)
    # A product has one row per file at most.
    in_order = Window.partitionBy("sku_id").orderBy(F.col("version").isNull(), "valid_from", "file_name")
    starts = rows.withColumn("before", F.lag("value").over(in_order)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("value"))
    )
    first = F.coalesce(F.first("version").over(in_order), F.lit(1))
    return starts.select(
        "sku_id",
        (first + F.row_number().over(in_order) - 1).cast("int").alias("version"),
        *[F.col(f"value.{c}").alias(c) for c in VALUES],
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def sales_with_versions(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact rows with the product version in force on the order day; null columns when there was none.

    A version is in force from the UTC day on which it starts; of several that start on
    one day the last counts.  Each version's days are a range, and ranges of a product do not
    overlap, so no fact row is repeated.
    """
    spark = fact.sparkSession
    last_of_day = versions.withColumn("from_day", utc_date(spark, "valid_from")).groupBy("sku_id", "from_day").agg(
        F.max(F.struct("version", "sku_name", "sku_brand", "category", "list_price")).alias("v")
    )
    # All days of a product are few (one per file at most), so its versions travel as one row.
    ranges = last_of_day.groupBy("sku_id").agg(F.array_sort(F.collect_list(F.struct("from_day", "v"))).alias("ranges"))
    in_force = F.try_element_at(F.filter("ranges", lambda r: r["from_day"] <= F.col("order_date")), F.lit(-1))
    found = fact.join(ranges, "sku_id", "left").withColumn("found", in_force)
    return found.select(
        *fact.columns, *[F.col(f"found.v.{c}").alias(c) for c in ("version", "sku_name", "sku_brand", "category", "list_price")]
    )
