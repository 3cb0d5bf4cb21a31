"""Insert-only dimensions: calendar and products.

Both dimensions only ever gain rows: a key already present is never updated,
even when the source renames it.

Calendar: one row per day from 1 January of a year to 31 December of the
next, generated with ``sequence``/``explode`` (no driver-side loop).

Products: each product sheet file is one load run, applied in export order.
A run drops rows with any blank cell, sets aside rows that break the column
lengths, and appends the rows whose SKU is new -- unless some new SKU occurs
twice in the run, in which case the whole run adds nothing.  Runs depend on
each other only through which earlier runs succeeded, so the per-row work
is done set-wise in a few Spark passes, and only run-level outcomes (one
boolean per file) are decided in order on the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions.dates import month_name, weekday_name
from shopstar.session import checkpoint_root

DATE_COLUMNS = ["date_id", "date_year", "date_month", "date_monthname", "date_day", "date_dayname"]
SKU_COLUMNS = ["sku_id", "sku_name", "sku_brand", "item_id"]

# Product sheet cells that must all be filled for a row to load, in report order.
SHEET_REQUIRED = ["sku_id", "sku_name", "brand", "item_id", "category", "list_price"]
# Column length limits of the product dimension (characters), in report order.
SHEET_MAX_LENGTHS = {"sku_id": 20, "sku_name": 255, "brand": 10, "item_id": 20}


# --------------------------------------------------------------------------- calendar

def calendar_bounds(year: int | None = None) -> tuple[dt.date, dt.date]:
    """1 January of ``year`` (default: the current year) to 31 December of the next year."""
    year = dt.date.today().year if year is None else year
    return dt.date(year, 1, 1), dt.date(year + 1, 12, 31)


def calendar(spark: SparkSession, year: int | None = None,
             start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Every day from ``start`` to ``end`` (both included) with its calendar attributes.

    Without explicit bounds the range is :func:`calendar_bounds` of ``year``.
    """
    if start is None or end is None:
        start, end = calendar_bounds(year)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_id"))
    return calendar_attributes(days)


def calendar_attributes(days: DataFrame) -> DataFrame:
    d = F.col("date_id")
    return days.select(
        d,
        F.year(d).alias("date_year"),
        F.month(d).alias("date_month"),
        month_name(d).alias("date_monthname"),
        F.dayofmonth(d).alias("date_day"),
        weekday_name(d).alias("date_dayname"),
    )


def new_days(existing: DataFrame, days: DataFrame) -> DataFrame:
    """Calendar rows whose ``date_id`` is absent from the existing dimension."""
    return days.join(existing.select("date_id"), "date_id", "left_anti")


# --------------------------------------------------------------------------- products

def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def incomplete_products(sheet: DataFrame) -> DataFrame:
    """Sheet rows with a blank in any required cell, listing the blank columns."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in SHEET_REQUIRED]), lambda x: x.isNotNull()
    )
    return (
        sheet.where(_any([F.col(c).isNull() for c in SHEET_REQUIRED]))
        .select("file_name", "row_no", "sku_id", missing.alias("missing"))
    )


def complete_products(sheet: DataFrame) -> DataFrame:
    """Rows with every required cell filled; columns that the sheet does not bring are not checked."""
    return sheet.where(~_any([F.col(c).isNull() for c in SHEET_REQUIRED if c in sheet.columns]))


def overlong_products(sheet: DataFrame) -> DataFrame:
    """Complete sheet rows breaking a column length, with ``too_long:C`` reasons."""
    reasons = F.filter(
        F.array(*[F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in SHEET_MAX_LENGTHS.items()]),
        lambda x: x.isNotNull(),
    )
    return (
        complete_products(sheet)
        .select("file_name", "row_no", "sku_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def loadable_products(sheet: DataFrame) -> DataFrame:
    """Complete rows within every length limit: the rows a run may load."""
    fits = [F.char_length(c) <= n for c, n in SHEET_MAX_LENGTHS.items()]
    return complete_products(sheet).where(reduce(lambda a, b: a & b, fits))


def product_runs(sheet: DataFrame) -> DataFrame:
    """One row per product file with its run number (export time, then name)."""
    files = sheet.groupBy("file_name").agg(F.min("exported_at").alias("exported_at"))
    # One row per file: the global ordering touches only this small table.
    order = Window.orderBy("exported_at", "file_name")
    return files.select("file_name", "exported_at", F.row_number().over(order).alias("run"))


class SkuLoad:
    """Outcome of applying every product file, in order, to a product dimension.

    Attributes (all DataFrames, except ``failed_runs``):

    * ``rows``         -- loadable sheet rows tagged with their ``run``
    * ``new_rows``     -- rows appended, one per new SKU, from its first successful run
    * ``dimension``    -- the dimension after the last run
    * ``duplicates``   -- new keys repeated within a run: ``file_name, sku_id, copies``
    * ``failed_runs``  -- run numbers that added nothing
    """

    def __init__(self, sheet: DataFrame, existing: DataFrame):
        checkpoint_root(sheet.sparkSession)
        existing = existing.select(*SKU_COLUMNS)
        runs = product_runs(sheet)
        rows = (
            loadable_products(sheet)
            .join(runs.select("file_name", "run"), "file_name")
            .select("run", "file_name", "sku_id", "sku_name", F.col("brand").alias("sku_brand"), "item_id")
        )
        known = existing.select("sku_id").distinct()
        candidates = rows.join(known, "sku_id", "left_anti")
        # Keys repeated within one run that were not in the starting dimension.
        repeated = (
            candidates.groupBy("run", "file_name", "sku_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
        )
        # Runs (earlier than the repeat) that also carry the key and could have added it.
        carriers = candidates.select("sku_id", F.col("run").alias("earlier_run")).distinct()
        earlier = F.when(F.col("earlier_run") < F.col("run"), F.col("earlier_run"))
        blockers = (
            repeated.join(carriers, "sku_id")
            .groupBy("run", "file_name", "sku_id", "copies")
            .agg(F.collect_set(earlier).alias("earlier_runs"))
            .checkpoint()
        )
        failed = self._failed_runs(blockers)
        self.failed_runs = failed
        failed_arr = _int_array(failed)
        self.duplicates = blockers.where(
            F.size(F.array_except(F.col("earlier_runs"), failed_arr)) == 0
        ).select("file_name", "sku_id", F.col("copies").cast("long").alias("copies"))
        ok_rows = candidates.where(~F.array_contains(failed_arr, F.col("run")))
        first = ok_rows.groupBy("sku_id").agg(
            F.min(F.struct("run", "sku_name", "sku_brand", "item_id")).alias("w")
        )
        self.rows = rows
        self.new_rows = first.select("sku_id", "w.sku_name", "w.sku_brand", "w.item_id")
        self.dimension = existing.unionByName(self.new_rows)

    @staticmethod
    def _failed_runs(blockers: DataFrame) -> list[int]:
        """The runs that add nothing: one of their repeated keys was added by no earlier run.

        Each round settles every run that hangs on settled ones alone, so there are as
        many rounds as failures that follow from each other, not as many as files.  Only
        run numbers reach the driver.
        """
        failed: list[int] = []
        open_runs = [r["run"] for r in blockers.select("run").distinct().collect()]
        while open_runs:
            added = F.size(F.array_except("earlier_runs", _int_array(failed + open_runs))) > 0
            still_new = F.size(F.array_except("earlier_runs", _int_array(failed))) == 0
            fates = blockers.where(F.col("run").isin(open_runs)).groupBy("run").agg(
                F.max(still_new).alias("fails"), F.min(added).alias("succeeds")
            ).collect()
            settled = [r["run"] for r in fates if r["fails"] or r["succeeds"]]
            failed += [r["run"] for r in fates if r["fails"]]
            open_runs = [r for r in open_runs if r not in settled]
        return sorted(failed)


def _int_array(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<int>")


def latest_sheet_values(sheet: DataFrame) -> DataFrame:
    """Per SKU, the values of its latest loadable sheet row (export time, file, row)."""
    w = F.max(F.struct("exported_at", "file_name", "row_no", "sku_name", "brand", "item_id")).alias("w")
    return loadable_products(sheet).groupBy("sku_id").agg(w).select(
        "sku_id", "w.sku_name", F.col("w.brand").alias("sku_brand"), "w.item_id"
    )


def sku_changes(dimension: DataFrame, latest: DataFrame) -> DataFrame:
    """Per SKU in both, one row per column whose dimension and sheet values differ."""
    j = dimension.alias("d").join(latest.alias("s"), "sku_id")
    parts = [
        j.where(~F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}"))).select(
            "sku_id",
            F.lit(c).alias("column_name"),
            F.col(f"d.{c}").alias("dimension_value"),
            F.col(f"s.{c}").alias("sheet_value"),
        )
        for c in ("sku_name", "sku_brand", "item_id")
    ]
    return reduce(DataFrame.unionByName, parts)
