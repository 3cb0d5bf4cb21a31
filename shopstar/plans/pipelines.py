"""End-to-end loads of the sales mart.

Each load takes input DataFrames and a :class:`~shopstar.plans.mart.Mart`,
runs its checks before writing, and returns what it wrote.  Nothing here
collects table data to the driver: only counts and run-level outcomes are
brought back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.dates import utc_date, utc_instant
from shopstar.operators import changes, conform, dimensions, facts, integrity, posts, versions
from shopstar.operators.conform import LINE_KEY, ORDER_KEY
from shopstar.plans.mart import Mart, count_rows


class CheckFailed(RuntimeError):
    """Raised when key checks fail and nothing was published."""


@dataclass
class LoadResult:
    table: DataFrame
    published: bool
    violations: dict[str, DataFrame] = field(default_factory=dict)


# --------------------------------------------------------------------------- staging

def stage_order_lines(mart: Mart, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write conformed lines (``staging_lines``) and rejects (``staging_rejects``)."""
    written = mart.publish_together(
        {"staging_lines": conform.conformed_lines(rows), "staging_rejects": conform.quarantine(rows)}
    )
    return written["staging_lines"], written["staging_rejects"]


# --------------------------------------------------------------------------- dimensions

def _check_unique(name: str, df: DataFrame, key: list[str]) -> None:
    if integrity.primary_key_violations(df, key).limit(1).count() > 0:
        raise CheckFailed(f"{name}: primary key would break; nothing changed")


def load_dim_date(spark: SparkSession, mart: Mart, existing: DataFrame, year: int) -> DataFrame:
    """Create ``dim_date`` from ``existing`` if absent, then append unseen days of the calendar."""
    table = mart.create_if_absent("dim_date", existing.select(*dimensions.DATE_COLUMNS))
    with mart.staging() as staging:
        added = staging.hold(dimensions.new_days(table, dimensions.calendar(spark, year)))
        _check_unique("dim_date", table.unionByName(added), ["date_id"])
        if count_rows(added):
            mart.append(added, "dim_date")
    return mart.read("dim_date")


#: Product files that the dimension has applied.
SKU_LOG = "dim_sku_loads"


def _pending(mart: Mart, sheet: DataFrame, log: str) -> DataFrame:
    """Rows of files that the table's log does not list."""
    return sheet.join(mart.read(log), "file_name", "left_anti") if mart.exists(log) else sheet


def load_dim_sku(mart: Mart, sheet: DataFrame, existing: DataFrame) -> tuple[DataFrame, dimensions.SkuLoad]:
    """Create ``dim_sku`` if absent, quarantine overlong rows, append unseen SKUs run by run.

    Product files applied by an earlier load are skipped, so a rerun adds nothing.  New
    rows, the files' log and the quarantine appear together.
    """
    current = mart.create_if_absent("dim_sku", existing.select(*dimensions.SKU_COLUMNS))
    with mart.staging() as staging:
        pending = _pending(mart, sheet, SKU_LOG)
        load = dimensions.SkuLoad(pending, current)
        added = staging.hold(load.new_rows)
        _check_unique("dim_sku", current.unionByName(added), ["sku_id"])
        mart.commit(
            replace={"dim_sku_rejects": dimensions.overlong_products(sheet)},
            append={"dim_sku": added, SKU_LOG: pending.select("file_name").distinct()},
        )
    return mart.read("dim_sku"), load


def load_dim_sku_history(mart: Mart, sheet: DataFrame) -> DataFrame:
    """Bring the stored product versions up to date with product files not applied before.

    A file closes the open version of each SKU that it changes and opens the next.  Closed
    versions are only ever added to; the open ones are kept apart and replaced.  Files
    must come in export order: one exported before a file already applied is refused.
    """
    log = "dim_sku_history_loads"
    pending = _pending(mart, sheet, log)
    files = pending.groupBy("file_name").agg(F.min("exported_at").alias("exported_at"))
    if mart.exists(log):
        newest = mart.read(log).agg(F.max("exported_at")).first()[0]
        if newest and files.where(F.col("exported_at") < F.lit(newest)).limit(1).count():
            raise CheckFailed("dim_sku_history: a product file older than those applied; nothing changed")
    empty = versions.product_versions(sheet.limit(0))
    open_now = mart.create_if_absent("dim_sku_open_versions", empty)
    with mart.staging() as staging:
        merged = staging.hold(versions.product_versions(pending, open_now))
        still_open = F.col("valid_to").isNull()
        mart.commit(
            replace={"dim_sku_open_versions": merged.where(still_open)},
            append={"dim_sku_closed_versions": merged.where(~still_open), log: files},
        )
    return mart.read("dim_sku_open_versions").unionByName(mart.read("dim_sku_closed_versions"))


# --------------------------------------------------------------------------- facts

def fact_checks(
    fact: DataFrame, key: list[str], dim_date: DataFrame, dim_sku: DataFrame | None
) -> dict[str, DataFrame]:
    checks = {"missing_date": (dim_date, "order_date", "date_id")}
    if dim_sku is not None:
        checks["missing_sku"] = (dim_sku, "sku_id", "sku_id")
    return {
        "primary_key": integrity.primary_key_violations(fact, key),
        "foreign_key": integrity.orphans(fact, checks),
        "overflow": facts.overflows(fact),
    }


def load_fact(
    mart: Mart, name: str, fact: DataFrame, key: list[str], dim_date: DataFrame, dim_sku: DataFrame | None
) -> LoadResult:
    """Check a fact and overwrite its table only when every check passes."""
    fact = fact.checkpoint()
    checks = fact_checks(fact, key, dim_date, dim_sku)
    # Each check runs once: its result is written beside the table and then inspected.
    written = mart.publish_together({f"{name}_violations_{k}": v for k, v in checks.items()})
    failed = {k: written[f"{name}_violations_{k}"] for k in checks}
    failed = {k: v for k, v in failed.items() if v.limit(1).count() > 0}
    if failed:
        return LoadResult(fact, False, failed)
    mart.publish_together({name: fact})
    return LoadResult(fact, True, {})


def load_sales_by_sku(
    mart: Mart, lines: DataFrame, dim_date: DataFrame, dim_sku: DataFrame, deduct: str = "order"
) -> LoadResult:
    return load_fact(mart, "sales_by_sku", facts.sales_by_sku(lines, deduct), LINE_KEY, dim_date, dim_sku)


def load_total_by_order(mart: Mart, lines: DataFrame, dim_date: DataFrame) -> LoadResult:
    return load_fact(mart, "total_by_order", facts.total_by_order(lines), ORDER_KEY, dim_date, None)


def append_new_facts(mart: Mart, name: str, existing: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Incremental load: append batch rows whose key the fact table lacks; return them.

    The table is created from ``existing`` on first use.  Rows already in the
    table are never changed, and a rerun with the same batch appends nothing.
    """
    table = mart.create_if_absent(name, existing)
    new = integrity.insert_new_keys(batch, table, key).checkpoint()
    if count_rows(new) > 0:
        mart.append(new, name)
    return new


def apply_changes(mart: Mart, name: str, found: DataFrame, key: list[str]) -> DataFrame:
    """Bring a stored copy of a table up to date with a change feed; doing it again alters nothing."""
    return mart.overwrite(changes.changed(mart.read(name), found, key), name)


# --------------------------------------------------------------------------- the whole mart

RUN_LOG = "refresh_runs"
RUN_COLUMNS = "run_quarter date, table_name string, rows_before long, rows_after long, rows_rejected long"
MART_TABLES = ["dim_date", "dim_sku", "sales_by_sku", "total_by_order"]


def refresh(
    spark: SparkSession,
    mart: Mart,
    order_rows: DataFrame,
    product_sheet: DataFrame,
    sku_existing: DataFrame,
    date_existing: DataFrame,
    year: int,
    run_quarter: dt.date | None = None,
) -> DataFrame:
    """Dimensions, then both facts, checked and changed together; returns the run's row counts.

    Fact rows without a day or product in the new dimensions are set aside in
    ``<fact>_rejects`` instead of failing the run, and amounts that a column cannot hold
    are null there and listed in ``<fact>_overflows``.  All tables change in one step at
    the end, so a run stopped at any point has changed nothing and is simply run again.
    Intermediate tables go when the run ends.
    """
    dim_date = mart.create_if_absent("dim_date", date_existing.select(*dimensions.DATE_COLUMNS))
    dim_sku = mart.create_if_absent("dim_sku", sku_existing.select(*dimensions.SKU_COLUMNS))
    with mart.staging() as staging:
        days = staging.hold(dimensions.new_days(dim_date, dimensions.calendar(spark, year)))
        pending = _pending(mart, product_sheet, SKU_LOG)
        skus = staging.hold(dimensions.SkuLoad(pending, dim_sku).new_rows)
        new_dates, new_skus = dim_date.unionByName(days), dim_sku.unionByName(skus)
        lines = staging.hold(conform.conformed_lines(order_rows))

        date_check = {"missing_date": (new_dates, "order_date", "date_id")}
        sku_check = {"missing_sku": (new_skus, "sku_id", "sku_id")}
        built = {
            "sales_by_sku": (facts.sales_by_sku(lines), LINE_KEY, date_check | sku_check),
            "total_by_order": (facts.total_by_order(lines), ORDER_KEY, date_check),
        }
        _check_unique("dim_date", new_dates, ["date_id"])
        _check_unique("dim_sku", new_skus, ["sku_id"])
        replace = {
            "staging_rejects": conform.quarantine(order_rows),
            "dim_sku_rejects": dimensions.overlong_products(product_sheet),
        }
        before = {name: count_rows(mart.read(name)) if mart.exists(name) else 0 for name in MART_TABLES}
        counts = {
            "dim_date": (before["dim_date"] + count_rows(days), 0),
            "dim_sku": (before["dim_sku"] + count_rows(skus), 0),
        }
        for name, (fact, key, checks) in built.items():
            flagged = staging.hold(integrity.with_orphan_flags(fact, checks))
            orphan = integrity.any_of(list(checks))
            kept = flagged.where(~orphan).drop(*checks)
            _check_unique(name, kept, key)
            replace |= {name: kept, f"{name}_rejects": flagged.where(orphan), f"{name}_overflows": facts.overflows(kept)}
            counts[name] = tuple(flagged.agg(F.count_if(~orphan), F.count_if(orphan)).first())
        rows = [(run_quarter, name, before[name], *counts[name]) for name in MART_TABLES]
        summary = spark.createDataFrame(rows, RUN_COLUMNS).coalesce(1)
        mart.commit(
            replace=replace,
            append={"dim_date": days, "dim_sku": skus, SKU_LOG: pending.select("file_name").distinct(), RUN_LOG: summary},
        )
    return summary.select("table_name", F.col("rows_after").alias("rows_written"), "rows_rejected")


def backfill(spark: SparkSession, mart: Mart, order_rows: DataFrame, product_sheet: DataFrame,
             sku_existing: DataFrame, date_existing: DataFrame) -> DataFrame:
    """Build the mart's history: one refresh for every UTC quarter with exports, in order, on one mart.

    Each run sees what had been exported by its quarter's end and starts from the tables
    the last one left.  Finished runs are logged with the tables that they changed, so
    after a stop the backfill goes on where it was, and repeating it changes nothing.
    """
    quarter = F.trunc(utc_date(spark, "exported_at"), "quarter").alias("quarter")
    exported = order_rows.select(quarter).union(product_sheet.select(quarter)).distinct()
    done = set()
    if mart.exists(RUN_LOG):
        done = {r.run_quarter for r in mart.read(RUN_LOG).select("run_quarter").distinct().collect()}
    for start in sorted(r.quarter for r in exported.collect()):  # calendar quarters
        if start not in done:
            following = dt.date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)
            known = F.col("exported_at") < utc_instant(following)
            refresh(spark, mart, order_rows.where(known), product_sheet.where(known), sku_existing, date_existing,
                    start.year, start)
    if not mart.exists(RUN_LOG):
        return spark.createDataFrame([], RUN_COLUMNS)
    return mart.read(RUN_LOG)


# --------------------------------------------------------------------------- posts

def archive_posts(mart: Mart, pages: DataFrame) -> DataFrame:
    """Add captured pages to the lasting archive of posts; pages archived before are skipped."""
    log = "post_archive_pages"
    new = pages.join(mart.read(log), "page_id", "left_anti") if mart.exists(log) else pages
    with mart.staging() as staging:
        found = staging.hold(posts.sightings(new))
        archive = posts.merged_sightings(mart.read("post_archive"), found) if mart.exists("post_archive") else found
        mart.commit(replace={"post_archive": archive}, append={log: new.select("page_id").distinct()})
    return posts.archived_posts(mart.read("post_archive"))
