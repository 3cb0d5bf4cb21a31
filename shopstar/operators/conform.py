"""Typing, validation and de-duplication of raw order-export rows.

Order exports arrive as weekly workbook rows.  The same order line recurs in
later exports (often with a larger returned quantity), whole files are
sometimes loaded twice, and any cell may be blank.  This module

* checks each row against the line table's declared types
  (``varchar(20/255)``, ``SMALLINT``, non-null measures),
* lists failing rows with their reasons (the quarantine), and
* keeps, for every line key, the latest valid copy (the conformed lines).

The latest copy is chosen with a ``max(struct(...))`` aggregate over rows that were
dealt out by line key first.  Few lines have many copies, so combining them before the
shuffle would save little, and to do so a task must sort all rows of its piece of the
input, which for well compressed files is far more than its memory holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.numeric import to_int

# Columns of an export row that must be filled, in the order the checks report them.
REQUIRED_COLUMNS = [
    "order_id", "customer", "order_date", "sku_id", "sales", "quantity",
    "returned_quantity", "net_sales", "shipping_fee", "total",
]
# Maximum text lengths of the line table (characters).
MAX_LENGTHS = {"order_id": 20, "customer": 255, "sku_id": 20}
# Columns stored as SMALLINT.
SMALLINT_COLUMNS = ["quantity", "returned_quantity"]
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
# Columns rounded and stored as INT.
INT_COLUMNS = ["sales", "net_sales", "shipping_fee", "total"]

LINE_KEY = ["order_id", "customer_id", "order_date", "sku_id"]
ORDER_KEY = ["order_id", "customer_id", "order_date"]
MEASURES = ["sales", "quantity", "return_q", "net_sales", "shipping_fee", "total"]
LINE_COLUMNS = LINE_KEY + MEASURES


def _fits_int(amount: str) -> Column:
    """The rounded amount fits the INT columns of the mart."""
    return F.col(amount).between(-(2.0**31), 2.0**31 - 1)


def failed_checks(extra: dict[str, Column] | None = None) -> Column:
    """Sorted array of the checks a raw export row fails (empty when valid)."""
    checks: list[Column] = []
    for c in REQUIRED_COLUMNS:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    for c, n in MAX_LENGTHS.items():
        checks.append(F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")))
    for c in SMALLINT_COLUMNS:
        checks.append(
            F.when(~F.col(c).between(SMALLINT_MIN, SMALLINT_MAX), F.lit(f"out_of_range:{c}"))
        )
    for c in INT_COLUMNS:
        checks.append(F.when(~_fits_int(c), F.lit(f"out_of_range:{c}")))
    for name, bad in (extra or {}).items():
        checks.append(F.when(bad, F.lit(name)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def is_valid(extra: dict[str, Column] | None = None) -> Column:
    """Boolean column: the row passes every check."""
    conds = [F.col(c).isNotNull() for c in REQUIRED_COLUMNS]
    conds += [F.char_length(c) <= n for c, n in MAX_LENGTHS.items()]
    conds += [F.col(c).between(SMALLINT_MIN, SMALLINT_MAX) for c in SMALLINT_COLUMNS]
    conds += [_fits_int(c) for c in INT_COLUMNS]
    conds += [~bad for bad in (extra or {}).values()]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def quarantine(rows: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per failing ``(file_name, row_no)`` with its sorted ``reasons``.

    Rows sharing ``(file_name, row_no)`` are copies of one sheet row, so they
    collapse to a single report row.  Reasons are worked out for failing rows only.
    """
    return (
        rows.where(~is_valid(extra))
        .select("file_name", "row_no", failed_checks(extra).alias("reasons"))
        .where(F.size("reasons") > 0)
        .groupBy("file_name", "row_no")
        .agg(F.min("reasons").alias("reasons"))
    )


def typed_lines(rows: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Valid rows mapped to the line table's names and types, with provenance.

    Output: the line columns plus ``exported_at``, ``source_file`` and
    ``source_row`` (one row per valid input row, copies included).
    """
    return rows.where(is_valid(extra)).select(
        F.col("order_id"),
        F.col("customer").alias("customer_id"),
        F.to_date("order_date").alias("order_date"),
        F.col("sku_id"),
        to_int("sales").alias("sales"),
        F.col("quantity").cast("smallint").alias("quantity"),
        F.col("returned_quantity").cast("smallint").alias("return_q"),
        to_int("net_sales").alias("net_sales"),
        to_int("shipping_fee").alias("shipping_fee"),
        to_int("total").alias("total"),
        F.col("exported_at"),
        F.col("file_name").alias("source_file"),
        F.col("row_no").cast("int").alias("source_row"),
    )


def latest_copy(typed: DataFrame, key: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Keep, per line key, the copy with the latest (exported_at, file, row).

    Rows are dealt out to tasks by the whole key, or only by its columns ``by``.
    """
    key = key or LINE_KEY
    payload = [c for c in typed.columns if c not in key and c not in ("exported_at", "source_file", "source_row")]
    winner = F.max(
        F.struct(
            F.col("exported_at"), F.col("source_file"), F.col("source_row"), *[F.col(c) for c in payload]
        )
    ).alias("w")
    return typed.repartition(*(by or key)).groupBy(*key).agg(winner).select(
        *key, *[F.col(f"w.{c}").alias(c) for c in payload],
        F.col("w.source_file").alias("source_file"), F.col("w.source_row").alias("source_row"),
        F.col("w.exported_at").alias("exported_at"),
    )


# Text columns of the line key.
TEXT_KEY_COLUMNS = ["order_id", "customer_id", "sku_id"]


def conformed_lines(rows: DataFrame, extra: dict[str, Column] | None = None,
                    collation: str | None = None) -> DataFrame:
    """The conformed line set: latest valid copy of each order line.

    Keys compare exactly by default.  ``collation`` (for example
    ``"UNICODE_CI_AI"``) makes the text key columns compare under that
    collation instead, as a database with a case- and accent-insensitive
    default collation would; dimensions joined to the result then need the
    same collation on their keys.
    Columns: line key, measures, ``source_file``, ``source_row``.
    """
    typed = typed_lines(rows, extra)
    if collation:
        typed = typed.select(*[F.collate(c, collation).alias(c) if c in TEXT_KEY_COLUMNS else F.col(c)
                               for c in typed.columns])
    latest = latest_copy(typed)
    return latest.select(*LINE_COLUMNS, "source_file", "source_row")


def valid_rows_keyed(rows: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Valid rows with the line key, provenance and the unrounded measures as ``raw_<column>``."""
    raw = ["sales", "quantity", "returned_quantity", "net_sales", "shipping_fee", "total"]
    return rows.where(is_valid(extra)).select(
        F.col("order_id"),
        F.col("customer").alias("customer_id"),
        F.to_date("order_date").alias("order_date"),
        F.col("sku_id"),
        F.col("exported_at"),
        F.col("file_name").alias("source_file"),
        F.col("row_no").cast("int").alias("source_row"),
        *[F.col(c).alias(f"raw_{c}") for c in raw],
    )
