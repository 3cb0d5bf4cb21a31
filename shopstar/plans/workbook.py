"""Order workbooks as the export rows the sales load expects.

The ``transaction`` sheet's columns are found by their header text (the
shop's own headers, Thai included) and renamed to the export columns; the
workbook's file time stands in for the export time.  Quantities arrive as
spreadsheet numbers, so rows whose quantity or returned quantity is not a
whole number are quarantined with the other validation failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.xlsx import sheet_rows

TRANSACTION_SHEET = "transaction"
# Export column -> (sheet header, cell kind).
TRANSACTION_COLUMNS = {
    "order_id": ("order_id", "text"),
    "customer": ("customer", "text"),
    "order_date": ("order_date", "serial_date"),
    "sku_id": ("sku_id", "text"),
    "sales": ("sales", "number"),
    "quantity": ("จำนวน", "number"),
    "returned_quantity": ("Returned quantity", "number"),
    "net_sales": ("ต้นทุนขายหักคูปองและcoin", "number"),
    "shipping_fee": ("ค่าจัดส่งที่ชำระโดยผู้ซื้อ", "number"),
    "total": ("total", "number"),
}

PRODUCT_SHEET = "product"
PRODUCT_COLUMNS = {c: (c, "text") for c in ("sku_id", "sku_name", "brand", "item_id")}


def whole_number_checks() -> dict:
    """Extra validation for spreadsheet quantities: they must be whole numbers."""
    return {
        "not_whole:quantity": F.col("quantity") != F.floor("quantity"),
        "not_whole:returned_quantity": F.col("returned_quantity") != F.floor("returned_quantity"),
    }


def transaction_rows(workbooks: DataFrame) -> DataFrame:
    return sheet_rows(workbooks, TRANSACTION_SHEET, TRANSACTION_COLUMNS)


def as_product_rows(workbooks: DataFrame) -> DataFrame:
    """Rows of the ``product`` sheets without a blank cell, with the workbook's file time as export time."""
    times = workbooks.select("file_name", F.col("modified_at").alias("exported_at"))
    return sheet_rows(workbooks, PRODUCT_SHEET, PRODUCT_COLUMNS, complete=True).join(times, "file_name")


def as_export_rows(workbooks: DataFrame) -> DataFrame:
    """Transaction rows with ``exported_at`` taken from the workbook's file time."""
    times = workbooks.select("file_name", F.col("modified_at").alias("exported_at"))
    return transaction_rows(workbooks).join(times, "file_name")
