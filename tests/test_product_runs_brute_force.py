"""The product dimension load against a file-by-file replay in plain Python."""

import os

import duckdb
import pytest

from shopstar.plans import jobs

REQUIRED = ["sku_id", "sku_name", "brand", "item_id", "category", "list_price"]
LIMITS = {"sku_id": 20, "sku_name": 255, "brand": 10, "item_id": 20}


def replay(base):
    con = duckdb.connect()
    sheet = con.execute(f"SELECT * FROM '{base}/product_sheet.parquet'").fetchdf()
    dim = {r.sku_id: (r.sku_id, r.sku_name, r.sku_brand, r.item_id)
           for r in con.execute(f"SELECT * FROM '{base}/sku_dimension.parquet'").fetchdf().itertuples()}
    files = sheet.groupby("file_name")["exported_at"].min().reset_index()
    files = files.sort_values(["exported_at", "file_name"])
    dups = {}
    for name in files["file_name"]:
        run = sheet[sheet["file_name"] == name]
        run = run[run[REQUIRED].notna().all(axis=1)]
        run = run[[all(len(getattr(r, c)) <= n for c, n in LIMITS.items()) for r in run.itertuples()]]
        new = run[~run["sku_id"].isin(list(dim))]
        counts = new["sku_id"].value_counts()
        repeated = counts[counts > 1]
        for sku, c in repeated.items():
            dups[(name, sku)] = int(c)
        if len(repeated) == 0:
            for r in new.itertuples():
                dim[r.sku_id] = (r.sku_id, r.sku_name, r.brand, r.item_id)
    return sheet, dim, dups


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimension_and_duplicates(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    sheet, dim, dups = replay(base)
    got = {r.sku_id: tuple(r) for r in jobs.load_dim_sku(spark, base).collect()}
    assert got == dim
    got_dups = {(r.file_name, r.sku_id): r.copies for r in jobs.duplicate_new_sku_keys(spark, base).collect()}
    assert got_dups == dups
    preview = [r.sku_id for r in jobs.export_preview(spark, base).collect()]
    assert preview == sorted(dim, key=lambda s: s.encode("utf-8"))[:5]
    audit = jobs.warehouse_load_audit(spark, base).first()
    assert (audit.table_name, audit.row_count, audit.column_count) == ("dim_sku", len(dim), 4)
    exported = {r.sku_id: tuple(r) for r in jobs.export_dim_sku_to_warehouse(spark, base).collect()}
    assert exported == {k: tuple(None if v == "" else v for v in row) for k, row in dim.items()}


def test_changes_report(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    sheet, dim, _ = replay(base)
    ok = sheet[sheet[REQUIRED].notna().all(axis=1)]
    ok = ok[[all(len(getattr(r, c)) <= n for c, n in LIMITS.items()) for r in ok.itertuples()]]
    latest = ok.sort_values(["exported_at", "file_name", "row_no"]).groupby("sku_id").tail(1)
    want = set()
    for r in latest.itertuples():
        if r.sku_id in dim:
            d = dim[r.sku_id]
            for col, dv, sv in (("sku_name", d[1], r.sku_name), ("sku_brand", d[2], r.brand),
                                ("item_id", d[3], r.item_id)):
                if dv != sv:
                    want.add((r.sku_id, col, dv, sv))
    got = {tuple(r) for r in jobs.sku_changes_report(spark, base).collect()}
    assert got == want


def test_unmatched_skus(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    _, dim, _ = replay(base)
    want = {}
    for r in jobs.lines(spark, base).where("total > 0").collect():
        if r.sku_id not in dim:
            n, u, g = want.get(r.sku_id, (0, 0, 0))
            want[r.sku_id] = (n + 1, u + r.quantity, g + r.sales)
    got = {r.sku_id: (r.lines, r.units, r.gross_sales) for r in jobs.unmatched_skus(spark, base).collect()}
    assert got == want
