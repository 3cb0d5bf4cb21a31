"""CSV exchange files and order workbooks."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

from shopstar.plans import jobs, workbook
from shopstar.sources.csv_files import parse_csv_text
from shopstar.sources.xlsx import cell_text, read_sheet_cells, sheet_rows

COLS = "sku_id string, sku_name string, sku_brand string, item_id string"


def test_csv_text_parsing_rules():
    # Made-up CSV file contents.
    text = 'sku_id,sku_name,sku_brand,item_id\r\nS1,"a, ""b""",,1\r\nS2," x ","",2\nS3,"multi\nline",c,3'
    assert parse_csv_text(text, 4) == {"records": [["S1", 'a, "b"', None, "1"], ["S2", " x ", None, "2"],
                                                   ["S3", "multi\nline", "c", "3"]], "bad": []}
    refused = parse_csv_text("h1,h2,h3,h4\r\nS1,a,b,c\r\nS2,a,b,c,extra\r\n", 4)
    assert refused == {"records": None, "bad": [2]}


def _xlsx(rows):
    """A minimal workbook with a 'transaction' sheet (shared and inline strings, gaps) and another sheet."""
    shared = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            if v.startswith("inline:"):
                return f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>'
            shared.append(v)
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows, start=1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="product" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="transaction" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_workbook_round_trip(spark):
    header = ["total", "sku_id", "order_id", "customer", "order_date", "sales", "จำนวน", "Returned quantity",
              "ต้นทุนขายหักคูปองและcoin", "ค่าจัดส่งที่ชำระโดยผู้ซื้อ", "extra"]
    # Made-up order rows; the serial 45292.5 is 2024-01-01 12:00.
    content = _xlsx([header,
                     [90.0, "S1", "O1", "inline:ลูกค้า", 45292.5, 100.5, 2.0, 0.0, 80.0, 10.0, "x"],
                     [None, "S2", "O1", "c1", 45292.5, 10.0, 1.5, None, 80.0, 10.0, None]])
    wb = spark.createDataFrame([("w.xlsx", dt.datetime(2024, 1, 2), bytearray(content))],
                               "file_name string, modified_at timestamp, content binary")
    got = [tuple(r) for r in workbook.transaction_rows(wb).orderBy("row_no").collect()]
    assert got == [
        ("w.xlsx", 2, "O1", "ลูกค้า", dt.datetime(2024, 1, 1, 12), "S1", 100.5, 2.0, 0.0, 80.0, 10.0, 90.0),
        ("w.xlsx", 3, "O1", "c1", dt.datetime(2024, 1, 1, 12), "S2", 10.0, 1.5, None, 80.0, 10.0, None),
    ]


def test_products_of_a_workbook_need_every_cell(spark):
    # Made-up product rows; the sheet is read under the name that holds the cells.
    content = _xlsx([["category", "item_id", "brand", "sku_id", "sku_name"],
                     ["c", "1.00000012e+10", "B", "S1", "inline: One "], ["c", 0.5, "NA", 7, "Two"],
                     [None, 3, "B", "S3", "Three"], ["c", 4, "B", "S4", "inline:"], ["c", "text", "B", "S5", "Five"]])
    wb = spark.createDataFrame([("w.xlsx", bytearray(content))], "file_name string, content binary")
    got = [tuple(r) for r in sheet_rows(wb, "transaction", workbook.PRODUCT_COLUMNS, complete=True).orderBy("row_no").collect()]
    assert got == [("w.xlsx", 2, "S1", " One ", "B", "1.00000012e+10"), ("w.xlsx", 3, "7", "Two", "NA", "0.5"),
                   ("w.xlsx", 6, "S5", "Five", "B", "text")]


def test_numbers_become_plain_digits():
    assert [cell_text(Decimal(x)) for x in ("1.00000012e+10", "3.0", "1e-7", "12.50", "-0.5")] == [
        "10000001200", "3", "0.0000001", "12.5", "-0.5"]


def test_workbook_dimension_by_hand(spark, data_root):
    for scale in ("sf0.1", "odd"):
        base = f"{data_root}/{scale}"
        books = sorted(spark.read.parquet(f"{base}/workbooks.parquet").collect(), key=lambda r: (r.modified_at, r.file_name))
        dim = {r.sku_id: tuple(r) for r in spark.read.parquet(f"{base}/sku_dimension.parquet").collect()}
        for book in books:
            cells = dict(read_sheet_cells(bytes(book.content), "product"))
            header = cells.pop(1, {})
            new = []
            for values in cells.values():
                row = {name: cell_text(values.get(i)) for i, name in header.items()}
                texts = [row.get(c) for c in ("sku_id", "sku_name", "brand", "item_id")]
                if all(row.values()) and all(len(t) <= n for t, n in zip(texts, (20, 255, 10, 20))) and texts[0] not in dim:
                    new.append(tuple(texts))
            if len({r[0] for r in new}) == len(new):
                dim |= {r[0]: r for r in new}
        assert sorted(map(tuple, jobs.workbook_dim_sku(spark, base).collect())) == sorted(dim.values())


def test_workbook_jobs_run(spark, sf0001):
    assert jobs.xlsx_sheet_scan(spark, sf0001).count() > 0
    assert jobs.workbook_total_by_order(spark, sf0001).count() > 0


def _records(text):
    """Character-by-character CSV reader used as an independent check."""
    records, field, row, quoted, was_quoted, i = [], [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted, was_quoted = True, True
        elif ch == ",":
            row.append("".join(field))
            field, was_quoted = [], False
        elif ch in "\r\n":
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
            row.append("".join(field))
            records.append(row)
            field, row, was_quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or row or was_quoted:
        row.append("".join(field))
        records.append(row)
    return records
