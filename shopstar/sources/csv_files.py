"""CSV exchange files.

Two directions:

* **writing and re-reading** a table as a CSV folder with Spark's own CSV
  source: header row, double quotes doubled inside quoted fields, no
  trimming of outer spaces, multi-line records allowed on read.  An empty
  string cannot be told from a missing value in CSV, so it reads back as
  null.
* **parsing CSV text held in a table**, one whole file per row (for example
  files collected from an export folder).  Each file is parsed on the
  executors by Python's ``csv`` module inside an Arrow-batched UDF, records
  are bound by position to a declared list of string columns, and a file
  with any record of the wrong width is refused whole and reported.
"""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from shopstar.functions.shipping import ship_with_udfs

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\r\n",
}


def string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with a header row and doubled inner quotes."""
    writer = df.write.mode(mode)
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    # Quote every field so outer spaces, separators and line breaks survive any reader.
    writer.option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str] | StructType) -> DataFrame:
    """Read a CSV folder with a header, binding fields by position.

    ``columns`` are names of string columns, or a schema whose types the fields must
    fit.  Empty fields come back as null.
    """
    schema = columns if isinstance(columns, StructType) else string_schema(columns)
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema if isinstance(f.dataType, StringType)}
    return df.withColumns(texts)


# --------------------------------------------------------------------------- CSV text in a column

def parse_csv_text(text: str | None, width: int) -> dict:
    """Parse one CSV file held as text: header skipped, records of ``width`` fields.

    Returns ``{"records": [[...], ...] or None, "bad": [record numbers]}``;
    records are ``None`` when the file is refused.
    """
    if text is None:
        return {"records": None, "bad": [0]}
    csv.field_size_limit(2**31 - 1)
    # Only LF and CRLF end a record: a lone CR is text, which the reader would take for an end.
    mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    reader = csv.reader(io.StringIO(re.sub(r"\r(?!\n)", mark, text), newline=""), delimiter=",", quotechar='"',
                        doublequote=True, skipinitialspace=False, strict=False)
    rows = [[v.replace(mark, "\r") for v in r] for r in reader]
    data = rows[1:]
    bad = [i for i, r in enumerate(data, start=1) if len(r) != width]
    if bad:
        return {"records": None, "bad": bad}
    return {"records": [[v if v != "" else None for v in r] for r in data], "bad": []}


def parse_csv_column(content, columns: list[str]):
    """``struct<records: array<struct<record_no, columns...>>, bad: array<int>>`` of a text column."""
    fields = ", ".join(f"{c}: string" for c in columns)
    out_type = f"struct<records: array<struct<record_no: int, {fields}>>, bad: array<int>>"
    width = len(columns)

    @pandas_udf(out_type)
    def _parse(texts: pd.Series) -> pd.DataFrame:
        recs, bads = [], []
        for t in texts:
            parsed = parse_csv_text(t, width)
            if parsed["records"] is None:
                recs.append([])
            else:
                recs.append([{"record_no": i, **dict(zip(columns, r))}
                             for i, r in enumerate(parsed["records"], start=1)])
            bads.append(parsed["bad"])
        return pd.DataFrame({"records": recs, "bad": bads})

    return _parse.asNondeterministic()(content)


def scan_csv_texts(files: DataFrame, columns: list[str], name_col: str = "file_name",
                   content_col: str = "content") -> tuple[DataFrame, DataFrame]:
    """``(rows, refused)`` from a table of CSV files: parsed records, and refused files."""
    parsed = files.select(name_col, parse_csv_column(F.col(content_col), columns).alias("p")).checkpoint()
    rows = parsed.select(name_col, F.explode("p.records").alias("r")).select(name_col, "r.*")
    refused = parsed.where(F.size("p.bad") > 0).select(name_col, F.col("p.bad").alias("bad_records"))
    return rows, refused


ship_with_udfs(__name__)
