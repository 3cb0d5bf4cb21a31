"""Parquet tables: reading inputs, writing and re-reading outputs.

Inputs live in one folder, one ``<name>.parquet`` per table.  Reads go
through ``spark.read.parquet`` so projections and filters written later in
the plan reach the scan (column pruning and pushed filters).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path`` (``overwrite`` or ``append``)."""
    df.write.mode(mode).parquet(path)


def try_read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Open the table at ``path``, or return None when nothing has been written there."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a table of format ``fmt`` has been written at ``path``."""
    return try_read(spark, path, fmt) is not None
