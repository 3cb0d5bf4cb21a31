"""Key checks for the star schema.

Parquet tables cannot declare keys, so the checks run before a write:

* primary key: null key columns, or a key held by more than one row;
* foreign key: fact rows whose key has no dimension row (orphans);
* the per-column insert guard of the original loader, kept as an operator.

Each check returns a DataFrame of violations; an empty result means pass.
Dimension joins are left as plain joins: AQE broadcasts a dimension when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join otherwise, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys that are null in some column or held by more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) | any_null)
    )


def with_orphan_flags(fact: DataFrame, checks: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """The fact with a boolean for each foreign key: whether its dimension lacks the row's value.

    ``checks`` maps a flag name to ``(dimension, fact_column, dim_column)``.
    """
    out = fact
    for flag, (dim, fact_col, dim_col) in checks.items():
        keys = dim.select(F.col(dim_col).alias(f"__k_{flag}")).distinct()
        keys = keys.withColumn(f"__hit_{flag}", F.lit(True))
        out = out.join(keys, out[fact_col] == keys[f"__k_{flag}"], "left").drop(f"__k_{flag}")
        out = out.withColumn(flag, F.col(f"__hit_{flag}").isNull()).drop(f"__hit_{flag}")
    return out


def any_of(flags: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f) for f in flags])


def orphans(fact: DataFrame, checks: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Fact rows failing at least one foreign key, with a boolean for each of them."""
    return with_orphan_flags(fact, checks).where(any_of(list(checks)))


def per_column_guard(batch: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Keep batch rows whose value in **each** column is separately unseen in the target.

    This reproduces a ``a NOT IN (...) AND b NOT IN (...)`` insert guard: a
    new order from a known customer is dropped.  Each column is one anti join
    against that column's distinct values.
    """
    out = batch
    for c in columns:
        seen = target.select(c).where(F.col(c).isNotNull()).distinct()
        out = out.join(seen, c, "left_anti")
    return out


def insert_new_keys(batch: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target`` (insert-only load)."""
    return batch.join(target.select(*key).distinct(), key, "left_anti")
