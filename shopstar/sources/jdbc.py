"""Database tables through Spark's JDBC source and sink.

* :func:`read_query` runs any SELECT on the database and reads the result
  over several connections at once: by numeric bounds on a column, or by a
  list of WHERE predicates (needed for text keys such as ``sku_id``; see
  :func:`hash_bucket_predicates`).
* :func:`append_new_rows` appends a DataFrame to a typed table in batches
  over several connections, after removing rows whose key the table already
  holds, so an append restarted after a failure leaves each row once.
* :func:`create_table_if_absent` issues the table's DDL only when it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8, predicates: list[str] | None = None) -> DataFrame:
    """Read the result of ``query`` in parallel.

    With ``predicates`` each predicate becomes one partition (one connection);
    with ``partition_column`` the range ``[lower, upper]`` is split evenly.
    """
    table = f"({query}) q"
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def hash_bucket_predicates(column_expr: str, buckets: int) -> list[str]:
    """WHERE clauses splitting rows into ``buckets`` disjoint groups by a numeric expression.

    ``column_expr`` is a database expression that yields a non-negative
    integer per row (for example a hash or length of a text key); every row
    falls in exactly one bucket.
    """
    return [f"MOD({column_expr}, {buckets}) = {b}" for b in range(buckets)]


def create_table_if_absent(spark: SparkSession, url: str, table: str, ddl_columns: str,
                           properties: dict[str, str]) -> None:
    """Create ``table`` with the given column DDL when it does not exist yet."""
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=properties).schema
        return
    except Exception:
        pass
    empty = spark.createDataFrame([], ", ".join(c.strip() for c in _spark_types(ddl_columns)))
    (empty.write.mode("append").option("createTableColumnTypes", ddl_columns)
     .jdbc(url, table, properties=properties))


def _spark_types(ddl_columns: str) -> list[str]:
    mapping = {"varchar": "string", "int": "int", "smallint": "smallint", "date": "date", "float": "double"}
    out = []
    for col in ddl_columns.split(","):
        name, typ = col.strip().split(None, 1)
        base = typ.split("(")[0].strip().lower()
        out.append(f"{name} {mapping.get(base, 'string')}")
    return out


def append_new_rows(spark: SparkSession, df: DataFrame, url: str, table: str, key: list[str],
                    properties: dict[str, str], batch_size: int = 10_000, connections: int = 8,
                    read_predicates: list[str] | None = None) -> int:
    """Append rows of ``df`` whose ``key`` is not yet in ``table``; returns rows appended."""
    existing = read_query(spark, url, f"SELECT {', '.join(key)} FROM {table}", properties,
                          predicates=read_predicates)
    fresh = df.join(existing, key, "left_anti").checkpoint()
    n = fresh.count()
    if n:
        (fresh.repartition(connections).write.mode("append").option("batchsize", batch_size)
         .jdbc(url, table, properties=properties))
    return n
