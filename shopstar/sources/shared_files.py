"""Small files and folders on the storage that the executors share.

Paths may be of any kind that Spark can open (local, ``hdfs://``, ``s3a://``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, sorted; none if it does not exist."""
    store, where = _open(spark, folder)
    if not store.exists(where):
        return []
    return sorted(found.getPath().getName() for found in store.listStatus(where))


def read_text(spark: SparkSession, path: str) -> str:
    store, where = _open(spark, path)
    stream = store.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears under its name only once it is complete."""
    store, where = _open(spark, path)
    _, unfinished = _open(spark, f"{path}.unfinished")
    stream = store.create(unfinished, False)
    stream.write(text.encode("utf-8"))
    stream.close()
    if not store.rename(unfinished, where):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made itself."""
    store, where = _open(spark, folder)
    store.delete(where, True)
