"""Where the mart's tables live and how they change.

A mart is a folder of Parquet tables.  A table is a list of folders, named by the
newest manifest, a small file that lists every table's folders and columns.  A change
writes its rows to new folders and then adds one manifest that names them, so

* several tables change together or not at all, and readers never see half a change;
* a run stopped before its manifest leaves every stored row where it was, and its
  leftovers are never taken for a table's rows.

A table may be kept in parts, for instance one a day: a change then replaces only the
parts that it touches.  One writer at a time is assumed.  Superseded folders stay until
the storage's own clean-up removes them; staging data goes when its run ends.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstar.sources.shared_files import names_in, read_text, remove_folder, write_text

MANIFESTS = "_manifests"
#: Column that tells which part of a table kept in parts a row belongs to.
PART = "mart_part"


class Staging:
    """Intermediate tables of one run, written once and read as often as needed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def hold(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass
class WrittenParts:
    """Parts of a table that are written but no reader's yet; ``rows`` reads them."""

    folder: str
    rows: DataFrame


class Mart:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ reading

    def tables(self) -> dict[str, dict]:
        """Every table's ``columns`` and ``folders`` (part -> folder), by the newest manifest."""
        manifests = [n for n in names_in(self.spark, self.path(MANIFESTS)) if n.endswith(".json")]
        return json.loads(read_text(self.spark, self.path(f"{MANIFESTS}/{manifests[-1]}"))) if manifests else {}

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The table's rows, or only those of the given ``parts``; parts it lacks have none."""
        table = self.tables()[name]
        folders = table["folders"]
        chosen = list(folders.values()) if parts is None else [folders[p] for p in parts if p in folders]
        schema = StructType.fromJson(table["columns"])
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    # ------------------------------------------------------------ changing

    def write_parts(self, name: str, df: DataFrame, dealt: bool = False) -> WrittenParts:
        """Write rows with a column ``PART`` once, to be read now and handed to :meth:`commit` later.

        Large parts are dealt to several tasks, unless the rows are ``dealt`` out by part already.
        """
        folder = self.path(f"{name}/{uuid.uuid4().hex[:12]}")
        (df if dealt else df.hint("rebalance", PART)).write.partitionBy(PART).parquet(folder)
        return WrittenParts(folder, self.spark.read.schema(df.drop(PART).schema).parquet(folder).drop(PART))

    def commit(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
               replace_parts: dict[str, DataFrame | WrittenParts] | None = None, drop_parts: dict[str, list[str]] | None = None) -> None:
        """Change several tables at once.

        ``replace`` gives tables all their rows, ``append`` adds rows, and ``replace_parts``
        replaces the parts named in the rows' column ``PART``, leaving the other parts as
        they are; such rows may be written already (:meth:`write_parts`).  ``drop_parts``
        names parts that go unless such rows bring them back.
        Tables that do not exist yet are created.
        """
        tables = self.tables()
        version = uuid.uuid4().hex[:12]

        def written(name: str, df: DataFrame) -> str:
            folder = self.path(f"{name}/{version}")
            df.write.parquet(folder)
            return folder

        def columns(df: DataFrame) -> dict:
            return df.schema.jsonValue()

        for name, df in (replace or {}).items():
            tables[name] = {"columns": columns(df), "folders": {version: written(name, df)}}
        for name, df in (append or {}).items():
            table = tables.setdefault(name, {"columns": columns(df), "folders": {}})
            table["folders"][version] = written(name, df)
        for name, parts in (drop_parts or {}).items():
            for part in parts:
                tables[name]["folders"].pop(part, None)
        for name, given in (replace_parts or {}).items():
            parts = given if isinstance(given, WrittenParts) else self.write_parts(name, given)
            table = tables.setdefault(name, {"columns": columns(parts.rows), "folders": {}})
            folder = parts.folder
            found = [n for n in names_in(self.spark, folder) if n.startswith(f"{PART}=")]
            table["folders"].update({n.removeprefix(f"{PART}="): f"{folder}/{n}" for n in found})
        write_text(self.spark, self.path(f"{MANIFESTS}/{time.time_ns():020d}-{version}.json"), json.dumps(tables))

    def publish_together(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace all rows of several tables at once, and return what readers now see."""
        self.commit(replace=tables)
        return {name: self.read(name) for name in tables}

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        return self.publish_together({name: df})[name]

    def create_if_absent(self, name: str, initial: DataFrame) -> DataFrame:
        """Create table ``name`` from ``initial`` on first use; keep it otherwise."""
        return self.read(name) if self.exists(name) else self.overwrite(initial, name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        self.commit(append={name: df})
        return self.read(name)

    @contextmanager
    def staging(self) -> Iterator[Staging]:
        """A place for one run's intermediate tables, which is removed when the run ends."""
        folder = self.path(f"_staging/{uuid.uuid4().hex[:12]}")
        try:
            yield Staging(self.spark, folder)
        finally:
            remove_folder(self.spark, folder)


def count_rows(df: DataFrame) -> int:
    return int(df.select(F.count(F.lit(1))).first()[0])
