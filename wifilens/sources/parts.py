"""Day tables made of parts that never change, and one list that says which parts count.

A write adds parts that nobody sees yet.  Publishing a new list then adds, replaces and drops parts of any number of
tables in one step, so readers see the state before or after it, and a run that stops midway changes nothing.  Parts that
are no longer listed stay on disk until the owner of the folder removes them; ``dropped`` names them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = pa.schema({"table_name": pa.string(), "odate": pa.date32(), "part": pa.string(), "rows": pa.int64(), "current": pa.bool_()})


class Part(NamedTuple):
    """One part of one day of a table."""

    table_name: str
    odate: dt.date
    part: str
    rows: int


class PartStore:
    """The tables of one folder.  One writer at a time: of two that publish at once, the second fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schemas: dict[str, str] = {}
        self.parts = self._current()

    def _files(self, pattern: str) -> list[str]:
        """Existing paths below the store's folder that match."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        return [str(f.getPath()) for f in path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path) or []]

    def _current(self) -> list[Part]:
        whole = [int(f.split("/")[-2]) for f in self._files("lists/*/_SUCCESS")]
        if not whole:
            return []
        rows = self.spark.read.parquet(f"{self.root}/lists/{max(whole)}").filter("current").collect()
        return [Part(*row[:4]) for row in rows]

    def write(self, table: str, rows: DataFrame) -> list[Part]:
        """Store rows with an ``odate`` as new parts, one per day; they count once published.

        If the rows have a column ``part``, each of its values gives parts of its own.
        """
        run = f"run-{uuid.uuid4().hex}"
        name = F.concat(F.lit(f"{run}-"), "part") if "part" in rows.columns else F.lit(run)
        (rows.withColumn("part", name).hint("rebalance", "odate", "part")
         .write.mode("append").partitionBy("odate", "part").parquet(f"{self.root}/{table}"))
        self.schemas[table] = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("odate", "part").schema)
        folders = self._files(f"{table}/odate=*/part={run}*")
        stored = self._scan(table, folders).groupBy("odate", "part").count().collect() if folders else []
        return [Part(table, *row) for row in stored]

    def publish(self, add: Iterable[Part] = (), drop: Iterable[Part] = ()) -> None:
        """Make ``add`` count and ``drop`` not, in one step."""
        gone = set(drop)
        parts = [p for p in self.parts if p not in gone] + list(add)
        rows = pa.Table.from_pylist([{**p._asdict(), "current": p not in gone} for p in [*parts, *gone]], _LIST)
        last = max((int(f.split("/")[-1]) for f in self._files("lists/*")), default=0)
        self.spark.createDataFrame(rows).coalesce(1).write.parquet(f"{self.root}/lists/{last + 1}")
        self.parts = parts

    def days(self, table: str, days: Collection[dt.date] | None = None) -> list[Part]:
        return [p for p in self.parts if p.table_name == table and (days is None or p.odate in days)]

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if table in self.schemas:
            reader = reader.schema(f"{self.schemas[table]}, odate date, part string")
        return reader.parquet(*folders)

    def read(self, table: str, parts: Collection[Part] | None = None) -> DataFrame:
        """Rows of the given parts, by default of all that count, with ``odate`` and ``part``."""
        parts = self.days(table) if parts is None else parts
        folders = [f"{self.root}/{table}/odate={p.odate}/part={p.part}" for p in parts]
        return self._scan(table, folders or [f"{self.root}/{table}"]).filter(F.lit(bool(folders)))

    def dropped(self) -> DataFrame:
        """``table_name``, ``odate`` and ``part`` of all parts that were dropped; their folders may be removed."""
        return (self.spark.read.parquet(f"{self.root}/lists/*").filter("not current")
                .select("table_name", "odate", "part").distinct())
