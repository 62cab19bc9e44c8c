"""Loading files into stored days again, and merging the small parts that many loads leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.parts import Part, PartStore
from .ranking import global_row_number

MOST_ROWS = 1_000_000


def load_files(store: PartStore, table: str, rows: DataFrame, files: DataFrame) -> None:
    """Store the rows of ``files`` (a ``src_file`` column), one part per day and file, instead of all they brought before.

    Merged parts that also hold rows of other files are written again without those of ``files``.
    """
    added, stale = store.write(table, rows.withColumn("part", F.md5("src_file"))), []
    if store.days(table):
        hit = {tuple(r) for r in store.read(table).join(files.distinct(), "src_file", "left_semi")
               .select("odate", "part").distinct().collect()}
        stale = [p for p in store.days(table) if (p.odate, p.part) in hit]
    if stale:
        kept = store.read(table, stale).drop("part").join(files.distinct(), "src_file", "left_anti")
        added += store.write(table, kept)
    store.publish(added, stale)


def merge_parts(store: PartStore, table: str, most_rows: int = MOST_ROWS) -> None:
    """Merge each day's parts into as few as possible with at most ``most_rows`` rows; days that are so already stay."""
    by_day: dict[dt.date, list[Part]] = {}
    for part in store.days(table):
        by_day.setdefault(part.odate, []).append(part)
    many = {day: parts for day, parts in by_day.items() if len(parts) > -(-sum(p.rows for p in parts) // most_rows)}
    if not many:
        return
    old = [p for parts in many.values() for p in parts]
    # Days follow each other in the numbering: a day starts behind all rows of earlier ones.
    starts, before = [], 0
    for day in sorted(many):
        starts.append((day, before))
        before += sum(p.rows for p in many[day])
    days = F.broadcast(store.spark.createDataFrame(starts, "odate date, _before long"))
    numbered = global_row_number(store.read(table, old).drop("part"), [F.col("odate"), F.col("src_file")], "_number").join(days, "odate")
    merged = numbered.withColumn("part", F.expr(f"string((_number - 1 - _before) div {most_rows})")).drop("_number", "_before")
    store.publish(store.write(table, merged), old)
