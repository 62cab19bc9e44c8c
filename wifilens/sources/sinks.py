"""Writers for stored tables: day replacement, idempotent batches and CSV exports.

Every write is idempotent: rerunning a day or reloading a batch replaces the
slice it owns instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _day_folder(path: str, day: dt.date) -> str:
    return f"{path.rstrip('/')}/odate={day.isoformat()}"


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date] | None = None) -> None:
    """Store ``df`` partitioned by ``odate``, replacing whole days.

    With ``days`` given, exactly those days are replaced, and a day with no
    rows in ``df`` is emptied (static replacement).  Without ``days`` every day
    present in ``df`` is replaced and other days are left alone (dynamic).
    """
    if days is None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("odate").parquet(path))
        return
    for day in days:
        (df.filter(F.col("odate") == F.lit(day)).drop("odate")
         .write.mode("overwrite").parquet(_day_folder(path, day)))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned stored table as a whole."""
    df.write.mode("overwrite").parquet(path)


def replace_files(df: DataFrame, path: str, files: DataFrame, by: Sequence[str] = ("odate",)) -> DataFrame:
    """Store the rows of source files, replacing all that the store holds of ``files`` (a ``src_file`` column).

    Returns the stored table.

    The table is partitioned by ``by`` and source file.  A slice that a file no longer has rows for is emptied.  Rows
    are first grouped by slice, so each is written by few tasks; a large slice is split.
    """
    slices = [*by, "src_file"]
    spark = df.sparkSession
    part = F.col("_metadata.file_path").alias("part")
    before = None
    if is_stored(spark, path):
        ensure_checkpoint_dir(spark)
        before = (spark.read.schema(df.schema).parquet(path).select("src_file", part).distinct()
                  .join(files, "src_file", "left_semi").select("part").checkpoint(eager=True))
    (df.hint("rebalance", *slices).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*slices).parquet(path))
    if before is not None:
        # A slice with new rows has new parts only, so parts that are still there belong to slices without any.
        left = spark.read.schema(df.schema).parquet(path).select(part).distinct().join(before, "part", "left_semi")
        for row in left.select(F.regexp_extract("part", "^(.*)/[^/]*$", 1).alias("folder")).distinct().collect():
            df.drop(*slices).limit(0).write.mode("overwrite").parquet(unquote(row["folder"]))
    return spark.read.schema(df.schema).parquet(path)


def write_part(df: DataFrame, path: str, batch_id: int, *also_by: str) -> DataFrame:
    """Store what one micro-batch adds under its id; replaying the batch replaces exactly that part.

    Returns the stored part, so that later steps need not work out its rows again.

    A part without rows is an empty folder, so that a replay leaves nothing behind.  Large parts are written by
    several tasks, small ones by one.
    """
    out = df.hint("rebalance", *also_by) if also_by else df.hint("rebalance")
    writer, part = out.write.mode("overwrite"), f"{path.rstrip('/')}/batch_id={batch_id}"
    (writer.partitionBy(*also_by) if also_by else writer).parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def is_stored(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_stored(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_csv_export(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row; the folder's previous export is replaced."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
