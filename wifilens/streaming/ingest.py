"""Continuous ingestion of arriving log files with exactly-once stored results.

Each stream reads a landing folder of files with a file source, so the
checkpoint records which files were committed and a restart resumes after the
last committed one.  Sinks are ``foreachBatch`` writers that store each batch
under its own id, so replaying a batch after a failure rewrites the same rows instead
of duplicating them, and a source file may arrive in several parts.  Days that receive rows
from a later file are recorded so their reports can be rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import feeds, loaders, sinks
from ..functions.text import file_day
from ..sources.tables import SCHEMAS

# Bytes of files that one micro-batch takes.  A backlog of many small files then needs few batches, each with its
# fixed cost, and a batch stays no larger than an ordinary job's input.
BATCH_SIZE = 1 << 30


def land_files(rows: DataFrame, landing: str, file_col: str = "src_file") -> None:
    """Write rows under ``landing/<file_col>=<name>/``, as files that the stream source can pick up.

    This stands in for files arriving in a drop folder; a large source file becomes several.
    """
    (rows.hint("rebalance", file_col).write.mode("append").partitionBy(file_col).parquet(landing))


def file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the landing folder, ``BATCH_SIZE`` bytes or ``files_per_trigger`` files per micro-batch."""
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process every file available now, then stop; a later call resumes from the checkpoint."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def record_late_days(rows: DataFrame, late_path: str, batch_id: int) -> None:
    """Store (src_file, odate) for rows that arrived in a file of a later day."""
    # The count keeps the comparison behind the grouping: file names are parsed for each file and day, not for each row.
    is_late = F.when(F.col("_rows") > 0, F.col("odate") < file_day(F.col("src_file")))
    late = rows.groupBy("src_file", "odate").agg(F.count("*").alias("_rows")).filter(is_late)
    sinks.write_part(late.drop("_rows"), late_path, batch_id)


def portal_batch_writer(store: str, late_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink storing typed portal rows by batch and day."""
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = loaders.load_portal_log(batch, keep_source=True)
        record_late_days(sinks.write_part(typed, store, batch_id, "odate"), late_path, batch_id)
    return write


def radius_batch_writer(store: str, quarantine: str, late_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink storing parsed RADIUS rows by batch and day, and the rejects."""
    spec = feeds.FEEDS["radius"]

    def write(batch: DataFrame, batch_id: int) -> None:
        split = feeds.split_feeds(batch.withColumn("feed", F.lit("radius")), {spec.name: spec}).persist()
        accepted = split.filter(F.col("reason").isNull())
        typed = loaders.load_radius_log(accepted, keep_source=True)
        record_late_days(sinks.write_part(typed, store, batch_id, "odate"), late_path, batch_id)
        rejects = split.filter(F.col("reason").isNotNull()).select(
            "feed", "src_file", "line_no", F.col("line").alias("raw"), "reason")
        sinks.write_part(rejects, quarantine, batch_id)
        split.unpersist()
    return write


def access_batch_writer(pages: DataFrame, partials: str, quarantine: str,
                        late_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink storing each file's page-hit counts; the hit table sums them."""
    spec = feeds.FEEDS["access"]

    def write(batch: DataFrame, batch_id: int) -> None:
        split = feeds.split_feeds(batch.withColumn("feed", F.lit("access")), {spec.name: spec}).persist()
        accepted = split.filter(F.col("reason").isNull())
        per_file = loaders.load_access_log(accepted, pages, keep=("src_file",)).persist()
        sinks.write_part(per_file, partials, batch_id)
        record_late_days(per_file, late_path, batch_id)
        rejects = split.filter(F.col("reason").isNotNull()).select(
            "feed", "src_file", "line_no", F.col("line").alias("raw"), "reason")
        sinks.write_part(rejects, quarantine, batch_id)
        per_file.unpersist()
        split.unpersist()
    return write


PORTAL_STREAM_SCHEMA = SCHEMAS["portal_log"]
LINE_STREAM_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("src_file", T.StringType())])
