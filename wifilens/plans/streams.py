"""Streaming jobs run over the log files of a folder of tables.

Each job lands the source files in a drop folder in two waves, runs the stream
until the available files are committed, then runs it again after the second
wave; the second run resumes from the checkpoint, as after a stop.  The stored
result is read back once both runs are done.

Micro-batches are cut by size; ``files_per_trigger`` cuts them by number of files, and 1 takes files one by one.
Results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dims import bounded_broadcast
from ..operators.ranking import global_row_number
from ..session import new_run_dir
from ..sources import loaders, sinks
from ..streaming import ingest as S
from ..streaming import live as L
from .inputs import Reports

# File names that are broadcast; a longer list is joined by shuffling.
FILE_BROADCAST_ROWS = 100_000


def _waves(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into the earlier and later half of their source files (by file name).

    File names are numbered across range partitions rather than with a global
    window, so no single task sorts the whole file list.
    """
    files = rows.select("src_file").distinct()
    numbered = global_row_number(files, [F.col("src_file")], "_k")
    n = numbered.count()
    # The rows stay where they are read unless there are very many file names.
    first = bounded_broadcast(numbered.filter((F.col("_k") - 1) * 2 < max(n - 1, 1)).select("src_file"),
                              max_rows=FILE_BROADCAST_ROWS)
    return (rows.join(first, "src_file", "left_semi"),
            rows.join(first, "src_file", "left_anti"))


def _run_in_waves(spark: SparkSession, rows: DataFrame, schema, writer, run_dir: str,
                  files_per_trigger: int | None = None) -> None:
    landing, checkpoint = f"{run_dir}/landing", f"{run_dir}/checkpoint"
    for wave in _waves(rows):
        S.land_files(wave, landing)
        stream = S.file_stream(spark, landing, schema, files_per_trigger)
        S.run_available(stream, writer, checkpoint)


def stream_portal_ingest(spark: SparkSession, data_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Portal files ingested as a stream into the day-partitioned portal table."""
    r = Reports(spark, data_dir)
    run_dir = new_run_dir(spark, "stream_portal")
    store, late = f"{run_dir}/store", f"{run_dir}/late_days"
    _run_in_waves(spark, r.table("portal_log"), S.PORTAL_STREAM_SCHEMA,
                  S.portal_batch_writer(store, late), run_dir, files_per_trigger=files_per_trigger)
    return sinks.read_stored(spark, store, list(loaders.PORTAL_COLUMNS))


def _feed_rows(r: Reports, feed: str) -> DataFrame:
    return r.raw_lines.filter(F.col("feed") == feed).select("line_no", "line", "src_file")


def stream_radius_ingest(spark: SparkSession, data_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """RADIUS files ingested as a stream; rejects go to the quarantine table."""
    r = Reports(spark, data_dir)
    run_dir = new_run_dir(spark, "stream_radius")
    store, quarantine, late = f"{run_dir}/store", f"{run_dir}/quarantine", f"{run_dir}/late_days"
    _run_in_waves(spark, _feed_rows(r, "radius"), S.LINE_STREAM_SCHEMA,
                  S.radius_batch_writer(store, quarantine, late), run_dir,
                  files_per_trigger=files_per_trigger)
    return sinks.read_stored(spark, store, list(loaders.RADIUS_COLUMNS))


def stream_access_ingest(spark: SparkSession, data_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Access files ingested as a stream into daily page-hit counts."""
    r = Reports(spark, data_dir)
    run_dir = new_run_dir(spark, "stream_access")
    partials, quarantine, late = f"{run_dir}/partials", f"{run_dir}/quarantine", f"{run_dir}/late_days"
    _run_in_waves(spark, _feed_rows(r, "access"), S.LINE_STREAM_SCHEMA,
                  S.access_batch_writer(r.pages, partials, quarantine, late), run_dir,
                  files_per_trigger=files_per_trigger)
    return (spark.read.parquet(partials).groupBy("odate", "user_ip", "page_type", "status_code")
            .agg(F.sum("p_count").cast("long").alias("p_count")))


def stream_login_outcomes_hourly(spark: SparkSession, data_dir: str,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Hourly attempts, successes and wrong passwords per province, kept current as files arrive."""
    r = Reports(spark, data_dir)
    run_dir = new_run_dir(spark, "stream_hourly")
    parts = f"{run_dir}/parts"
    _run_in_waves(spark, r.table("portal_log"), S.PORTAL_STREAM_SCHEMA, L.hourly_writer(parts, r.controllers),
                  run_dir, files_per_trigger=files_per_trigger)
    return L.current_hours(spark, parts)


def stream_tier1_pairs(spark: SparkSession, data_dir: str, threshold: int = L.FIXED_PARAM_THRESHOLD,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Tier-1 attack pairs flagged as portal files arrive."""
    r = Reports(spark, data_dir)
    run_dir = new_run_dir(spark, "stream_tier1")
    parts, emitted = f"{run_dir}/parts", f"{run_dir}/emitted"
    _run_in_waves(spark, r.table("portal_log"), S.PORTAL_STREAM_SCHEMA, L.pair_writer(parts, emitted, threshold),
                  run_dir, files_per_trigger=files_per_trigger)
    return L.current_pairs(spark, emitted)
