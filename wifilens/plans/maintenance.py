"""Table maintenance jobs: dimension promotion, retention, day reruns and batch loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..session import new_run_dir
from ..sources import loaders, sinks
from ..functions.text import file_day
from .inputs import Reports


def _last_day(df: DataFrame, col: str) -> dt.date | None:
    return df.select(F.max(F.to_date(col))).first()[0]


def promote_dimension_rows(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Dimension rows with their state after promoting pending rows due by ``day``.

    ``day`` defaults to the last day of portal activity.  Both dimensions are
    stored together in one write, so a rerun for the same day changes nothing.
    """
    r = Reports(spark, data_dir)
    day = day or _last_day(r.table("portal_log"), "date_time")
    states = M.dimension_states(r.segments, r.controllers, day)
    path = new_run_dir(spark, "dimension_states")
    sinks.replace_table(states, path)
    return sinks.read_stored(spark, path, ["dimension", "idx", "state"])


def dimension_with_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return M.dimension_with_pending(r.segments, r.controllers)


def stored_days(r: Reports) -> DataFrame:
    """``table_name, odate`` of every day partition the day jobs store."""
    from ..sources import feeds
    parts = {
        "quarantine_feed_rejects": feeds.quarantine_feed_rejects(r.raw_lines)
        .select(file_day(F.col("src_file")).alias("odate")),
        "challenge_error_events_day": r.events.select("odate"),
        "locate_access_hits": r.located.select("odate"),
        "visitor_flags_day": r.flags.select("odate"),
        "successful_logins_day": r.successful.select("odate"),
        "online_ips_day": r.online.select("odate"),
        "load_portal_log": r.portal.select("odate"),
        "load_radius_log": r.radius.select("odate"),
        "load_usage_day": r.usage.select("odate"),
    }
    out = None
    for name, df in parts.items():
        part = df.filter(F.col("odate").isNotNull()).distinct().select(F.lit(name).alias("table_name"), "odate")
        out = part if out is None else out.unionByName(part)
    return out


def apply_retention(spark: SparkSession, data_dir: str, run_day: dt.date | None = None) -> DataFrame:
    """Which stored day partitions a retention run on ``run_day`` keeps.

    ``run_day`` defaults to the first day of the month after the last portal day.
    """
    r = Reports(spark, data_dir)
    if run_day is None:
        last = _last_day(r.table("portal_log"), "date_time")
        run_day = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return M.retention_plan(stored_days(r), run_day)


def rerun_day(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Load all sessions, then rerun one day on input that lost that day; return the stored table.

    ``day`` defaults to the last record day.  The rerun replaces exactly that
    day's partition, so an empty result empties the day and other days stay.
    """
    r = Reports(spark, data_dir)
    raw = r.table("usage_records")
    day = day or _last_day(raw, "time_stamp")
    path = new_run_dir(spark, "usage_store")
    sinks.replace_days(loaders.load_usage(raw), path)
    standin = raw.filter((F.to_date("time_stamp") != F.lit(day)) | F.col("time_stamp").isNull())
    sinks.replace_days(loaders.load_usage(standin), path, [day])
    return sinks.read_stored(spark, path, list(loaders.USAGE_COLUMNS))


BATCH_COLUMNS = ["src_file"] + list(loaders.PORTAL_COLUMNS)


def load_portal_batches(portal_log: DataFrame, path: str) -> None:
    """Load portal files as intraday batches; a file loaded again replaces all of its rows."""
    sinks.replace_files(loaders.load_portal_log(portal_log, keep_source=True), path,
                        portal_log.select("src_file").distinct())


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every portal file as a batch, then load every file again; return the stored table."""
    r = Reports(spark, data_dir)
    path = new_run_dir(spark, "portal_batches")
    raw = r.table("portal_log")
    load_portal_batches(raw, path)
    load_portal_batches(raw, path)
    return sinks.read_stored(spark, path, BATCH_COLUMNS)


def late_portal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, portal rows that belong to an earlier day."""
    raw = Reports(spark, data_dir).table("portal_log")
    arrival = file_day(F.col("src_file"), r"monitor_(\d{8})")
    rows = (raw.filter(F.col("date_time").isNotNull() & F.col("ac_ip").isNotNull())
            .select(arrival.alias("arrival_day"), F.to_date("date_time").alias("odate"))
            .filter(F.col("arrival_day").isNotNull() & (F.col("odate") < F.col("arrival_day"))))
    return rows.groupBy("arrival_day", "odate").agg(F.count("*").alias("late_rows"))
