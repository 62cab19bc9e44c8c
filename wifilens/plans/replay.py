"""Jobs over one lasting store: histories taken by arrival day, merged parts and dated dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import LOGIN_ATTEMPT_OP
from ..functions.text import file_day
from ..operators import attacks as A
from ..operators import maintenance as M
from ..operators import stored_days as SD
from ..operators import traffic as W
from ..session import new_run_dir
from ..sources import loaders
from ..sources.parts import Part, PartStore
from .inputs import Reports

UNDATED = dt.date(1970, 1, 1)       # where the store files log files without a date in their name
DAYS_AT_ONCE = 31


def restate_days(store: PartStore, segments: DataFrame, days: Collection[dt.date], portal: DataFrame) -> tuple[list, list]:
    """Build the login classes and online addresses of ``days`` again; returns the new parts and those they replace."""
    # Online addresses also count attempts without a valid controller address, which have no login class.
    attempts = portal.filter(F.col("op_type") == LOGIN_ATTEMPT_OP).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = store.write("login_classes", A.classify_attempts(A.login_attempts(attempts)))
        new += store.write("online_ips_day", W.online_ips(attempts, segments))
    finally:
        attempts.unpersist()
    return new, store.days("login_classes", days) + store.days("online_ips_day", days)


def take_arrivals(store: PartStore, portal_log: DataFrame, segments: DataFrame, days_at_once: int = DAYS_AT_ONCE) -> None:
    """Add the files that the store doesn't hold yet by arrival day, oldest first and undated ones last.

    All files are read and typed in one pass; each arrival day has parts of its own.  They are published together with the
    restated reports of the days they touch, for up to ``days_at_once`` arrival days: a backlog restates a day once, not once
    for each file that came late.  A stop in between leaves a whole state, from which a later call goes on.
    """
    arrival = file_day(F.col("src_file"), r"monitor_(\d{8})")
    if store.days("taken_files"):
        portal_log = portal_log.join(store.read("taken_files").select("src_file"), "src_file", "left_anti")
    step = F.coalesce(arrival, F.lit(UNDATED))
    files = store.write("taken_files", portal_log.select("src_file").distinct().withColumn("odate", step))
    if not files:
        return
    typed = loaders.load_portal_log(portal_log, keep_source=True)
    added = store.write("load_portal_log", typed.withColumn("part", step.cast("string")))
    steps = sorted({f.odate for f in files}, key=lambda day: (day == UNDATED, day))
    for at in range(0, len(steps), days_at_once):
        some = set(steps[at:at + days_at_once])
        rows = [p for p in added if arrived(p) in some]
        touched = {p.odate for p in rows}
        new, old = [], []
        if touched:
            portal = store.read("load_portal_log", store.days("load_portal_log", touched) + rows)
            new, old = restate_days(store, segments, touched, portal)
        store.publish([*rows, *new, *(f for f in files if f.odate in some)], old)


def arrived(part: Part) -> dt.date:
    """The arrival day of a part of the portal log."""
    return dt.date.fromisoformat(part.part[-10:])


def replay_arrival_days(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Login classes per day after taking all portal files by arrival day, with how often each day was run.

    ``store`` is a folder that lasts; files it already holds are not taken again, and days that get no new rows stay as they are.
    The month's online addresses are then counted from the stored days.
    """
    r = Reports(spark, data_dir)
    kept = PartStore(spark, store or new_run_dir(spark, "arrivals"))
    before = set(kept.days("online_ips_day"))
    take_arrivals(kept, r.table("portal_log"), r.segments)
    months = {p.odate.replace(day=1) for p in set(kept.days("online_ips_day")) - before}
    if months:
        online = kept.read("online_ips_day", [p for p in kept.days("online_ips_day") if p.odate.replace(day=1) in months])
        kept.publish(kept.write("online_ip_count_month", W.online_ip_count_month(online)), kept.days("online_ip_count_month", months))
    steps = [(p.odate, None if arrived(p) == UNDATED else arrived(p)) for p in kept.days("load_portal_log")]
    runs = (spark.createDataFrame(steps, "odate date, arrival_day date").groupBy("odate")
            .agg(F.count("*").alias("runs"), F.max("arrival_day").alias("last_arrival_day")))
    return A.class_summary(kept.read("login_classes")).join(F.broadcast(runs), "odate")


def compact_stored_days(spark: SparkSession, data_dir: str, most_rows: int = SD.MOST_ROWS, store: str | None = None) -> DataFrame:
    """Load every portal file as a batch of its own, then merge each day's parts; returns rows and parts per day."""
    kept = PartStore(spark, store or new_run_dir(spark, "compaction"))
    raw = Reports(spark, data_dir).table("portal_log")
    SD.load_files(kept, "load_portal_log", loaders.load_portal_log(raw, keep_source=True), raw.select("src_file"))
    before = kept.days("load_portal_log")
    SD.merge_parts(kept, "load_portal_log", most_rows)
    after = kept.days("load_portal_log")
    days = [(day, sum(p.rows for p in after if p.odate == day), sum(p.odate == day for p in before), sum(p.odate == day for p in after))
            for day in {p.odate for p in after}]
    return spark.createDataFrame(days, "odate date, stored_rows long, parts_before long, parts_after long")


def keep_versions(store: PartStore, segments: DataFrame, controllers: DataFrame, days: Collection[dt.date]) -> None:
    """Store both dimensions as they stand on each day, in one step; days that have a version keep it."""
    new = sorted(set(days) - {p.odate for p in store.days("ip_segments")})
    if new:
        store.publish(store.write("ip_segments", M.dimension_versions(segments, new))
                      + store.write("controllers", M.dimension_versions(controllers, new)))


def replay_dimension_days(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each day's login attempts per province, placed with the controllers and address ranges of that day."""
    r = Reports(spark, data_dir)
    kept = PartStore(spark, store or new_run_dir(spark, "dimension_versions"))
    days = [row[0] for row in r.portal.select("odate").distinct().collect()]
    keep_versions(kept, r.segments, r.controllers, days)
    attempts = A.login_attempts(r.portal_prefiltered(LOGIN_ATTEMPT_OP))
    return M.logins_by_version(attempts, kept.read("ip_segments"), kept.read("controllers"))
