"""Dimension maintenance and retention policies."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from .dims import LIVE, PENDING, RANGE_BUCKET_BITS, range_buckets


def promote_dimension_rows(dim: DataFrame, day: dt.date) -> DataFrame:
    """Pending rows created on or before ``day`` become live; appends, never upserts.

    Rows with a null or later creation time stay pending.
    """
    promote = (F.col("state") == PENDING) & F.col("create_time").isNotNull() & \
        (F.to_date("create_time") <= F.lit(day))
    return dim.withColumn("state", F.when(promote, F.lit(LIVE)).otherwise(F.col("state")))


def dimension_versions(dim: DataFrame, days: list[dt.date]) -> DataFrame:
    """The dimension as it stands on each of ``days`` (``odate``), live and pending rows together."""
    rows = dim.withColumn("odate", F.explode(F.array(*map(F.lit, days))))
    due = (F.col("state") == PENDING) & (F.to_date("create_time") <= F.col("odate"))
    return rows.withColumn("state", F.when(due, LIVE).otherwise(F.col("state")))


def logins_by_version(attempts: DataFrame, segments: DataFrame, controllers: DataFrame) -> DataFrame:
    """Login attempts per day and province, by controller and by address, with the dimensions of the attempt's own day.

    Attempts are counted per address before they meet the dimensions, so a busy address is one row.
    """
    registered = controllers.filter(F.col("state") == LIVE).select("odate", "ac_ip", F.col("ac_prov_id").alias("prov_id"))
    by_controller = (attempts.groupBy("odate", "ac_ip").agg(F.count("*").alias("by_controller"))
                     .join(registered, ["odate", "ac_ip"]).withColumn("by_address", F.lit(0)))
    number = ipv4_to_long(F.col("user_ip"))
    by_address = (attempts.groupBy("odate", number.alias("ip")).agg(F.count("*").alias("by_address"))
                  .withColumn("bucket", F.shiftright("ip", RANGE_BUCKET_BITS))
                  .join(range_buckets(segments, "odate"), ["odate", "bucket"])
                  .filter(F.col("ip").between(F.col("ip_lo"), F.col("ip_hi"))).withColumn("by_controller", F.lit(0)))
    columns = ["odate", "prov_id", "by_controller", "by_address"]
    return (by_controller.select(*columns).unionByName(by_address.select(*columns)).groupBy("odate", "prov_id")
            .agg(F.sum("by_controller").alias("by_controller"), F.sum("by_address").alias("by_address")))


def dimension_states(segments: DataFrame, controllers: DataFrame, day: dt.date) -> DataFrame:
    """``dimension, idx, state`` after promotion for both dimensions."""
    seg = promote_dimension_rows(segments, day).select(F.lit("ip_segments").alias("dimension"), "idx", "state")
    ac = promote_dimension_rows(controllers, day).select(F.lit("controllers").alias("dimension"), "idx", "state")
    return seg.unionByName(ac)


def dimension_with_pending(segments: DataFrame, controllers: DataFrame) -> DataFrame:
    """Live and pending rows of both dimensions together, duplicates kept."""
    seg = segments.select(F.lit("ip_segments").alias("dimension"), "idx", "prov_id", "start_ip", "end_ip",
                          "create_time", "state")
    ac = controllers.select(F.lit("controllers").alias("dimension"), "idx",
                            F.col("ac_prov_id").alias("prov_id"), F.col("ac_ip").alias("start_ip"),
                            F.col("ac_ip").alias("end_ip"), "create_time", "state")
    return seg.unionByName(ac)


@dataclass(frozen=True)
class RetentionPolicy:
    """Keep ``days`` days before the run day; ``monthly`` policies run on the 1st only."""

    days: int
    monthly: bool


# Retention of stored day tables.  Reports are never purged; subscriptions,
# packages and cookies are kept unless a caller adds a policy for them.
RETENTION_POLICIES: dict[str, RetentionPolicy] = {
    "quarantine_feed_rejects": RetentionPolicy(1, False),
    "challenge_error_events_day": RetentionPolicy(1, False),
    "locate_access_hits": RetentionPolicy(1, False),
    "visitor_flags_day": RetentionPolicy(31, True),
    "successful_logins_day": RetentionPolicy(31, True),
    "online_ips_day": RetentionPolicy(31, True),
    "load_portal_log": RetentionPolicy(186, True),
    "load_radius_log": RetentionPolicy(186, True),
    "load_usage_day": RetentionPolicy(186, True),
}


def keep_from(policy: RetentionPolicy, run_day: dt.date) -> dt.date | None:
    """The first day that a run on ``run_day`` keeps, or None where the policy does not apply that day."""
    if policy.monthly and run_day.day != 1:
        return None
    return run_day - dt.timedelta(days=policy.days)


def retention_plan(stored_days: DataFrame, run_day: dt.date,
                   policies: dict[str, RetentionPolicy] = RETENTION_POLICIES) -> DataFrame:
    """Decide for each stored ``(table_name, odate)`` whether a run on ``run_day`` keeps it."""
    kept = F.lit(True)
    for name, pol in policies.items():
        cutoff = keep_from(pol, run_day)
        if cutoff is not None:
            kept = F.when((F.col("table_name") == name) & (F.col("odate") < F.lit(cutoff)), F.lit(False)) \
                .otherwise(kept)
    return stored_days.select("table_name", "odate", kept.alias("kept"))
