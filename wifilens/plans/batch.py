"""Scheduled entry points: one day's full run and one month's roll-up.

A day run loads every feed for the day, promotes the dimensions, splits the
logins, then builds each day report in dependency order.  Every stage is
written to the run's folder and read back, which cuts the lineage: later
reports read stored tables instead of recomputing the attack cascade, and a
lost executor only repeats the stage it was working on.  Retention runs last.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import classify as C
from ..functions.text import file_day
from ..operators import attacks as A
from ..operators import diagnosis as D
from ..operators import funnel as FN
from ..operators import maintenance as M
from ..operators import reports as R
from ..operators import traffic as W
from ..operators import usage as U
from ..session import new_run_dir
from ..sources import feeds, loaders, sinks
from .inputs import Reports
from .usage import report_days


class Store:
    """Day-partitioned tables in one folder, which runs add to and read back.

    Retention is a filter on the day partitions: expired days are no longer read, and the folder's owner may remove
    their files at any time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.written = spark, root.rstrip("/"), {}
        self.first_days: dict[str, dt.date] = {}
        if sinks.is_stored(spark, self.path("retention")):
            self.first_days = {r["table_name"]: r["keep_from"] for r in spark.read.parquet(self.path("retention")).collect()}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def day(self, name: str, df: DataFrame, day: dt.date) -> DataFrame:
        """Replace one day of a table and return that day's rows."""
        sinks.replace_days(df.filter(F.col("odate") == F.lit(day)), self.path(name), [day])
        self.written[name] = df.schema
        return (self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)
                .filter(F.col("odate") == F.lit(day)))

    def days(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the days that ``df`` has rows for and return the table."""
        sinks.replace_days(df, self.path(name))
        self.written[name] = df.schema
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def whole(self, name: str, df: DataFrame) -> DataFrame:
        sinks.replace_table(df, self.path(name))
        return self.spark.read.parquet(self.path(name)).select(*df.columns)

    def read(self, name: str) -> DataFrame:
        """A table without its expired days."""
        # A table without rows has no file to take a schema from.
        reader = self.spark.read.schema(self.written[name]) if name in self.written else self.spark.read
        df = reader.parquet(self.path(name))
        return df.filter(F.col("odate") >= F.lit(self.first_days[name])) if name in self.first_days else df

    def summary(self) -> DataFrame:
        """Rows per day of the tables that this run wrote."""
        return reduce(DataFrame.unionByName, [
            self.read(name).groupBy("odate").agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("table_name"), "odate", "rows") for name in self.written])

    def expire(self, day: dt.date) -> None:
        """Apply the retention policies as of ``day``; running an older day again brings its tables back."""
        for name, policy in M.RETENTION_POLICIES.items():
            first = M.keep_from(policy, day)
            if first is not None:
                self.first_days[name] = first
            elif name in self.first_days and self.first_days[name] > day:
                del self.first_days[name]
        rows = self.spark.createDataFrame(list(self.first_days.items()), "table_name string, keep_from date")
        sinks.replace_table(rows.coalesce(1), self.path("retention"))


def _last_portal_day(r: Reports) -> dt.date:
    return r.table("portal_log").select(F.max(F.to_date("date_time"))).first()[0]


def _lines_of(raw_lines: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The lines that arrived on ``day``, and those that can hold its events.

    Both are stored together, so that the feeds don't each search the whole log.
    """
    arrived, own = file_day(F.col("src_file")) == F.lit(day), feeds.may_be_of(day)
    lines = (raw_lines.select("*", arrived.alias("_arrived"), own.alias("_own"))
             .filter(F.col("_arrived") | F.col("_own")).checkpoint(eager=True))
    return lines.filter("_arrived").select(raw_lines.columns), lines.filter("_own").select(raw_lines.columns)


def daily_batch_run(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                    store: str | None = None) -> DataFrame:
    """Run every day job for ``day`` (default: the last day with portal activity).

    ``store`` is the folder that keeps the days of all runs; a day run again is replaced.  Without it the run gets a
    folder of its own.  Returns the tables written with their row counts per day.
    """
    r = Reports(spark, data_dir)
    day = day or _last_portal_day(r)
    st = Store(spark, store or new_run_dir(spark, f"daily/{day.isoformat()}"))

    # Load every feed; each table keeps the rows of its own day.  Only lines that can matter to the day are parsed:
    # rejects count for the day of their file, events for their own day, whatever file brought them.
    arrived_lines, own_lines = _lines_of(r.raw_lines, day)
    arrived = Reports(spark, data_dir).use(raw_lines=arrived_lines)
    r.use(raw_lines=own_lines)
    rejects = feeds.quarantine_feed_rejects(arrived.raw_lines)
    feeds.check_reject_limits(rejects)
    rejects = rejects.unionByName(loaders.provisioning_rejects(arrived.provisioning_lines))
    st.day("quarantine_feed_rejects", rejects.withColumn("odate", file_day(F.col("src_file"))), day)
    midnight = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    until_midnight = r.portal.filter((F.col("date_time") >= F.lit(day.isoformat()).cast("timestamp_ntz"))
                                     & (F.col("date_time") <= midnight))       # a day ends with the next one's first second
    r.use(portal=st.day("load_portal_log", r.portal, day),
          radius=st.day("load_radius_log", r.radius, day),
          access_hits=st.day("load_access_log", r.access_hits, day),
          usage=st.day("load_usage_day", r.usage, day),
          provisioning=st.day("load_provisioning_day", r.provisioning, day),
          subscriptions=st.whole("load_subscriptions", r.subscriptions),
          packages=st.whole("load_packages", r.packages),
          cookies=st.whole("load_cookies", r.cookies))

    st.day("provisioning_outcomes_day", U.provisioning_outcomes(r.provisioning), day)

    # Dimensions as of the day.
    segs = st.whole("ip_segments", M.promote_dimension_rows(r.segments, day))
    acs = st.whole("controllers", M.promote_dimension_rows(r.controllers, day))
    r.use(segments=segs, controllers=acs)

    # Login split.
    classified = st.day("login_classes", r.classified, day)
    r.use(classified=classified)
    tiers = {c: st.day(f"{c}_attacks_day", A.tier_groups(classified, c), day) for c in A.SCAN_TYPES}
    r.use(normal=st.day("normal_logins_day", A.normal_logins(classified), day),
          successful=st.day("successful_logins_day", r.successful, day),
          attacks=A.attack_rows(tiers))
    st.day("split_portal_logins_day", A.class_summary(classified), day)
    st.day("attack_sources_day", A.attack_sources(classified), day)
    st.day("attack_targets_day", A.attack_targets(classified), day)

    # Outcome and diagnosis reports.
    r.use(normal_outcomes=st.day("normal_outcomes_day", r.normal_outcomes, day),
          attack_outcomes=st.day("attack_outcomes_day", r.attack_outcomes, day))
    st.day("attack_outcomes_long_day", A.attack_outcomes_long(r.attack_outcomes), day)
    st.day("password_failures_day", D.password_failures(r.normal, r.controllers), day)
    st.day("carrier_mix_day", D.carrier_mix(r.normal, r.carrier_prefixes, r.controllers), day)
    st.day("status_failures_day", D.status_failures(r.normal, r.subscriptions, r.controllers), day)
    r.use(challenge_by_controller=st.day("challenge_errors_by_controller_day", r.challenge_by_controller, day))
    r.use(challenge=st.day("challenge_errors_day", r.challenge, day),
          events=st.day("challenge_error_events_day", r.events, day))
    st.day("errors_while_online_day", D.errors_while_online(r.events, r.usage), day)
    st.day("cookie_conflicts_day", D.cookie_conflicts(r.events, r.cookies), day)
    r.use(auth_errors=st.day("auth_errors_day", r.auth_errors, day),
          radius_errors=st.day("radius_errors_day", r.radius_errors, day))
    st.day("top_error_controllers", R.top_error_controllers(r.challenge_by_controller, r.radius_errors), day)
    st.day("controller_health_day", D.controller_health(
        classified, D.radius_causes_by_controller(r.normal, r.radius), r.usage,
        r.controllers), day)

    # Web traffic and conversion.
    r.use(located=st.day("locate_access_hits", r.located, day),
          online=st.day("online_ips_day", r.online, day))
    r.use(visitors=st.day("visitor_rows", r.visitors, day))
    st.day("visitor_flags_day", r.flags, day)
    r.use(traffic=st.day("portal_traffic_day", r.traffic, day),
          intro_day=st.day("intro_visits_day", r.intro_day, day))
    st.day("page_stats_day", W.page_stats_day(r.intro_day), day)
    st.day("online_ip_count_day", W.online_ip_count_day(r.online), day)

    # Funnels.
    pushed = FN.pushed_portals(FN.portal_addresses(until_midnight), r.controllers)
    counts = st.day("province_counts_day", FN.province_counts(
        r.traffic, pushed, r.normal_outcomes, r.attack_outcomes, r.challenge_by_controller, r.auth_errors,
        r.radius_errors), day)
    st.day("step_status_day", FN.step_status(counts), day)
    st.day("auth_funnel_day", FN.auth_funnel(counts), day)

    # Usage and plans.
    active = st.day("active_users_day", U.active_users(r.usage, "day"), day)
    st.day("terminal_usage_day", U.terminal_usage(U.pair_sessions_with_logins(r.usage, r.successful)), day)
    st.day("roaming_flows", U.roaming_flows(active), day)
    st.day("usage_summary", U.usage_summary(active), day)
    st.day("hotspot_usage_day", U.hotspot_usage(r.usage, r.provinces, "day"), day)
    days = report_days(r.table("portal_log")).filter(F.col("odate") == F.lit(day))
    st.day("subscriptions_by_plan_day",
           U.subscriptions_by_plan(r.subscriptions, r.packages, r.provinces, days), day)

    st.expire(day)
    return st.summary()


def _store_month(r: Reports, st: Store, month: dt.date) -> None:
    """Store the days that the monthly reports of ``month`` read, from the logs."""
    in_month = F.trunc(F.col("odate"), "month") == F.lit(month)
    r.use(raw_lines=r.raw_lines.filter(feeds.may_be_of(month, month=True)))
    # The month's login attempts are all that these days need of the portal log, which is read and cleaned once.
    attempts = (r.portal_prefiltered(C.LOGIN_ATTEMPT_OP).filter(in_month & (F.col("op_type") == C.LOGIN_ATTEMPT_OP))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        r.use(online=st.days("online_ips_day", W.online_ips(attempts, r.segments)))
        classes = st.days("login_classes", A.classify_attempts(A.login_attempts(attempts)))
    finally:
        attempts.unpersist()
    st.days("successful_logins_day", A.successful_logins(classes))
    r.use(located=st.days("locate_access_hits", r.located.filter(in_month)))
    r.store_shared("visitors")
    st.days("visitor_flags_day", r.flags)
    st.days("portal_traffic_day", r.traffic)
    st.days("intro_visits_day", r.intro_day)
    st.days("load_usage_day", r.usage.filter(
        in_month | (F.trunc(F.col("odate"), "month") == F.lit(_previous_month(month)))))


def monthly_batch_run(spark: SparkSession, data_dir: str, month: dt.date | None = None,
                      store: str | None = None) -> DataFrame:
    """Build the monthly reports of ``month`` (default: the month of the last portal day) from stored days.

    ``store`` is the folder that the daily runs filled; no log is read then.  Without it the days are first built
    from the logs, into a folder of this run.
    """
    r = Reports(spark, data_dir)
    month = (month or _last_portal_day(r)).replace(day=1)
    in_month = F.trunc(F.col("odate"), "month") == F.lit(month)
    st = Store(spark, store or new_run_dir(spark, f"monthly/{month.isoformat()}"))
    if store is None:
        _store_month(r, st, month)
    online, flags, traffic, intro, logins, classes = (
        st.read(name).filter(in_month) for name in ("online_ips_day", "visitor_flags_day", "portal_traffic_day",
                                                    "intro_visits_day", "successful_logins_day", "login_classes"))
    usage = st.read("load_usage_day").filter(F.col("odate").between(_previous_month(month), F.last_day(F.lit(month))))
    month_usage = usage.filter(in_month)
    st.days("portal_traffic_month", W.portal_traffic_month(traffic, flags))
    intro_month = st.days("intro_visits_month", W.intro_visits_month(intro, online))
    st.days("page_stats_month", W.page_stats_month(intro_month))
    st.days("online_ip_count_month", W.online_ip_count_month(online))
    active = st.days("active_users_month", U.active_users(month_usage, "month"))
    st.days("roaming_flows_month", U.roaming_flows(active))
    st.days("terminal_usage_month",
            U.terminal_usage(U.pair_sessions_with_logins(month_usage, logins, "month"), with_volume=False))
    st.days("new_active_users_month", U.new_active_users(usage).filter(in_month))
    st.days("hotspot_usage_month", U.hotspot_usage(month_usage, r.provinces))
    st.days("usage_bands", U.usage_bands(month_usage))
    st.days("attack_trend_month", A.attack_trend(classes, r.controllers))
    return st.summary()


def _previous_month(month: dt.date) -> dt.date:
    return (month - dt.timedelta(days=1)).replace(day=1)
