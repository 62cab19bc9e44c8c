"""Lazily built, shared stages of one job over a folder of input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import classify as C
from ..operators import attacks as A
from ..session import ensure_checkpoint_dir
from ..sources import feeds, loaders
from ..sources.tables import read_table


# Fact tables whose parsing and classification is CPU-heavy per row, with the
# columns used to spread a scan that arrives in too few splits.
FACT_TABLES = {"portal_log": ("src_file", "date_time", "user_name"),
               "raw_lines": ("src_file", "line_no"),
               "usage_records": ("time_stamp", "user_name", "start_time")}


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Give a scan at least one partition per core.

    Large inputs already arrive in many splits and are left alone; a small
    input stored as one row group would otherwise be parsed by one task.  Hash
    partitioning on a few columns avoids the sort a round-robin split needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


class Inputs:
    """Typed stages derived from the input tables of one folder.

    Properties are plain lazy DataFrames; Catalyst prunes what a job does not use.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        ensure_checkpoint_dir(spark)

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        return spread(df, FACT_TABLES[name]) if name in FACT_TABLES else df

    def use(self, **stages: DataFrame) -> "Inputs":
        """Replace stages (for example with tables read back from storage)."""
        for name, df in stages.items():
            self.__dict__[name] = df
        return self

    def store_together(self, *names: str) -> None:
        """Build stages that store their rows at the same time, so that one's last tasks don't leave the cluster idle."""
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(inheritable_thread_target(self.spark)(lambda name: getattr(self, name)), names))

    # dimensions
    @cached_property
    def controllers(self) -> DataFrame:
        return self.table("controllers")

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("ip_segments")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("portal_pages")

    @cached_property
    def provinces(self) -> DataFrame:
        return self.table("provinces")

    # portal
    @cached_property
    def portal(self) -> DataFrame:
        return loaders.load_portal_log(self.table("portal_log"))

    def portal_prefiltered(self, op_type: str | None = None) -> DataFrame:
        """Loaded portal rows, those of one operation type with a raw-text filter the scan can push.

        A cleaned value equal to ``op_type`` implies the raw value contains it,
        so the containment test on the stored column drops other rows before
        they are cleaned; the exact test still follows.
        """
        if "portal" in self.__dict__:
            return self.portal
        raw = self.table("portal_log")
        return loaders.load_portal_log(raw.filter(F.col("op_type").contains(op_type)) if op_type else raw)

    @cached_property
    def classified(self) -> DataFrame:
        # The cascade reads the attempts several times (counts, then tagging), so
        # they are held while it runs; the tagged result is then stored once, so
        # every report of the job reads it and a lost executor does not repeat
        # the cascade.
        attempts = A.login_attempts(self.portal_prefiltered(C.LOGIN_ATTEMPT_OP)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return A.classify_attempts(attempts).checkpoint(eager=True)
        finally:
            attempts.unpersist()

    @cached_property
    def normal(self) -> DataFrame:
        return A.normal_logins(self.classified)

    def tier(self, login_class: str) -> DataFrame:
        return A.tier_groups(self.classified, login_class)

    @cached_property
    def attacks(self) -> DataFrame:
        return A.attack_rows({c: self.tier(c) for c in A.SCAN_TYPES})

    @cached_property
    def normal_outcomes(self) -> DataFrame:
        return A.normal_outcomes(self.normal, self.controllers)

    @cached_property
    def attack_outcomes(self) -> DataFrame:
        return A.attack_outcomes(self.attacks, self.controllers)

    @cached_property
    def successful(self) -> DataFrame:
        return A.successful_logins(self.portal_prefiltered(C.LOGIN_ATTEMPT_OP))

    # raw feeds
    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    def feed_fields(self, feed: str, keep_line: bool = False) -> DataFrame:
        split = feeds.split_feeds(self.raw_lines, {feed: feeds.FEEDS[feed]})
        split = split.filter(F.col("reason").isNull())
        cols = ["feed", "src_file", "line_no", "fields"] + (["line"] if keep_line else [])
        return split.select(*cols)

    @cached_property
    def radius(self) -> DataFrame:
        # Stored once: the parse is the expensive part, and a stored table stops
        # the optimizer from pushing later filters (inferred join-key checks)
        # back into the parsing expressions, which would repeat them per row.
        return loaders.load_radius_log(self.feed_fields("radius")).checkpoint(eager=True)

    @cached_property
    def access_hits(self) -> DataFrame:
        # Stored once for the same reason as the RADIUS table.
        return loaders.load_access_log(self.feed_fields("access"), self.pages).checkpoint(eager=True)

    @cached_property
    def provisioning_lines(self) -> DataFrame:
        return self.feed_fields("cboss", keep_line=True).unionByName(
            self.feed_fields("cboss_do", keep_line=True))

    @cached_property
    def provisioning(self) -> DataFrame:
        return loaders.load_provisioning(self.provisioning_lines)

    # usage and subscribers
    @cached_property
    def usage(self) -> DataFrame:
        return loaders.load_usage(self.table("usage_records"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return loaders.load_subscriptions(self.table("subscriptions"))

    @cached_property
    def packages(self) -> DataFrame:
        return loaders.load_packages(self.table("wlan_packages"))

    @cached_property
    def cookies(self) -> DataFrame:
        return loaders.load_cookies(self.table("wlan_cookies"))


class Reports(Inputs):
    """Inputs plus the derived report stages shared by several jobs."""

    def store_shared(self, *names: str) -> "Reports":
        """Checkpoint stages that one job reads several times, cutting their lineage."""
        for name in names:
            self.use(**{name: getattr(self, name).checkpoint(eager=True)})
        return self

    @cached_property
    def carrier_prefixes(self) -> DataFrame:
        return self.table("carrier_prefixes")

    @cached_property
    def challenge_by_controller(self) -> DataFrame:
        from ..operators import diagnosis as D
        return D.challenge_errors_by_controller(self.normal, self.controllers)

    @cached_property
    def challenge(self) -> DataFrame:
        from ..operators import diagnosis as D
        return D.challenge_errors(self.challenge_by_controller)

    @cached_property
    def events(self) -> DataFrame:
        from ..operators import diagnosis as D
        return D.challenge_error_events(self.normal, self.radius, self.controllers)

    @cached_property
    def auth_errors(self) -> DataFrame:
        from ..operators import diagnosis as D
        return D.auth_errors(self.normal, self.radius, self.controllers)

    @cached_property
    def radius_errors(self) -> DataFrame:
        from ..operators import diagnosis as D
        return D.radius_errors(self.normal, self.radius, self.segments)

    @cached_property
    def located(self) -> DataFrame:
        from ..operators import traffic as W
        return W.locate_access_hits(self.access_hits, self.segments)

    @cached_property
    def online(self) -> DataFrame:
        from ..operators import traffic as W
        return W.online_ips(self.portal, self.segments)

    @cached_property
    def portal_addresses(self) -> DataFrame:
        # Stored once: the addresses online and the pages pushed both come from it.
        from ..operators import funnel as FN
        return FN.portal_addresses(self.portal_prefiltered()).checkpoint(eager=True)

    @cached_property
    def province_counts(self) -> DataFrame:
        """The table behind both funnels."""
        from ..operators import funnel as FN
        from ..operators import traffic as W
        self.store_together("classified", "portal_addresses", "radius", "access_hits")
        self.use(online=W.locate_addresses(self.portal_addresses.filter("attempted"), self.segments))
        return FN.province_counts(self.traffic, FN.pushed_portals(self.portal_addresses, self.controllers), self.normal_outcomes,
                                  self.attack_outcomes, self.challenge_by_controller, self.auth_errors, self.radius_errors)

    @cached_property
    def visitors(self) -> DataFrame:
        from ..operators import traffic as W
        return W.visitor_rows(self.located, self.online)

    @cached_property
    def flags(self) -> DataFrame:
        from ..operators import traffic as W
        return W.visitor_flags(self.visitors)

    @cached_property
    def traffic(self) -> DataFrame:
        from ..operators import traffic as W
        return W.portal_traffic_day(self.visitors)

    @cached_property
    def intro_day(self) -> DataFrame:
        from ..operators import traffic as W
        return W.intro_visits_day(self.located)

    @cached_property
    def intro_month(self) -> DataFrame:
        from ..operators import traffic as W
        return W.intro_visits_month(self.intro_day, self.online)
