"""Portal web traffic: located page hits, visitor flags, conversion and online addresses.

Daily state (located hits, visitor flags, online addresses, intro visits) is
what the monthly reports roll up, so months never rescan raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify as C
from ..functions.ip import is_ipv4
from .dims import ip_range_lookup

HOME_PAGE = 1
NO_PAGE = -1
HTTP_OK = 200


def month_of(col: str = "odate") -> F.Column:
    return F.trunc(F.col(col), "month")


def locate_access_hits(hits: DataFrame, segments: DataFrame) -> DataFrame:
    """Page hits placed in the province of each live range containing the address."""
    valid = hits.filter(is_ipv4(F.col("user_ip")))
    located = ip_range_lookup(valid, "user_ip", segments, "inner")
    return (located.groupBy("odate", "prov_id", "user_ip", "page_type", "status_code")
            .agg(F.sum("p_count").cast("long").alias("p_count")))


def online_ips(portal: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct addresses per day with any login attempt; province of each containing range, else -1."""
    return locate_addresses(portal.filter((F.col("op_type") == C.LOGIN_ATTEMPT_OP) & F.col("user_ip").isNotNull()), segments)


def locate_addresses(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Each day's distinct addresses with the province of each containing range, else -1."""
    ips = rows.select("odate", "user_ip").distinct()
    return ip_range_lookup(ips, "user_ip", segments, "left").select("odate", "prov_id", "user_ip")


def online_ip_count_day(online: DataFrame) -> DataFrame:
    return (online.filter(F.col("prov_id") != NO_PAGE).groupBy("odate", "prov_id")
            .agg(F.count("*").alias("user_ip_num")))


def online_ip_count_month(online: DataFrame) -> DataFrame:
    return (online.filter(F.col("prov_id") != NO_PAGE)
            .groupBy(month_of().alias("odate"), "prov_id")
            .agg(F.count_distinct("user_ip").alias("user_ip_num")))


def visitor_rows(located: DataFrame, online: DataFrame) -> DataFrame:
    """One row per (odate, prov_id, user_ip) with flags and the hit sums the reports need.

    Address-level flags look at the address's hits in every province that day.
    The window is per (day, address) over already aggregated hits, so each
    window partition holds at most a few rows (ranges x pages x statuses).
    """
    page = F.col("page_type")
    per_key = located.groupBy("odate", "prov_id", "user_ip").agg(
        F.max(F.col("status_code") == HTTP_OK).alias("_ok"),
        F.max(page == HOME_PAGE).alias("_home"),
        F.max(~page.isin(NO_PAGE, HOME_PAGE)).alias("_intro"),
        F.max((page == HOME_PAGE) & (F.col("status_code") == HTTP_OK)).alias("_home_ok"),
        F.sum(F.when((page == HOME_PAGE) & (F.col("status_code") == HTTP_OK), F.col("p_count"))
              .otherwise(F.lit(0))).cast("long").alias("_success_hits"),
        F.sum(F.when(page == HOME_PAGE, F.col("p_count")).otherwise(F.lit(0))).cast("long").alias("_pv_hits"))
    addr = Window.partitionBy("odate", "user_ip")
    online_keys = online.select("odate", "user_ip").distinct().withColumn("_online", F.lit(True))
    rows = (per_key.withColumn("_addr_home", F.max("_home").over(addr))
            .withColumn("_addr_intro", F.max("_intro").over(addr))
            .join(online_keys, ["odate", "user_ip"], "left"))
    potential = F.col("_ok") & F.col("_addr_home") & F.col("_online").isNull()
    return rows.select(
        "odate", "prov_id", "user_ip",
        F.when(potential, 1).otherwise(0).alias("potential_user"),
        F.when(F.col("_addr_intro"), 1).otherwise(0).alias("intro_page"),
        F.when(F.col("_addr_home"), 1).otherwise(0).alias("uv_flag"),
        "_home_ok", "_success_hits", "_pv_hits")


def visitor_flags(visitors: DataFrame) -> DataFrame:
    return visitors.select("odate", "prov_id", "user_ip", "potential_user", "intro_page", "uv_flag")


def portal_traffic_day(visitors: DataFrame) -> DataFrame:
    """Home-page views, visitors and potential users per day and province."""
    pot = F.col("potential_user") == 1
    return visitors.groupBy("odate", "prov_id").agg(
        F.sum("_success_hits").cast("long").alias("success_num"),
        F.sum("_pv_hits").cast("long").alias("pv_num"),
        F.count_if(F.col("_home_ok")).alias("uv_num"),
        F.count_if(pot).alias("potential_user_num"),
        F.count_if(pot & (F.col("intro_page") == 1)).alias("intro_page_num"))


def portal_traffic_month(traffic_day: DataFrame, flags: DataFrame) -> DataFrame:
    """Monthly traffic; visitors and potential users judged over the whole month."""
    hits = traffic_day.groupBy(month_of().alias("odate"), "prov_id").agg(
        F.sum("success_num").cast("long").alias("success_num"),
        F.sum("pv_num").cast("long").alias("pv_num"))
    per_ip = flags.groupBy(month_of().alias("odate"), "prov_id", "user_ip").agg(
        F.max("uv_flag").alias("uv"), F.min("potential_user").alias("pot"),
        F.max("intro_page").alias("intro"))
    people = per_ip.groupBy("odate", "prov_id").agg(
        F.count_if(F.col("uv") == 1).alias("uv_num"),
        F.count_if(F.col("pot") == 1).alias("potential_user_num"),
        F.count_if((F.col("pot") == 1) & (F.col("intro") == 1)).alias("intro_page_num"))
    out = hits.join(people, ["odate", "prov_id"], "full")
    return out.select("odate", "prov_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("success_num", "pv_num", "uv_num", "potential_user_num",
                                  "intro_page_num")])


def intro_visits_day(located: DataFrame) -> DataFrame:
    return (located.filter(F.col("page_type") > HOME_PAGE)
            .select("odate", "prov_id", "page_type", "user_ip", "p_count"))


def page_stats_day(intro_day: DataFrame) -> DataFrame:
    return intro_day.groupBy("odate", "prov_id", "page_type").agg(
        F.count_distinct("user_ip").alias("potential_user_num"),
        F.sum("p_count").cast("long").alias("intro_page_num"))


def intro_visits_month(intro_day: DataFrame, online: DataFrame) -> DataFrame:
    """Monthly intro-page hits of addresses with no login attempt anywhere that month."""
    seen = online.select(month_of().alias("odate"), "user_ip").distinct()
    rows = intro_day.withColumn("odate", month_of()).join(seen, ["odate", "user_ip"], "left_anti")
    return (rows.groupBy("odate", "prov_id", "user_ip", "page_type")
            .agg(F.sum("p_count").cast("long").alias("p_count")))


def page_stats_month(intro_month: DataFrame) -> DataFrame:
    return intro_month.groupBy("odate", "prov_id", "page_type").agg(
        F.count("*").alias("potential_user_num"),
        F.sum("p_count").cast("long").alias("intro_page_num"))
