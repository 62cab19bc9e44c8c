"""Session usage jobs: active users, terminals, new users, hotspots, plans and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import capacity as CP
from ..operators import usage as U
from .inputs import Reports


def load_usage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).usage


def load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).subscriptions


def load_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).packages


def load_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).cookies


def active_users_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.active_users(Reports(spark, data_dir).usage, "day")


def active_users_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.active_users(Reports(spark, data_dir).usage, "month")


def terminal_usage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return U.terminal_usage(U.pair_sessions_with_logins(r.usage, r.successful, "day"))


def terminal_usage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return U.terminal_usage(U.pair_sessions_with_logins(r.usage, r.successful, "month"), with_volume=False)


def new_active_users_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.new_active_users(Reports(spark, data_dir).usage)


def hotspot_usage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return U.hotspot_usage(r.usage, r.provinces)


def hotspot_usage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotspot report at day grain, with users per hotspot counted within the day."""
    r = Reports(spark, data_dir)
    return U.hotspot_usage(r.usage, r.provinces, "day")


def report_days(portal_log: DataFrame) -> DataFrame:
    """Days that have portal activity: the days the daily reports are run for."""
    return (portal_log.filter(F.col("date_time").isNotNull())
            .select(F.to_date("date_time").alias("odate")).distinct())


def subscriptions_by_plan_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return U.subscriptions_by_plan(r.subscriptions, r.packages, r.provinces,
                                   report_days(r.table("portal_log")))


def roaming_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.roaming_flows(active_users_day(spark, data_dir))


def roaming_flows_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home-to-visited province flows; accounts are distinct over the whole month."""
    return U.roaming_flows(active_users_month(spark, data_dir))


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.usage_summary(active_users_day(spark, data_dir))


def usage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.usage_bands(Reports(spark, data_dir).usage)


def approx_active_users_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.approx_active_users(Reports(spark, data_dir).usage)


def approx_usage_quantiles_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.approx_usage_quantiles(Reports(spark, data_dir).usage)


def plan_usage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plans are used or idle: subscribers, active users, online time and traffic per month and province."""
    r = Reports(spark, data_dir)
    return CP.plan_usage(r.subscriptions, r.packages, r.usage)


def peak_sessions_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest number of sessions online at once per day, for each controller and province."""
    return CP.peak_sessions(Reports(spark, data_dir).usage)
