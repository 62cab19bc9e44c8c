"""Web traffic jobs: page hits, visitors, potential users and online addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import traffic as W
from .inputs import Reports


def load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).access_hits


def locate_access_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).located


def visitor_flags_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).flags


def portal_traffic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).traffic


def portal_traffic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return W.portal_traffic_month(r.traffic, r.flags)


def online_ips_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).online


def online_ip_count_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.online_ip_count_day(Reports(spark, data_dir).online)


def online_ip_count_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.online_ip_count_month(Reports(spark, data_dir).online)


def intro_visits_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).intro_day


def page_stats_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.page_stats_day(Reports(spark, data_dir).intro_day)


def intro_visits_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).intro_month


def page_stats_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.page_stats_month(Reports(spark, data_dir).intro_month)
