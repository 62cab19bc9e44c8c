"""Raw feed jobs: splitting, quarantine and the provisioning loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import usage as U
from ..sources import feeds, loaders
from .inputs import Reports


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted raw line split into the feed's fields."""
    return feeds.read_feed_lines(Reports(spark, data_dir).raw_lines)


def quarantine_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed raw lines with the reason they were rejected; fails past a feed's limit."""
    rejects = feeds.quarantine_feed_rejects(Reports(spark, data_dir).raw_lines)
    feeds.check_reject_limits(rejects)
    return rejects


def load_provisioning_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisioning transactions of both layouts, typed."""
    return Reports(spark, data_dir).provisioning


def provisioning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisioning lines whose values do not parse."""
    return loaders.provisioning_rejects(Reports(spark, data_dir).provisioning_lines)


def provisioning_outcomes_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisioning transactions per day, business code, operation code and status, with deal times."""
    return U.provisioning_outcomes(Reports(spark, data_dir).provisioning)
