"""Portal-log jobs: loading, the attack split and login outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attacks as A
from .inputs import Inputs


def load_portal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned portal events by day."""
    return Inputs(spark, data_dir).portal


def split_portal_logins_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per day and login class (three attack tiers, normal, none)."""
    return A.class_summary(Inputs(spark, data_dir).classified)


def fixed_param_attacks_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-1 attacks grouped with counts."""
    return Inputs(spark, data_dir).tier(A.CLASS_FIXED_PARAM)


def ip_attacks_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-2 attacks grouped with counts."""
    return Inputs(spark, data_dir).tier(A.CLASS_IP)


def account_attacks_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-3 attacks grouped with counts."""
    return Inputs(spark, data_dir).tier(A.CLASS_ACCOUNT)


def normal_logins_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal login attempts, one row each."""
    return Inputs(spark, data_dir).normal


def successful_logins_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful attempts of any tier with the realm cut off."""
    return Inputs(spark, data_dir).successful


def normal_outcomes_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal logins per province, account and client type, by outcome."""
    return Inputs(spark, data_dir).normal_outcomes


def attack_outcomes_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack attempts per tier, province, account and client type, by outcome."""
    return Inputs(spark, data_dir).attack_outcomes


def attack_outcomes_long_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attack outcome report unpivoted to one row per outcome id."""
    return A.attack_outcomes_long(Inputs(spark, data_dir).attack_outcomes)


def attack_sources_day(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The day's top attacking client addresses with their volume, reach and tiers."""
    return A.attack_sources(Inputs(spark, data_dir).classified, k)


def attack_targets_day(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The day's most attacked accounts, with wrong-password and successful attack attempts."""
    return A.attack_targets(Inputs(spark, data_dir).classified, k)


def attack_trend_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attack pressure per controller province, with addresses counted over the month."""
    r = Inputs(spark, data_dir)
    return A.attack_trend(r.classified, r.controllers)
