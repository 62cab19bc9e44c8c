"""Failure diagnosis jobs over normal logins, RADIUS, sessions and cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import classify as C
from ..operators import attacks as A
from ..operators import capacity as CP
from ..operators import diagnosis as D
from ..operators import funnel as FN
from .batch import Store
from .inputs import Reports


def load_radius_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed RADIUS access-request rows."""
    return Reports(spark, data_dir).radius


def password_failures_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return D.password_failures(r.normal, r.controllers)


def carrier_mix_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return D.carrier_mix(r.normal, r.carrier_prefixes, r.controllers)


def status_failures_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return D.status_failures(r.normal, r.subscriptions, r.controllers)


def challenge_errors_by_controller_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).challenge_by_controller


def challenge_errors_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).challenge


def challenge_error_events_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).events


def errors_while_online_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return D.errors_while_online(r.events, r.usage)


def cookie_conflicts_day(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Reports(spark, data_dir)
    return D.cookie_conflicts(r.events, r.cookies)


def auth_errors_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).auth_errors


def radius_errors_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return Reports(spark, data_dir).radius_errors


def _province_counts(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return Store(spark, store).read("province_counts_day") if store else Reports(spark, data_dir).province_counts


def step_status_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Seven-step login funnel per day and province.

    With ``store``, the folder that the daily runs fill, the funnel comes from their stored counts and no log is read.
    """
    return FN.step_status(_province_counts(spark, data_dir, store))


def auth_funnel_day(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Wide authentication funnel per day and province, from the logs or from the daily runs' ``store``."""
    return FN.auth_funnel(_province_counts(spark, data_dir, store))


def controller_health_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and controller: login load, attack share, failures by stage and sessions carried."""
    r = Reports(spark, data_dir)
    return D.controller_health(r.classified, D.radius_causes_by_controller(r.normal, r.radius), r.usage, r.controllers)


def failure_shift_day(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Login failures whose share moved against the week before, per province: outbreaks stand out."""
    return D.failure_shift(Reports(spark, data_dir).normal_outcomes, days)


def controller_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controllers whose traffic province reports drop or count twice, for want of exactly one live registration."""
    r = Reports(spark, data_dir)
    attempts = A.login_attempts(r.portal_prefiltered(C.LOGIN_ATTEMPT_OP))
    return CP.controller_lookup_gaps(attempts, r.radius, r.usage, r.controllers)
