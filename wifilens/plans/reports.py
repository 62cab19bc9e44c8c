"""Serving reports built on the day reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as R
from ..session import new_run_dir
from ..sources import feeds, sinks
from .account_index import LOG_TIMES, account_rows
from .inputs import Reports


def top_error_controllers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    r = Reports(spark, data_dir)
    return R.top_error_controllers(r.challenge_by_controller, r.radius_errors, k)


def most_active_account(log: DataFrame) -> str | None:
    """The account name with the most rows in a log (ties by name); one aggregate row reaches the driver."""
    top = (log.filter(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("user_name")).limit(1).collect())
    return top[0]["user_name"] if top else None


def search_logs(spark: SparkSession, data_dir: str, account: str | None = None,
                start: dt.datetime | None = None, end: dt.datetime | None = None,
                page: int = 1, page_size: int = 50, index: str | None = None) -> DataFrame:
    """One page of an account's portal events; the account defaults to the most active one.

    ``index`` is a folder filled by ``account_index.index_logs``; a given account is then looked up there.
    """
    return _search(spark, data_dir, "portal", account, start, end, page, page_size, index)


def _search(spark: SparkSession, data_dir: str, log: str, account: str | None, start: dt.datetime | None,
            end: dt.datetime | None, page: int, page_size: int, index: str | None) -> DataFrame:
    if index is not None and account is not None:
        found = account_rows(spark, index, log, account.partition("@")[0] or account)
        rows = found.select("odate", *(c for c in found.columns if c != "odate"))   # the partition column comes last
    else:
        rows = getattr(Reports(spark, data_dir), log)
        account = account if account is not None else most_active_account(rows)
    return R.search_logs(rows, account, start, end, page, page_size, LOG_TIMES[log])


def search_service_logs(spark: SparkSession, data_dir: str, log: str = "usage", account: str | None = None,
                        start: dt.datetime | None = None, end: dt.datetime | None = None,
                        page: int = 1, page_size: int = 50, index: str | None = None) -> DataFrame:
    """One page of an account's sessions, RADIUS requests or provisioning records, searched as in ``search_logs``."""
    return _search(spark, data_dir, log, account, start, end, page, page_size, index)


def account_timeline(spark: SparkSession, data_dir: str, account: str | None = None, index: str | None = None) -> DataFrame:
    """One account's merged history; the account defaults to the most active portal account.

    With an ``index`` as in ``search_logs`` a given account is looked up there.  Otherwise only raw lines that can name the account are parsed.
    """
    if index is not None and account is not None:
        return R.account_timeline(*(account_rows(spark, index, log, account) for log in ("portal", "radius", "usage", "provisioning")), account)
    r = Reports(spark, data_dir)
    if account is None:
        from ..functions.classify import strip_realm
        account = most_active_account(r.portal.select(strip_realm(F.col("user_name")).alias("user_name")))
    if account is not None:
        r.use(raw_lines=r.raw_lines.filter(feeds.may_name(account)))
    return R.account_timeline(r.portal, r.radius, r.usage, r.provisioning, account)


def scope_to_provinces(spark: SparkSession, data_dir: str, viewer: int | None = None) -> DataFrame:
    """The daily portal traffic report as one viewer may see it (default: the lowest viewer id)."""
    r = Reports(spark, data_dir)
    grants = r.table("report_grants")
    if viewer is None:
        viewer = grants.select(F.min("user_id")).first()[0]
    return R.scope_to_provinces(r.traffic, grants, viewer)


def export_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the labelled daily portal traffic report as CSV and return it."""
    r = Reports(spark, data_dir)
    labelled = R.label_provinces(r.traffic, r.provinces)
    sinks.write_csv_export(labelled, target or new_run_dir(spark, "exports/portal_traffic_day"))
    return labelled
