"""Serving reports: top controllers, log search, account timelines, scoping and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify as C
from ..functions.ip import ipv4_to_long
from .diagnosis import RADIUS_CAUSE_COLUMNS
from .dims import bounded_broadcast
from .ranking import global_row_number, top_k_per_group


def top_error_controllers(by_controller: DataFrame, radius_err: DataFrame, k: int = 20) -> DataFrame:
    """Per day and failure reason, the k controllers with the most failures."""
    cha = by_controller.select("odate", F.col("err_reason").alias("reason"), "prov_id", "nas_ip", "err_num")
    rad = radius_err.select("odate", "prov_id", F.col("ac_ip").alias("nas_ip"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("reason"), F.col(c).cast("long").alias("err_num"))
          for c in RADIUS_CAUSE_COLUMNS])).alias("_c")).select(
        "odate", "_c.reason", "prov_id", "nas_ip", "_c.err_num").filter(F.col("err_num") != 0)
    cands = cha.unionByName(rad)
    order = [F.col("err_num").desc(), F.col("_ip_num").asc_nulls_last(), F.col("prov_id").asc()]
    ranked = top_k_per_group(cands.withColumn("_ip_num", ipv4_to_long(F.col("nas_ip"))), ["odate", "reason"],
                             order, k, "nas_ip")
    return ranked.select("odate", "reason", "rank", "prov_id", "nas_ip", "err_num")


def _wall_clock(at: dt.datetime) -> Column:
    """The time as written, whatever zone the driver or the session is in."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def search_logs(log: DataFrame, account: str | None, start: dt.datetime | None = None,
                end: dt.datetime | None = None, page: int = 1, page_size: int = 50,
                time_col: str = "date_time") -> DataFrame:
    """One page of an account's rows of a log in ``[start, end)``, by time and then by the other columns."""
    rows = log.filter(F.col("user_name") == F.lit(account))
    if start is not None:
        rows = rows.filter(F.col(time_col) >= _wall_clock(start))
    if end is not None:
        rows = rows.filter(F.col(time_col) < _wall_clock(end))
    order = [F.col(c).asc_nulls_last() for c in [time_col] + [c for c in log.columns if c != time_col]]
    first = (page - 1) * page_size
    window = rows.orderBy(*order).offset(first).limit(page_size)
    numbered = window.withColumn("row_num", F.row_number().over(Window.orderBy(*order)) + F.lit(first))
    return numbered.select(F.col("row_num").cast("long"), *log.columns)


def account_timeline(portal: DataFrame, radius: DataFrame, usage: DataFrame, provisioning: DataFrame,
                     account: str) -> DataFrame:
    """One account's events from four logs merged into one time-ordered history."""
    def matches(col: str) -> Column:
        return C.strip_realm(F.col(col)) == F.lit(account)

    events = [
        portal.filter(matches("user_name")).select(
            F.col("date_time").alias("event_time"), F.lit("portal").alias("source"),
            F.col("detail_info").alias("detail"), F.lit(0).alias("_src")),
        radius.filter(matches("user_name")).select(
            F.col("date_time").alias("event_time"), F.lit("radius").alias("source"),
            F.col("result").alias("detail"), F.lit(1).alias("_src")),
        usage.filter(matches("user_name")).select(
            F.coalesce("start_time", "time_stamp").alias("event_time"), F.lit("usage").alias("source"),
            F.col("nas_identifier").alias("detail"), F.lit(2).alias("_src")),
        provisioning.filter(matches("user_name")).select(
            F.col("log_time").alias("event_time"), F.lit("provisioning").alias("source"),
            F.col("bip_code").alias("detail"), F.lit(3).alias("_src")),
    ]
    df = events[0]
    for e in events[1:]:
        df = df.unionByName(e)
    order = [F.col("event_time").asc_nulls_last(), F.col("_src").asc(), F.col("detail").asc_nulls_last()]
    return global_row_number(df, order, "seq").select(
        F.col("seq").cast("long"), "event_time", "source", "detail")


def scope_to_provinces(report: DataFrame, grants: DataFrame, viewer: int) -> DataFrame:
    """Rows of a province report visible to one viewer (each row once)."""
    allowed = bounded_broadcast(grants.filter(F.col("user_id") == viewer)
                                .select(F.col("prov_code").alias("prov_id")).distinct(), "report_grants")
    return report.join(allowed, "prov_id", "left_semi").select(*report.columns)


def label_provinces(report: DataFrame, provinces: DataFrame) -> DataFrame:
    """Replace ``prov_id`` by the province name (null when unknown)."""
    names = bounded_broadcast(provinces.select("prov_id", "prov_name"), "provinces")
    cols = [F.col("prov_name") if c == "prov_id" else F.col(c) for c in report.columns]
    return report.join(names, "prov_id", "left").select(*cols)
