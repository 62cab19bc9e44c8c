"""Physical plan checks and cross-grain laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wifilens.operators.dims import ip_range_lookup
from wifilens.operators.usage import active_users
from wifilens.plans import portal, traffic, usage
from wifilens.plans.inputs import Reports

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_a_hash_join(spark):
    r = Reports(spark, data_dir("sf0.001"))
    plan = _plan(ip_range_lookup(r.access_hits, "user_ip", r.segments, "inner"))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_no_python_in_report_plans(spark):
    folder = data_dir("sf0.001")
    for job in (portal.normal_outcomes_day, traffic.portal_traffic_day, usage.active_users_day):
        plan = _plan(job(spark, folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def _expanded(spark, period):
    """What the plan copies for each grouping of the active users."""
    usage_rows = spark.range(3).selectExpr(
        "date'2024-02-01' AS odate", "1 AS node_id", "2 AS bms_node_id", "'10.0.0.1' AS nas_ip", "string(id) AS user_name",
        "'WEB' AS user_domain", "1 AS authen_type", "1L AS wlan_time", "1L AS input_octets", "1L AS output_octets")
    plan = active_users(usage_rows, period)._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Expand " in line]


def test_daily_groupings_copy_no_accounts(spark):
    expanded = _expanded(spark, "day")
    assert expanded and not any("user_name" in line for line in expanded)


def test_monthly_groupings_copy_no_accounts(spark):
    expanded = _expanded(spark, "month")
    assert expanded and not any("user_name" in line for line in expanded)


def test_attempt_filter_reaches_the_scan(spark):
    plan = _plan(Reports(spark, data_dir("sf0.001")).portal_prefiltered("webauth_logon"))
    assert "StringContains(op_type,webauth_logon)" in plan


def test_monthly_counts_between_daily_max_and_sum(spark):
    folder = data_dir("sf0.01")
    day = traffic.online_ip_count_day(spark, folder).groupBy(
        F.trunc("odate", "month").alias("odate"), "prov_id").agg(
        F.max("user_ip_num").alias("mx"), F.sum("user_ip_num").alias("sm"))
    month = traffic.online_ip_count_month(spark, folder)
    joined = month.join(day, ["odate", "prov_id"])
    assert joined.count() == month.count()
    assert joined.filter((F.col("user_ip_num") < F.col("mx")) | (F.col("user_ip_num") > F.col("sm"))).count() == 0
    au_day = usage.active_users_day(spark, folder).filter(F.col("stat_type") == 2).groupBy(
        F.trunc("odate", "month").alias("odate"), "node_id").agg(
        F.max("active_user").alias("mx"), F.sum("active_user").alias("sm"))
    au_month = usage.active_users_month(spark, folder).filter(F.col("stat_type") == 2)
    bad = au_month.join(au_day, ["odate", "node_id"]).filter(
        (F.col("active_user") < F.col("mx")) | (F.col("active_user") > F.col("sm")))
    assert bad.count() == 0


def test_monthly_flows_and_hotspots_between_daily_max_and_sum(spark):
    folder = data_dir("sf0.01")
    keys = ["odate", "home_prov", "visit_prov"]
    day = usage.roaming_flows(spark, folder).groupBy(
        F.trunc("odate", "month").alias("odate"), "home_prov", "visit_prov").agg(
        F.max("active_user").alias("mx"), F.sum("active_user").alias("sm"),
        F.sum("wlan_time").alias("t"), F.sum("in_out_octets").alias("o"))
    month = usage.roaming_flows_month(spark, folder)
    joined = month.join(day, keys)
    assert joined.count() == month.count() == day.count()
    assert joined.filter((F.col("active_user") < F.col("mx")) | (F.col("active_user") > F.col("sm"))).count() == 0
    # Volumes are additive, so the month is exactly the sum of its days.
    assert joined.filter((F.col("wlan_time") != F.col("t")) | (F.col("in_out_octets") != F.col("o"))).count() == 0
    hs_day = usage.hotspot_usage_day(spark, folder).groupBy(
        F.trunc("odate", "month").alias("odate"), "prov_id").agg(
        F.max("pub_hotspot_num").alias("mx"), F.sum("pub_hotspot_num").alias("sm"))
    hs_month = usage.hotspot_usage_month(spark, folder)
    bad = hs_month.join(hs_day, ["odate", "prov_id"]).filter(
        (F.col("pub_hotspot_num") < F.col("mx")) | (F.col("pub_hotspot_num") > F.col("sm")))
    assert bad.count() == 0


def test_every_period_has_every_province(spark):
    from wifilens.operators import usage as U
    provinces = spark.createDataFrame([(1,), (2,)], "prov_id int")
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("2024-01-02",), ("2024-01-03",)],
                                 "d string").select(F.to_date("d").alias("odate"))
    assert U.periods_by_province(days, provinces).count() == 6
    assert U.periods_by_province(days.limit(0), provinces).count() == 0


def test_more_sessions_take_more_tasks(spark, monkeypatch):
    from wifilens.operators import usage as U
    keys = ", ".join(f"{k} {'string' if k == 'acip' else 'int'}" for k in U.U1_KEYS)
    rows = [(dt.date(2024, 2, 1), 1, 1, "172.16.1.1", 1, 1, f"user{i}") for i in range(200)]
    fine = spark.createDataFrame(rows, f"odate date, {keys}, user_name string")
    monkeypatch.setattr(U, "SESSIONS_PER_TASK", 10)
    marked, marks = U._mark_first_rows(fine, len(rows))
    assert marked.rdd.getNumPartitions() == 20
    assert marked.agg(F.sum(marks[frozenset()])).first()[0] == len(rows)
