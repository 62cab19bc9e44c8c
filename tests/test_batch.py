"""The daily and monthly entry points run end to end and store what they promise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wifilens.plans import batch, diagnosis, portal, traffic

from .conftest import data_dir


def test_daily_run_stores_day_reports(spark):
    folder = data_dir("sf0.001")
    summary = batch.daily_batch_run(spark, folder)
    tables = {r["table_name"] for r in summary.collect()}
    assert {"load_portal_log", "normal_logins_day", "normal_outcomes_day", "portal_traffic_day",
            "step_status_day", "auth_funnel_day", "active_users_day", "provisioning_outcomes_day",
            "hotspot_usage_day", "controller_health_day"} <= tables
    day = summary.filter(F.col("table_name") == "load_portal_log").select("odate").first()[0]
    want = portal.load_portal_log(spark, folder).filter(F.col("odate") == day).count()
    got = summary.filter((F.col("table_name") == "load_portal_log") & (F.col("odate") == day)).first()["rows"]
    assert got == want


def test_monthly_run_builds_month_reports(spark):
    summary = batch.monthly_batch_run(spark, data_dir("sf0.001"))
    tables = {r["table_name"] for r in summary.collect()}
    assert {"portal_traffic_month", "active_users_month", "terminal_usage_month", "hotspot_usage_month",
            "new_active_users_month", "page_stats_month", "online_ip_count_month", "roaming_flows_month",
            "attack_trend_month"} <= tables


def test_days_gather_in_one_store(spark, tmp_path):
    folder, store = data_dir("sf0.001"), str(tmp_path / "store")
    days = [dt.date(2024, 2, 5), dt.date(2024, 2, 6)]
    for day in days:
        batch.daily_batch_run(spark, folder, day, store)
    stored = batch.Store(spark, store).read("load_portal_log")
    loaded = portal.load_portal_log(spark, folder).filter(F.col("odate").isin(days))
    assert stored.count() == loaded.count() and stored.select(*loaded.columns).exceptAll(loaded).count() == 0

    no_logs = tmp_path / "dimensions"
    for name in ("provinces", "controllers"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{no_logs}/{name}.parquet")
    batch.monthly_batch_run(spark, str(no_logs), days[0], store)
    counted = spark.read.parquet(f"{store}/online_ip_count_month").agg(F.sum("user_ip_num")).first()[0]
    online = traffic.online_ips_day(spark, folder).filter(F.col("odate").isin(days) & (F.col("prov_id") != -1))
    assert counted == online.select("user_ip", "prov_id").distinct().count()

    funnel = diagnosis.auth_funnel_day(spark, str(no_logs), store)
    assert funnel.count() > 0 and sorted(funnel.collect()) == sorted(
        batch.Store(spark, store).read("auth_funnel_day").select(*funnel.columns).collect())


def test_store_replaces_and_expires_days(spark, tmp_path):
    days = [dt.date(2024, 2, d) for d in (5, 6, 7)]
    rows = spark.createDataFrame([(day, 1) for day in days], "odate date, n int")
    store = batch.Store(spark, str(tmp_path))
    for day in [*days, days[1]]:
        store.day("locate_access_hits", rows, day)
    store.day("locate_access_hits", rows.limit(0), days[0])

    def kept():
        return sorted(r["odate"] for r in batch.Store(spark, str(tmp_path)).read("locate_access_hits").collect())

    assert kept() == days[1:]
    store.expire(dt.date(2024, 2, 8))
    assert kept() == days[2:]
    store.expire(dt.date(2024, 2, 7))
    assert kept() == days[1:]


def test_the_lines_of_a_day_are_searched_for_once(spark):
    # Log lines made up for the test: on time, late, early and of another day.
    rows = [("cboss", "cboss_20240202.log", 1, "2024/02/02 08:00:00 {a"), ("cboss", "cboss_20240203.log", 1, "2024/02/02 23:59:59 {b"),
            ("cboss", "cboss_20240202.log", 2, "2024/02/01 08:00:00 {c"), ("cboss", "cboss_20240201.log", 1, "2024/02/01 08:00:00 {d")]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted),
                                  "feed string, src_file string, line_no long, line string")
    arrived, own = batch._lines_of(lines, dt.date(2024, 2, 2))
    for _ in range(2):
        assert {r["line"][-1] for r in arrived.collect()} == {"a", "c"}
        assert {r["line"][-1] for r in own.collect()} == {"a", "b"}
    assert read.value == len(rows)
