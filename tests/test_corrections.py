"""Small hand-built cases for results that depend on details of the input."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from wifilens.operators import dims, ranking, usage
from wifilens.operators.reports import search_logs
from wifilens.sources import feeds
from wifilens.sources.loaders import PORTAL_COLUMNS


def test_a_month_without_named_accounts_has_bands(spark):
    rows = spark.createDataFrame([(dt.date(2024, 1, 3), None, 5, 1, 1), (dt.date(2024, 2, 3), "a", 5, 1, 1)],
                                 "odate date, user_name string, wlan_time long, input_octets long, output_octets long")
    months = {r.odate for r in usage.usage_bands(rows).select("odate").distinct().collect()}
    assert months == {dt.date(2024, 1, 1), dt.date(2024, 2, 1)}


def test_search_bounds_do_not_depend_on_the_time_zone(spark, monkeypatch):
    row = {c: "x" for c in PORTAL_COLUMNS}
    log = spark.createDataFrame([tuple(row.values())], list(row)).withColumn(
        "date_time", F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        midnight = dt.datetime(2024, 2, 1)
        assert search_logs(log, "x", midnight, midnight + dt.timedelta(seconds=1)).count() == 1
        assert search_logs(log, "x", midnight - dt.timedelta(hours=8), midnight).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_private_use_characters_survive_splitting(spark):
    fields = ["a\ue001bc", "\ue000\ue002", "x[y\ue0020"]
    line = "[".join(f.replace("[", "\\[") for f in fields)
    raw = spark.createDataFrame([("radius", "f", 1, line)], "feed string, src_file string, line_no long, line string")
    assert feeds.read_feed_lines(raw).first().fields == fields


def test_a_grown_table_is_counted_anew(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    assert "hint" in dims.bounded_broadcast(spark.read.parquet(path), max_rows=10)._jdf.queryExecution().logical().toString().lower()
    spark.range(97).write.mode("append").parquet(path)
    assert "hint" not in dims.bounded_broadcast(spark.read.parquet(path), max_rows=10)._jdf.queryExecution().logical().toString().lower()


def test_ranking_spreads_any_hash(spark):
    found = spark.range(20_000).select(F.col("id").cast("string").alias("name"), F.lit(1).alias("g"))
    assert ranking.top_k_per_group(found, ["g"], [F.col("name")], 3, "name").count() == 3
