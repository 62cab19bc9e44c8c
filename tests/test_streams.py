"""Streams, run in two waves with a restart between them, end equal to the batch jobs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from wifilens.operators.attacks import login_attempts
from wifilens.operators.dims import controller_lookup
from wifilens.plans import diagnosis, portal, streams, traffic
from wifilens.plans.inputs import Inputs
from wifilens.sources import sinks
from wifilens.streaming import ingest, live

from .conftest import data_dir


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_portal_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    got = streams.stream_portal_ingest(spark, folder)
    assert _bag(got) == _bag(portal.load_portal_log(spark, folder), got.columns)


def test_radius_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    got = streams.stream_radius_ingest(spark, folder)
    assert _bag(got) == _bag(diagnosis.load_radius_log(spark, folder), got.columns)


def _stored_rows(spark):
    """Rows made up for the test: two files, one of which brings rows of the day before, one of them twice."""
    return spark.createDataFrame(
        [("a_20240201.log", "2024-02-01", 1), ("b_20240202.log", "2024-02-01", 2), ("b_20240202.log", "2024-02-01", 2),
         ("b_20240202.log", "2024-02-02", 3)], "src_file string, odate string, n int").withColumn("odate", F.to_date("odate"))


def test_waves_leave_rows_where_they_are_read(spark):
    for wave in streams._waves(_stored_rows(spark)):
        plan = wave._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_stored_part_is_read_back(spark, tmp_path):
    rows = _stored_rows(spark)
    assert _bag(sinks.write_part(rows, str(tmp_path), 0, "odate"), rows.columns) == _bag(rows)
    assert sinks.write_part(rows.limit(0), str(tmp_path), 1, "odate").count() == 0


def test_late_days_are_told_per_file(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(sinks, "write_part", lambda df, *_: written.append(df))
    ingest.record_late_days(_stored_rows(spark), str(tmp_path), 0)
    assert [(r["src_file"], str(r["odate"])) for r in written[0].collect()] == [("b_20240202.log", "2024-02-01")]
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_extract") < plan.index("Aggregate")      # the file's name is parsed after the grouping


def test_access_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    got = streams.stream_access_ingest(spark, folder)
    assert _bag(got) == _bag(traffic.load_access_log(spark, folder), got.columns)


def test_hourly_outcomes_equal_batch(spark):
    folder = data_dir("sf0.001")
    got = streams.stream_login_outcomes_hourly(spark, folder)
    inputs = Inputs(spark, folder)
    rows = controller_lookup(login_attempts(inputs.portal), inputs.controllers)
    want = rows.groupBy(F.date_trunc("hour", "date_time").cast("timestamp_ntz").alias("window_start"), "prov_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("detail_info") == "认证成功").alias("successes"),
        F.count_if(F.col("detail_info") == "用户密码错误").alias("wrong_passwords"))
    assert _bag(got) == _bag(want, got.columns)


def test_tier1_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    threshold = 3
    got = streams.stream_tier1_pairs(spark, folder, threshold=threshold)
    att = login_attempts(Inputs(spark, folder).portal).filter(F.col("user_ip").isNotNull())
    w = Window.partitionBy("odate", "user_ip", "ac_ip").orderBy("date_time")
    ranked = att.withColumn("n", F.row_number().over(w)).withColumn(
        "attempts", F.count("*").over(Window.partitionBy("odate", "user_ip", "ac_ip")))
    want = ranked.filter((F.col("n") == threshold + 1)).select(
        "odate", "user_ip", "ac_ip", "attempts", F.col("date_time").alias("crossed_at"))
    assert got.count() > 0
    assert _bag(got) == _bag(want, got.columns)


def test_order_parts_and_replays_do_not_matter(spark, tmp_path):
    """Files come in reverse, each in two parts, and one batch is replayed."""
    inputs = Inputs(spark, data_dir("sf0.001"))
    rows = inputs.table("portal_log")
    half = F.pmod(F.hash("date_time", "user_name", "user_ip"), F.lit(2))
    late_first = F.when(F.col("src_file") > "monitor_20240207", 0).otherwise(2)
    threshold = 3
    hours = live.hourly_writer(f"{tmp_path}/hours", inputs.controllers)
    pairs = live.pair_writer(f"{tmp_path}/pairs", f"{tmp_path}/emitted", threshold)
    portal_rows = ingest.portal_batch_writer(f"{tmp_path}/store", f"{tmp_path}/late")
    for batch_id in (0, 1, 2, 2, 3):
        batch = rows.filter(late_first + half == batch_id)
        for write in (hours, pairs, portal_rows):
            write(batch, batch_id)
    whole_hours = live.hourly_outcomes(rows, inputs.controllers)
    whole_pairs = live.crossed_pairs(live.pair_times(rows), threshold)
    assert _bag(live.current_hours(spark, f"{tmp_path}/hours")) == _bag(whole_hours)
    assert _bag(live.current_pairs(spark, f"{tmp_path}/emitted")) == _bag(whole_pairs)
    stored = spark.read.parquet(f"{tmp_path}/store")
    batch_rows = portal.load_portal_log(spark, data_dir("sf0.001"))
    assert _bag(stored, batch_rows.columns) == _bag(batch_rows)


def test_many_small_files_take_few_batches(spark, tmp_path):
    rows = spark.range(60).select(F.col("id").alias("line_no"), F.lit("made up for the test").alias("line"),
                                  F.concat(F.lit("f"), F.col("id")).alias("src_file"))
    ingest.land_files(rows, f"{tmp_path}/landing")
    sizes = []
    stream = ingest.file_stream(spark, f"{tmp_path}/landing", ingest.LINE_STREAM_SCHEMA)
    ingest.run_available(stream, lambda batch, _: sizes.append(batch.count()), f"{tmp_path}/checkpoint")
    assert sizes == [60]


def test_pairs_read_only_the_days_of_their_batch(spark, tmp_path):
    """A stored day that a batch has no rows for is left alone: here it can't even be read."""
    rows = Inputs(spark, data_dir("sf0.001")).table("portal_log").persist()
    first, second = [r[0] for r in rows.filter("date_time is not null").select(F.to_date("date_time").alias("d"))
                     .distinct().orderBy("d").limit(2).collect()]
    write = live.pair_writer(f"{tmp_path}/pairs", f"{tmp_path}/emitted", 3)
    write(rows.filter(F.to_date("date_time") == first), 0)
    for part in (tmp_path / "pairs" / "batch_id=0" / f"odate={first}").glob("part-*"):
        part.write_bytes(b"deliberately broken for the test")
    write(rows.filter(F.to_date("date_time") == second), 1)
    want = live.crossed_pairs(live.pair_times(rows.filter(F.to_date("date_time") == second)), 3)
    assert _bag(spark.read.parquet(f"{tmp_path}/emitted/batch_id=1"), want.columns) == _bag(want)
    rows.unpersist()
