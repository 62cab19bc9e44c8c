"""Stored days: files taken by arrival day, loaded again and merged, without losing or doubling rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wifilens.functions.classify import LOGIN_ATTEMPT_OP
from wifilens.operators import maintenance as M
from wifilens.operators import stored_days as SD
from wifilens.plans import portal, replay
from wifilens.sources.parts import PartStore

from .conftest import data_dir


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_replay_restates_touched_days_only(spark, tmp_path):
    source, store = data_dir("sf0.001"), str(tmp_path / "store")
    log = spark.read.parquet(f"{source}/portal_log.parquet")
    segments = spark.read.parquet(f"{source}/ip_segments.parquet")
    early = F.col("src_file") < "monitor_20240205"
    part_store = PartStore(spark, store)
    replay.take_arrivals(part_store, log.filter(early), segments)
    untouched = {p for p in part_store.days("login_classes") if p.odate < dt.date(2024, 2, 3)}
    result = replay.replay_arrival_days(spark, source, store)
    assert rows_of(result.select("odate", "login_class", "attempts")) == rows_of(portal.split_portal_logins_day(spark, source))

    arrivals = {}
    for r in (log.filter("date_time is not null and ac_ip is not null")
              .select(F.to_date("date_time").alias("odate"), F.regexp_extract("src_file", r"monitor_(\d{8})", 1).alias("a"))
              .distinct().collect()):
        arrivals.setdefault(r["odate"], set()).add(r["a"])
    for r in result.collect():
        days = arrivals[r["odate"]]
        assert r["runs"] == len(days)
        assert (r["last_arrival_day"].strftime("%Y%m%d") if r["last_arrival_day"] else "") == max(days)

    again = PartStore(spark, store)
    assert untouched <= set(again.parts)
    assert rows_of(replay.replay_arrival_days(spark, source, store)) == rows_of(result)
    assert set(PartStore(spark, store).parts) == set(again.parts)


def test_days_are_restated_from_one_read_of_the_log(spark, tmp_path):
    # Accounts and addresses are made up for the test; some are missing, and one attempt comes twice.
    day, later, read = dt.date(2024, 2, 1), dt.date(2024, 2, 2), spark.sparkContext.accumulator(0)
    rows = [(day, "u1", "10.0.0.1", "10.9.9.9", LOGIN_ATTEMPT_OP)] * 2 + [
        (day, None, None, "10.9.9.9", LOGIN_ATTEMPT_OP), (day, "u2", "10.0.0.2", None, LOGIN_ATTEMPT_OP),
        (day, "u3", "10.0.0.3", "10.9.9.9", "other"), (day, "u3", "10.0.0.3", "10.9.9.9", None),
        (later, None, "10.5.0.1", "10.9.9.9", LOGIN_ATTEMPT_OP)]

    def counted(row):
        read.add(1)
        return row

    log = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted),
                                "odate date, user_name string, user_ip string, ac_ip string, op_type string")
    segments = spark.createDataFrame([(5, "10.0.0.0", "10.0.0.9", "live")], "prov_id int, start_ip string, end_ip string, state string")
    store = PartStore(spark, str(tmp_path))
    new, old = replay.restate_days(store, segments, {day, later}, log.withColumn("detail_info", F.lit(None).cast("string")))
    assert read.value == len(rows)
    store.publish(new, old)
    classes = store.read("login_classes").select("odate", "user_name", "user_ip", "login_class")
    assert sorted(map(tuple, classes.collect()), key=str) == sorted(
        [(day, "u1", "10.0.0.1", "normal")] * 2 + [(day, None, None, "normal"), (later, None, "10.5.0.1", "normal")], key=str)
    assert {tuple(r) for r in store.read("online_ips_day").select("odate", "prov_id", "user_ip").collect()} == {
        (day, 5, "10.0.0.1"), (day, 5, "10.0.0.2"), (later, -1, "10.5.0.1")}
    assert old == [] and store.read("online_ips_day").count() == 3


FILES = [("a", dt.date(2024, 2, 1), 1), ("a", dt.date(2024, 2, 2), 2), ("b", dt.date(2024, 2, 1), 3), ("b", dt.date(2024, 2, 1), 3),
         ("c", dt.date(2024, 2, 1), 4)]
SCHEMA = "src_file string, odate date, n int"


def test_files_load_again_after_a_merge(spark, tmp_path):
    store = PartStore(spark, str(tmp_path))
    rows = spark.createDataFrame(FILES, SCHEMA)
    SD.load_files(store, "t", rows, rows.select("src_file"))
    assert sorted((p.odate.day, p.rows) for p in store.parts) == [(1, 1), (1, 1), (1, 2), (2, 1)]
    SD.merge_parts(store, "t", 3)
    merged = store.parts
    assert sorted((p.odate.day, p.rows) for p in merged) == [(1, 1), (1, 3), (2, 1)]
    SD.merge_parts(store, "t", 3)
    assert store.parts == merged
    assert rows_of(store.read("t").select(*rows.columns)) == rows_of(rows)

    # File b now has one other row, and c has none.
    new = spark.createDataFrame([("b", dt.date(2024, 2, 3), 9)], SCHEMA)
    SD.load_files(store, "t", new, spark.createDataFrame([("b",), ("c",)], "src_file string"))
    reader = PartStore(spark, str(tmp_path))
    assert rows_of(reader.read("t").select(*rows.columns)) == rows_of(rows.filter("src_file = 'a'").unionByName(new))
    assert reader.dropped().count() >= 3


def test_unpublished_parts_do_not_count(spark, tmp_path):
    store = PartStore(spark, str(tmp_path))
    rows = spark.createDataFrame(FILES, SCHEMA)
    store.publish(store.write("t", rows))
    store.write("t", rows)                                  # a run that stopped here
    other = PartStore(spark, str(tmp_path))
    assert other.read("t").count() == len(FILES)
    other.publish(drop=other.days("t", {dt.date(2024, 2, 1)}))
    assert PartStore(spark, str(tmp_path)).read("t").count() == 1


def test_each_day_is_merged_whole(spark):
    source = data_dir("sf0.001")
    found = replay.compact_stored_days(spark, source, most_rows=100).collect()
    loaded = {r["odate"]: r["count"] for r in portal.load_portal_log(spark, source).groupBy("odate").count().collect()}
    assert {r["odate"]: r["stored_rows"] for r in found} == loaded
    assert all(r["parts_after"] == min(r["parts_before"], -(-r["stored_rows"] // 100)) for r in found)


def test_old_days_keep_their_dimensions(spark, tmp_path):
    day, later = dt.date(2024, 2, 1), dt.date(2024, 2, 3)
    created = dt.datetime(2024, 2, 2, 12)
    segments = spark.createDataFrame([(1, 5, "10.0.0.0", "10.1.0.9", None, "live"), (2, 6, "10.1.0.9", "10.1.0.9", created, "pending")],
                                     "idx long, prov_id int, start_ip string, end_ip string, create_time timestamp_ntz, state string")
    controllers = spark.createDataFrame([(1, 7, "10.9.9.9", None, "live"), (2, 8, "10.9.9.9", created, "pending"),
                                         (3, 9, "10.9.9.9", None, "pending")],
                                        "idx long, ac_prov_id int, ac_ip string, create_time timestamp_ntz, state string")
    attempts = spark.createDataFrame([(day, "10.1.0.9", "10.9.9.9")] * 2 + [(later, "10.1.0.9", "10.9.9.9"), (later, None, "10.8.8.8")],
                                     "odate date, user_ip string, ac_ip string")
    store = PartStore(spark, str(tmp_path))
    replay.keep_versions(store, segments, controllers, [day, later])
    kept = store.parts
    replay.keep_versions(store, segments.limit(0), controllers.limit(0), [day, later])
    assert store.parts == kept
    found = M.logins_by_version(attempts, store.read("ip_segments"), store.read("controllers"))
    assert {tuple(r) for r in found.collect()} == {(day, 7, 2, 0), (day, 5, 0, 2), (later, 7, 1, 0), (later, 8, 1, 0),
                                                   (later, 5, 0, 1), (later, 6, 0, 1)}
