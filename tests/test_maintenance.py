"""Reruns, batch reloads, dimension promotion and retention decisions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from wifilens.sources import sinks
from wifilens.operators import maintenance as M
from wifilens.plans import maintenance, portal, usage

from .conftest import data_dir


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_rerun_day_empties_only_that_day(spark):
    folder = data_dir("sf0.001")
    loaded = usage.load_usage_day(spark, folder)
    day = loaded.select(F.max("odate")).first()[0]
    stored = maintenance.rerun_day(spark, folder, day)
    assert _bag(stored) == _bag(loaded.filter(F.col("odate") != day), stored.columns)


def test_append_batch_is_idempotent(spark):
    folder = data_dir("sf0.001")
    stored = maintenance.append_batch(spark, folder)
    from wifilens.plans.inputs import Inputs
    from wifilens.sources.loaders import load_portal_log
    expected = load_portal_log(Inputs(spark, folder).table("portal_log"), keep_source=True)
    assert _bag(stored) == _bag(expected, stored.columns)
    assert stored.count() == portal.load_portal_log(spark, folder).count()


def test_promotion(spark):
    rows = [(1, "live", dt.datetime(2024, 1, 1)), (2, "pending", dt.datetime(2024, 2, 1, 23, 0)),
            (3, "pending", dt.datetime(2024, 2, 2)), (4, "pending", None)]
    dim = spark.createDataFrame(rows, "idx long, state string, create_time timestamp_ntz")
    got = {r["idx"]: r["state"] for r in M.promote_dimension_rows(dim, dt.date(2024, 2, 1)).collect()}
    assert got == {1: "live", 2: "live", 3: "pending", 4: "pending"}


def test_retention_plan(spark):
    rows = [("locate_access_hits", dt.date(2024, 2, 28)), ("locate_access_hits", dt.date(2024, 2, 29)),
            ("online_ips_day", dt.date(2024, 1, 29)), ("online_ips_day", dt.date(2024, 1, 30)),
            ("load_usage_day", dt.date(2023, 8, 27))]
    stored = spark.createDataFrame(rows, "table_name string, odate date")
    on_first = {(r[0], r[1]): r[2] for r in M.retention_plan(stored, dt.date(2024, 3, 1)).collect()}
    assert on_first == {("locate_access_hits", dt.date(2024, 2, 28)): False,
                        ("locate_access_hits", dt.date(2024, 2, 29)): True,
                        ("online_ips_day", dt.date(2024, 1, 29)): False,
                        ("online_ips_day", dt.date(2024, 1, 30)): True,
                        ("load_usage_day", dt.date(2023, 8, 27)): False}
    mid = {(r[0], r[1]): r[2] for r in M.retention_plan(stored, dt.date(2024, 3, 2)).collect()}
    assert mid[("online_ips_day", dt.date(2024, 1, 29))] is True


def test_late_rows_are_earlier_days(spark):
    late = maintenance.late_portal_rows(spark, data_dir("sf0.01"))
    assert late.filter(F.col("odate") >= F.col("arrival_day")).count() == 0
    assert late.count() > 0


def test_a_corrected_file_leaves_no_old_rows(spark, tmp_path):
    def rows(*made):
        return spark.createDataFrame([(f, dt.date(2024, 2, d), n) for f, d, n in made], "src_file string, odate date, n int")

    path = str(tmp_path / "store")
    first = rows(("a", 1, 1), ("a", 2, 2), ("b", 2, 3))
    sinks.replace_files(first, path, first.select("src_file").distinct())
    corrected = rows(("a", 1, 4))
    stored = sinks.replace_files(corrected, path, corrected.select("src_file"))
    assert {tuple(r) for r in stored.select("src_file", "n").collect()} == {("a", 4), ("b", 3)}
    emptied = sinks.replace_files(rows(("a", 1, 1)).limit(0), path, corrected.select("src_file"))
    assert [tuple(r) for r in emptied.select("src_file", "n").collect()] == [("b", 3)]


def test_loading_new_files_computes_their_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    made = spark.createDataFrame([("a", dt.date(2024, 2, 1), 1), ("b", dt.date(2024, 2, 2), 2)], "src_file string, odate date, n int")
    rows = made.mapInPandas(count, made.schema)
    stored = sinks.replace_files(rows, str(tmp_path / "store"), made.select("src_file"))
    assert stored.count() == 2 and computed.value == 2
