"""Hot-key numbering gives the same numbers as a window; pairing does not depend on it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from wifilens.operators import usage as U
from wifilens.operators.ranking import global_row_number, row_number_by_key
from wifilens.plans.inputs import Reports

from .conftest import data_dir


def test_row_number_by_key_matches_window(spark):
    # One key holds most rows, as an attacked account would; values are made up for the test.
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", i, i) for i in range(5)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {(r["k"], r["id"]): r["_n"] for r in row_number_by_key(df, ["k"], order, hot_rows=10).collect()}
    want = {(r["k"], r["id"]): r["n"] for r in
            df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert got == want


def test_global_row_number(spark):
    df = spark.range(0, 5000).withColumn("v", (F.col("id") * 7919) % 5000)
    got = [r["row_num"] for r in global_row_number(df, [F.col("v")]).orderBy("v").collect()]
    assert got == list(range(1, 5001))


def test_pairing_independent_of_hot_path(spark):
    r = Reports(spark, data_dir("sf0.001"))
    normal = U.pair_sessions_with_logins(r.usage, r.successful)
    forced = U.pair_sessions_with_logins(r.usage, r.successful, hot_rows=1)
    assert Counter(map(tuple, normal.collect())) == Counter(map(tuple, forced.select(*normal.columns).collect()))
