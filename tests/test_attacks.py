"""The attack cascade on hand-built attempts, and the class law on the sample tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from wifilens.operators import attacks as A
from wifilens.plans.inputs import Inputs

from .conftest import data_dir

WRONG = "用户密码错误"
OK = "认证成功"


def _attempts(spark, rows):
    day = dt.date(2024, 2, 1)
    data = [(day, dt.datetime(2024, 2, 1, 8, 0, i), name, ip, ac, "PT115", None, msg, "UA0001")
            for i, (name, ip, ac, msg) in enumerate(rows)]
    return spark.createDataFrame(
        data, "odate date, date_time timestamp_ntz, user_name string, user_ip string, ac_ip string, "
              "stype string, err_type string, detail_info string, user_agent string")


def test_cascade_with_small_thresholds(spark):
    # Account names and addresses are made up for the test.
    rows = ([("a", "10.0.0.1", "172.16.0.1", OK)] * 4            # pair over 3 -> fixed_param
            + [("b", "10.0.0.2", "172.16.0.1", OK)] * 2
            + [("c", "10.0.0.2", "172.16.0.2", OK)]               # address over 2 -> ip
            + [("u1", "10.0.0.3", "172.16.0.1", WRONG)] * 2
            + [("u1", "10.0.0.4", "172.16.0.1", OK)]              # name over 1 wrong -> account
            + [(None, "10.0.0.5", "172.16.0.1", WRONG), (None, "10.0.0.6", "172.16.0.1", WRONG)]  # -> none
            + [("u2", "10.0.0.7", "172.16.0.1", WRONG), ("u2", "10.0.0.8", "172.16.0.1", OK)]     # -> normal
            + [("u3", None, "172.16.0.1", OK)] * 5)               # null address is never tier 1 or 2
    classified = A.classify_attempts(_attempts(spark, rows), 3, 2, 1)
    got = {r["login_class"]: r["attempts"] for r in A.class_summary(classified).collect()}
    assert got == {"fixed_param": 4, "ip": 3, "account": 3, "none": 2, "normal": 7}
    tier = {tuple(r) for r in A.tier_groups(classified, "fixed_param").select("user_ip", "num").collect()}
    assert tier == {("10.0.0.1", 4)}


def test_attackers_are_searched_for_once(spark):
    # Account names and addresses are made up for the test.
    rows = [("a", "10.0.0.1", "172.16.0.1", OK)] * 4 + [("u1", "10.0.0.3", "172.16.0.1", WRONG)] * 2
    attempts, read = _attempts(spark, rows), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    counting = spark.createDataFrame(spark.sparkContext.parallelize(attempts.collect(), 2).map(counted), attempts.schema)
    classes = [r["login_class"] for r in A.classify_attempts(counting, 3, 2, 1).collect()]
    assert sorted(classes) == ["account"] * 2 + ["fixed_param"] * 4
    assert read.value == 4 * len(rows)      # once for each tier, once to mark them


def test_classes_add_up(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    total = A.login_attempts(inputs.portal).count()
    summed = A.class_summary(inputs.classified).agg(F.sum("attempts")).first()[0]
    assert summed == total


def test_attack_sources_match_brute_force(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    got = A.attack_sources(inputs.classified, k=3).toPandas()
    rows = inputs.classified.filter(F.col("login_class").isin("fixed_param", "ip", "account")
                                    & F.col("user_ip").isNotNull()).toPandas()
    per_ip = rows.groupby(["odate", "user_ip"]).size().reset_index(name="attempts")
    for day, grp in per_ip.groupby("odate"):
        top = grp.sort_values(["attempts", "user_ip"], ascending=[False, True]).head(3)
        mine = got[got.odate == day].sort_values("rank")
        assert list(mine["user_ip"]) == list(top["user_ip"])
        assert list(mine["attempts"]) == list(top["attempts"])
        assert list(mine["rank"]) == list(range(1, len(top) + 1))


def test_attack_targets_match_brute_force(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    got = A.attack_targets(inputs.classified, k=3).toPandas()
    rows = inputs.classified.filter(F.col("login_class").isin("fixed_param", "ip", "account")
                                    & F.col("user_name").isNotNull()).toPandas()
    assert len(rows) > 0
    rows["wrong"] = rows["detail_info"] == WRONG
    rows["ok"] = rows["detail_info"] == OK
    per_name = rows.groupby(["odate", "user_name"]).agg(
        attempts=("user_name", "size"), wrong_pwd=("wrong", "sum"), successes=("ok", "sum"),
        sources=("user_ip", "nunique")).reset_index()
    assert set(got.odate) == set(per_name.odate)
    for day, grp in per_name.groupby("odate"):
        top = grp.sort_values(["attempts", "user_name"], ascending=[False, True]).head(3)
        mine = got[got.odate == day].sort_values("rank")
        assert list(mine["user_name"]) == list(top["user_name"])
        for col in ("attempts", "wrong_pwd", "successes", "sources"):
            assert list(mine[col]) == [int(v) for v in top[col]], col
        assert list(mine["rank"]) == list(range(1, len(top) + 1))


def test_attack_targets_on_hand_built_attempts(spark):
    # Account names and addresses are made up for the test: one account past the
    # wrong-password threshold from two addresses, with one success; one ordinary account.
    rows = [("victim", "10.0.0.1", "172.16.0.1", WRONG), ("victim", "10.0.0.2", "172.16.0.1", WRONG),
            ("victim", "10.0.0.1", "172.16.0.2", WRONG), ("victim", "10.0.0.2", "172.16.0.1", OK),
            ("someone", "10.0.0.7", "172.16.0.1", OK)]
    classified = A.classify_attempts(_attempts(spark, rows), 100, 100, 2)
    got = A.attack_targets(classified, k=5).collect()
    assert [(r["rank"], r["user_name"], r["attempts"], r["wrong_pwd"], r["successes"], r["sources"],
             r["controllers"], r["tiers"]) for r in got] == [(1, "victim", 4, 3, 1, 2, 2, ["account"])]


def test_attack_trend_matches_brute_force(spark):
    from wifilens.operators.dims import live_controllers
    inputs = Inputs(spark, data_dir("sf0.01"))
    got = A.attack_trend(inputs.classified, inputs.controllers).toPandas().set_index(["odate", "prov_id"])
    rows = inputs.classified.select("odate", "ac_ip", "user_ip", "login_class").toPandas()
    dim = live_controllers(inputs.controllers).toPandas()
    rows = rows.merge(dim, on="ac_ip", how="inner")
    rows["odate"] = pd.to_datetime(rows["odate"]).dt.to_period("M").dt.to_timestamp().dt.date
    rows["attack"] = rows["login_class"].isin(["fixed_param", "ip", "account"])
    rows["attack_ip"] = rows["user_ip"].where(rows["attack"])
    want = rows.groupby(["odate", "prov_id"]).agg(
        attempts=("login_class", "size"), attack_attempts=("attack", "sum"),
        attack_addresses=("attack_ip", "nunique"))
    assert len(got) == len(want)
    for col in want.columns:
        assert (got.loc[want.index, col] == want[col].astype(int)).all(), col
    tiers = got["fixed_param_attempts"] + got["ip_attempts"] + got["account_attempts"]
    assert (tiers == got["attack_attempts"]).all()
