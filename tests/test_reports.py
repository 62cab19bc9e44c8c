"""Serving reports and estimates checked against brute-force computations."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from wifilens.operators import model as MD
from wifilens.operators import usage as U
from wifilens.plans import reports, traffic, usage
from wifilens.plans.inputs import Reports

from .conftest import data_dir

ORDER_COLS = ["date_time", "odate", "user_name", "user_ip", "ac_ip", "op_type", "stype", "err_type",
              "detail_info", "user_agent"]


def test_search_logs_pages(spark):
    folder = data_dir("sf0.01")
    r = Reports(spark, folder)
    account = reports.most_active_account(r.portal)
    rows = r.portal.filter(F.col("user_name") == account).toPandas()
    rows = rows.sort_values(ORDER_COLS, na_position="last", kind="mergesort").reset_index(drop=True)
    for page in (1, 2, 99):
        got = reports.search_logs(spark, folder, account, page=page, page_size=5).toPandas()
        want = rows.iloc[(page - 1) * 5: page * 5]
        assert list(got["row_num"]) == list(range((page - 1) * 5 + 1, (page - 1) * 5 + 1 + len(want)))
        assert list(got["date_time"]) == list(want["date_time"])


def test_account_timeline_order(spark):
    folder = data_dir("sf0.01")
    got = reports.account_timeline(spark, folder).toPandas()
    assert list(got["seq"]) == list(range(1, len(got) + 1))
    rank = {"portal": 0, "radius": 1, "usage": 2, "provisioning": 3}
    keys = list(zip(got["event_time"].isna(), got["event_time"].fillna(pd.Timestamp.max),
                    got["source"].map(rank)))
    assert keys == sorted(keys)
    assert set(got["source"]) >= {"portal", "usage"}


def test_top_error_controllers(spark):
    folder = data_dir("sf0.01")
    got = reports.top_error_controllers(spark, folder, k=3).toPandas()
    assert got.groupby(["odate", "reason"])["rank"].max().max() <= 3
    for _, grp in got.groupby(["odate", "reason"]):
        assert list(grp.sort_values("rank")["err_num"]) == sorted(grp["err_num"], reverse=True)


def test_scope_and_export(spark):
    folder = data_dir("sf0.01")
    r = Reports(spark, folder)
    viewer = r.table("report_grants").select(F.min("user_id")).first()[0]
    allowed = {x[0] for x in r.table("report_grants").filter(F.col("user_id") == viewer).select("prov_code").collect()}
    scoped = reports.scope_to_provinces(spark, folder, viewer)
    assert {x[0] for x in scoped.select("prov_id").distinct().collect()} <= allowed
    nobody = reports.scope_to_provinces(spark, folder, -12345)
    assert nobody.count() == 0
    exported = reports.export_report(spark, folder)
    assert exported.count() == traffic.portal_traffic_day(spark, folder).count()
    assert exported.columns[1] == "prov_name"


def test_approximations(spark):
    folder = data_dir("sf0.01")
    exact = {(r["odate"], r["node_id"]): r["active_user"] for r in usage.active_users_month(spark, folder)
             .filter(F.col("stat_type") == 2).collect()}
    for r in usage.approx_active_users_month(spark, folder).collect():
        want = exact.get((r["odate"], r["node_id"]), 0)
        assert abs(r["active_user_est"] - want) <= 0.05 * want
    per_user = (Reports(spark, folder).usage.filter(F.col("user_name").isNotNull())
                .groupBy(U.month_of().alias("odate"), "node_id", "user_name")
                .agg(F.sum("wlan_time").alias("t")).toPandas())
    got = usage.approx_usage_quantiles_month(spark, folder).toPandas()
    for _, row in got.iterrows():
        totals = sorted(per_user[(per_user.odate == row.odate) & (per_user.node_id == row.node_id)]["t"])
        n = len(totals)
        assert n == row.accounts
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(totals) if v == row[col]]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_attack_model_held_out(spark):
    features = MD.address_features(Reports(spark, data_dir("sf0.01")).classified)
    train, test = features.randomSplit([0.7, 0.3], seed=7)
    model = MD.fit_attack_model(train)
    scored = MD.score_addresses(model, test)
    acc = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_top_error_controllers_brute_force(spark):
    import ipaddress
    folder = data_dir("sf0.01")
    r = Reports(spark, folder)
    cha = r.challenge_by_controller.toPandas().rename(columns={"err_reason": "reason"})
    rad = r.radius_errors.toPandas()
    parts = [cha[["odate", "reason", "prov_id", "nas_ip", "err_num"]]]
    for c in ("limit3", "wrong_pwd", "dns_not_found", "eap_timeout"):
        part = rad[["odate", "prov_id", "ac_ip", c]].rename(columns={"ac_ip": "nas_ip", c: "err_num"})
        part["reason"] = c
        parts.append(part[part.err_num != 0])
    cands = pd.concat(parts)
    cands["ipn"] = cands["nas_ip"].map(lambda x: int(ipaddress.IPv4Address(x)))
    cands = cands.sort_values(["odate", "reason", "err_num", "ipn", "prov_id"], ascending=[True, True, False, True, True])
    cands["rank"] = cands.groupby(["odate", "reason"]).cumcount() + 1
    want = {tuple(x) for x in cands[cands["rank"] <= 4][["odate", "reason", "rank", "prov_id", "nas_ip", "err_num"]]
            .itertuples(index=False)}
    got = {tuple(x) for x in reports.top_error_controllers(spark, folder, k=4).collect()}
    assert got == want


def test_controller_health_matches_brute_force(spark):
    from wifilens.plans import diagnosis
    folder = data_dir("sf0.01")
    r = Reports(spark, folder)
    got = diagnosis.controller_health_day(spark, folder).toPandas()
    assert not got.duplicated(["odate", "ac_ip"]).any()
    got = got.set_index(["odate", "ac_ip"])

    att = r.classified.filter(F.col("ac_ip").isNotNull()).toPandas()
    att["attack"] = att["login_class"].isin(["fixed_param", "ip", "account"])
    att["normal"] = att["login_class"] == "normal"
    att["normal_ok"] = att["normal"] & (att["detail_info"] == "认证成功")
    want = att.groupby(["odate", "ac_ip"]).agg(
        attempts=("ac_ip", "size"), attack_attempts=("attack", "sum"),
        normal_attempts=("normal", "sum"), normal_successes=("normal_ok", "sum"))
    for col in want.columns:
        assert (got.loc[want.index, col] == want[col].astype(int)).all(), col

    ses = r.usage.toPandas().rename(columns={"nas_ip": "ac_ip"})
    want_s = ses.groupby(["odate", "ac_ip"]).agg(
        sessions=("ac_ip", "size"), session_users=("user_name", "nunique"), online_time=("wlan_time", "sum"))
    for col in want_s.columns:
        assert (got.loc[want_s.index, col] == want_s[col].astype(int)).all(), col

    # Rows come only from controllers seen in some log, and every log's total is kept.
    seen = set(want.index) | set(want_s.index)
    cha = r.challenge_by_controller.toPandas()
    seen |= set(zip(cha["odate"], cha["nas_ip"]))
    assert set(got.index) >= seen
    assert got["challenge_errors"].sum() == cha["err_num"].sum()
    assert got["attempts"].sum() == len(att)
    rate = got["normal_failure_rate"].dropna()
    assert ((rate >= 0) & (rate <= 1)).all()
