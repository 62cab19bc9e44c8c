"""The funnels on small tables: missing reports, rows without a province, several controllers, midnight."""

from __future__ import annotations

import datetime as dt

from wifilens.functions import classify as C
from wifilens.operators import funnel as FN

DAY = dt.date(2024, 2, 5)
KEYS = "odate date, prov_id int, "
OUTCOMES = sorted({*FN.NETWORK_COLUMNS, *FN.PRE_CHALLENGE_COLUMNS, "other_errors", "failed_total", "success_total"})


def _counts(spark, traffic=(), pushed=(), normal=(), attack=(), challenge=(), auth=(), radius=()):
    """Counts from rows of (province, values); outcomes are given by name, the rest of their columns is 0."""
    def rows(values, columns):
        return spark.createDataFrame([(DAY, *v) for v in values], KEYS + ", ".join(f"{c} long" for c in columns))

    def outcomes(values):
        return rows([(prov, *(given.get(c, 0) for c in OUTCOMES)) for prov, given in values], OUTCOMES)

    return FN.province_counts(
        rows(traffic, ["success_num", "pv_num"]), rows(pushed, ["pushed"]), outcomes(normal), outcomes(attack),
        rows(challenge, ["err_num"]), rows(auth, ["connected_num", "blocked_num", "bas_err_num"]),
        rows(radius, ["limit3", "wrong_pwd", "dns_not_found", "eap_timeout"]))


def _steps(counts):
    return sorted((r["prov_id"] or 0, r["step"], r["success_num"], r["failed_num"], r["network_failed_num"])
                  for r in FN.step_status(counts).collect())


def test_all_stages_of_one_province(spark):
    counts = _counts(
        spark, traffic=[(1, 80, 100)], pushed=[(1, 70)],
        normal=[(1, {"success_total": 50, "failed_total": 9, "obs_failed": 4}), (1, {"success_total": 10, "other_errors": 1})],
        attack=[(1, {"success_total": 2, "failed_total": 30, "cha_bas_err": 5})],
        challenge=[(1, 3), (1, 4)], auth=[(1, 6, -1, 0)], radius=[(1, 1, 1, 0, 0), (1, 0, 0, 0, 5)])
    assert _steps(counts) == [
        (1, 1, 80, 20, 0), (1, 2, 70, 10, 0), (1, 3, 64, 69, 14), (1, 4, 60, 9, 0), (1, 5, 53, 7, 0), (1, 6, 48, 5, 0),
        (1, 7, 43, 5, 0), (1, 7, 46, 2, 0)]
    assert FN.auth_funnel(counts).first()[1:] == (1, 100, 80, 102, 70, 66, 59, 54, 47)


def test_missing_reports_end_the_funnel(spark):
    counts = _counts(spark, traffic=[(1, 8, 10)], normal=[(1, {"success_total": 5}), (2, {"success_total": 6})],
                     auth=[(1, 1, -1, 0)], radius=[(1, 1, 0, 0, 0)])
    assert _steps(counts) == [(1, 1, 8, 2, 0), (1, 4, 5, 0, 0), (2, 4, 6, 0, 0)]
    assert [r[1:] for r in FN.auth_funnel(counts).collect()] == [(1, 10, 8, 0, 5, 5, 0, 0, 0)]


def test_rows_without_a_province_match_nothing(spark):
    counts = _counts(spark, traffic=[(None, 8, 10)], pushed=[(None, 7)], normal=[(None, {"success_total": 5})],
                     attack=[(None, {"success_total": 1})], challenge=[(None, 1)])
    assert _steps(counts) == [(0, 1, 8, 2, 0), (0, 4, 5, 0, 0)]
    assert FN.auth_funnel(counts).first()[1:] == (None, 10, 8, 0, 0, 0, 0, 0, 0)


def test_no_rows_at_all(spark):
    assert _steps(_counts(spark)) == [] and FN.auth_funnel(_counts(spark)).count() == 0


def test_midnight_belongs_to_two_days(spark):
    midnight, noon = dt.datetime(2024, 2, 5), dt.datetime(2024, 2, 5, 12)
    portal = spark.createDataFrame(
        [(DAY, midnight, "10.0.0.1", "9.9.9.9", C.LOGIN_ATTEMPT_OP), (DAY, noon, "10.0.0.1", "9.9.9.9", None),
         (DAY, noon, None, "9.9.9.9", None), (DAY, noon, "10.0.0.2", "8.8.8.8", None)],
        "odate date, date_time timestamp_ntz, user_ip string, ac_ip string, op_type string")
    controllers = spark.createDataFrame([("9.9.9.9", 3, "live"), ("8.8.8.8", 4, "pending")], "ac_ip string, ac_prov_id int, state string")
    addresses = FN.portal_addresses(portal)
    assert {tuple(r) for r in FN.pushed_portals(addresses, controllers).collect()} == {(DAY, 3, 2), (DAY - dt.timedelta(1), 3, 1)}
    assert {r["user_ip"] for r in addresses.filter("attempted").collect()} == {"10.0.0.1"}
