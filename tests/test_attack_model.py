"""The attack model finds addresses that behave like attackers below the thresholds."""

from __future__ import annotations

import datetime as dt

from wifilens.functions import classify as C
from wifilens.operators import attacks as A
from wifilens.operators import model as MD

COLUMNS = "odate date, date_time timestamp_ntz, user_name string, user_ip string, ac_ip string, err_type string, detail_info string, user_agent string"


def _attempts(ip: str, number: int, attacks: bool) -> list[tuple]:
    """Made-up login attempts: attackers try one name after the other, users their own one until it works."""
    start, rows = dt.datetime(2024, 2, 5, 8), []
    for i in range(number):
        fails = i % 10 != 0 if attacks else i % 3 == 1
        rows.append((start.date(), start + dt.timedelta(seconds=2 * i if attacks else 4000 * i),
                     f"{ip}-{i if attacks else 0}", ip, "9.9.9.9", "PORTAL" if fails else None,
                     C.MSG_WRONG_PASSWORD if fails else C.MSG_SUCCESS, "script" if attacks else "browser"))
    return rows


def test_slow_attackers_are_suspects(spark):
    rows = []
    for i in range(12):
        rows += _attempts(f"10.0.1.{i}", A.IP_THRESHOLD + 20 + i, attacks=True)
    for i in range(2):
        rows += _attempts(f"10.0.2.{i}", 15 + i, attacks=True)
    for i in range(60):
        rows += _attempts(f"10.0.3.{i}", 1 + i % 12, attacks=False)
    classified = A.classify_attempts(spark.createDataFrame(rows, COLUMNS))
    features = MD.address_features(classified).checkpoint()
    assert features.agg({"label": "sum"}).first()[0] == 12
    scored = MD.score_addresses(MD.fit_attack_model(features), features)
    assert {r["user_ip"] for r in scored.filter("suspect").collect()} == {"10.0.2.0", "10.0.2.1"}


def test_features_do_not_depend_on_volume(spark):
    rows = [r for _ in range(30) for r in _attempts("10.0.0.1", 20, attacks=False)] + _attempts("10.0.0.2", 1, attacks=False)
    tagged = spark.createDataFrame([(*r, A.CLASS_NORMAL) for r in rows], COLUMNS + ", login_class string")
    got = {r["user_ip"]: r for r in MD.address_features(tagged).collect()}
    assert got["10.0.0.1"]["same_name"] == got["10.0.0.1"]["same_agent"] == 1 and got["10.0.0.1"]["wrong_pwd_share"] == 0.35
    assert got["10.0.0.2"]["same_name"] == 0 and got["10.0.0.2"]["success_share"] == 1
