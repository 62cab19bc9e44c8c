"""The portal jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from wifilens.plans import portal, portal_sql

from .conftest import data_dir
from .oracle import assert_matches_sql

CASES = [
    (portal.load_portal_log, portal_sql.LOAD_PORTAL_LOG),
    (portal.split_portal_logins_day, portal_sql.SPLIT_PORTAL_LOGINS_DAY),
    (portal.fixed_param_attacks_day, portal_sql.FIXED_PARAM_ATTACKS_DAY),
    (portal.ip_attacks_day, portal_sql.IP_ATTACKS_DAY),
    (portal.account_attacks_day, portal_sql.ACCOUNT_ATTACKS_DAY),
    (portal.normal_logins_day, portal_sql.NORMAL_LOGINS_DAY),
    (portal.successful_logins_day, portal_sql.SUCCESSFUL_LOGINS_DAY),
    (portal.normal_outcomes_day, portal_sql.NORMAL_OUTCOMES_DAY),
    (portal.attack_outcomes_day, portal_sql.ATTACK_OUTCOMES_DAY),
    (portal.attack_outcomes_long_day, portal_sql.ATTACK_OUTCOMES_LONG_DAY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(job(spark, folder), sql, folder)
