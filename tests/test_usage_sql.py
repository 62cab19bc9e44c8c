"""The usage jobs agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from wifilens.plans import usage, usage_sql

from .conftest import data_dir
from .oracle import assert_matches_sql

CASES = [
    (usage.load_usage_day, usage_sql.LOAD_USAGE_DAY),
    (usage.active_users_day, usage_sql.ACTIVE_USERS_DAY),
    (usage.active_users_month, usage_sql.ACTIVE_USERS_MONTH),
    (usage.new_active_users_month, usage_sql.NEW_ACTIVE_USERS_MONTH),
    (usage.hotspot_usage_month, usage_sql.HOTSPOT_USAGE_MONTH),
    (usage.hotspot_usage_day, usage_sql.HOTSPOT_USAGE_DAY),
    (usage.roaming_flows, usage_sql.ROAMING_FLOWS),
    (usage.roaming_flows_month, usage_sql.ROAMING_FLOWS_MONTH),
    (usage.usage_summary, usage_sql.USAGE_SUMMARY),
    (usage.usage_bands, usage_sql.USAGE_BANDS),
    (usage.terminal_usage_day, usage_sql.TERMINAL_USAGE_DAY),
    (usage.terminal_usage_month, usage_sql.TERMINAL_USAGE_MONTH),
    (usage.subscriptions_by_plan_day, usage_sql.SUBSCRIPTIONS_BY_PLAN_DAY),
    (usage.plan_usage_month, usage_sql.PLAN_USAGE_MONTH),
    (usage.peak_sessions_day, usage_sql.PEAK_SESSIONS_DAY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(job(spark, folder), sql, folder)
