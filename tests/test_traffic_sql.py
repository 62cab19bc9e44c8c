"""The web traffic jobs agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from wifilens.plans import traffic, traffic_sql

from .conftest import data_dir
from .oracle import assert_matches_sql

CASES = [
    (traffic.load_access_log, traffic_sql.LOAD_ACCESS_LOG),
    (traffic.locate_access_hits, traffic_sql.LOCATE_ACCESS_HITS),
    (traffic.online_ips_day, traffic_sql.ONLINE_IPS_DAY),
    (traffic.online_ip_count_day, traffic_sql.ONLINE_IP_COUNT_DAY),
    (traffic.online_ip_count_month, traffic_sql.ONLINE_IP_COUNT_MONTH),
    (traffic.visitor_flags_day, traffic_sql.VISITOR_FLAGS_DAY),
    (traffic.portal_traffic_day, traffic_sql.PORTAL_TRAFFIC_DAY),
    (traffic.portal_traffic_month, traffic_sql.PORTAL_TRAFFIC_MONTH),
    (traffic.intro_visits_day, traffic_sql.INTRO_VISITS_DAY),
    (traffic.page_stats_day, traffic_sql.PAGE_STATS_DAY),
    (traffic.intro_visits_month, traffic_sql.INTRO_VISITS_MONTH),
    (traffic.page_stats_month, traffic_sql.PAGE_STATS_MONTH),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(job(spark, folder), sql, folder)
