"""Feed quarantine and the provisioning loader agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from wifilens.plans import feeds, feeds_sql

from .conftest import data_dir
from .oracle import assert_matches_sql

CASES = [
    (feeds.quarantine_feed_rejects, feeds_sql.QUARANTINE_FEED_REJECTS),
    (feeds.load_provisioning_day, feeds_sql.LOAD_PROVISIONING_DAY),
    (feeds.provisioning_outcomes_day, feeds_sql.PROVISIONING_OUTCOMES_DAY),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(job(spark, folder), sql, folder)
