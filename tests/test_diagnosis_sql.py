"""The RADIUS loader and diagnosis reports agree with their reference SQL."""

from __future__ import annotations

import os

import pytest

from wifilens.plans import diagnosis, diagnosis_sql

from .conftest import data_dir
from .oracle import assert_matches_sql

CASES = [
    (diagnosis.load_radius_log, diagnosis_sql.LOAD_RADIUS_LOG),
    (diagnosis.password_failures_day, diagnosis_sql.PASSWORD_FAILURES_DAY),
    (diagnosis.carrier_mix_day, diagnosis_sql.CARRIER_MIX_DAY),
    (diagnosis.status_failures_day, diagnosis_sql.STATUS_FAILURES_DAY),
    (diagnosis.challenge_errors_by_controller_day, diagnosis_sql.CHALLENGE_ERRORS_BY_CONTROLLER_DAY),
    (diagnosis.challenge_errors_day, diagnosis_sql.CHALLENGE_ERRORS_DAY),
    (diagnosis.challenge_error_events_day, diagnosis_sql.CHALLENGE_ERROR_EVENTS_DAY),
    (diagnosis.errors_while_online_day, diagnosis_sql.ERRORS_WHILE_ONLINE_DAY),
    (diagnosis.cookie_conflicts_day, diagnosis_sql.COOKIE_CONFLICTS_DAY),
    (diagnosis.auth_errors_day, diagnosis_sql.AUTH_ERRORS_DAY),
    (diagnosis.radius_errors_day, diagnosis_sql.RADIUS_ERRORS_DAY),
    (diagnosis.failure_shift_day, diagnosis_sql.FAILURE_SHIFT_DAY),
    (diagnosis.controller_lookup_gaps, diagnosis_sql.CONTROLLER_LOOKUP_GAPS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(job(spark, folder), sql, folder)
