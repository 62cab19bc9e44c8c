"""Searches by account: all logs against plain filters, with and without the index."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wifilens.functions.classify import strip_realm
from wifilens.plans import account_index, reports
from wifilens.plans.inputs import Reports

from .conftest import data_dir


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    account_index.index_logs(spark, data_dir("sf0.001"), folder)
    return folder


@pytest.mark.parametrize("log", list(account_index.LOG_TIMES))
def test_searches_equal_a_plain_filter(spark, index, log):
    source, time = data_dir("sf0.001"), account_index.LOG_TIMES[log]
    rows = getattr(Reports(spark, source), log).toPandas()
    account = rows["user_name"].value_counts().index[0]
    mine = rows[rows["user_name"] == account].astype(object)
    want = sorted(tuple(str(v) for v in r) for r in mine.where(mine.notna(), None).itertuples(index=False))
    search = reports.search_logs if log == "portal" else lambda *a, **k: reports.search_service_logs(*a, log=log, **k)
    for folder in (None, index):
        found = search(spark, source, account=account, page_size=10_000, index=folder)
        assert found.columns == ["row_num", *rows.columns]
        got = found.toPandas().astype(object)
        assert got["row_num"].tolist() == list(range(1, len(want) + 1))
        times = got[time].dropna().tolist()
        assert times == sorted(times)
        got = got.drop(columns="row_num")
        assert sorted(tuple(str(v) for v in r) for r in got.where(got.notna(), None).itertuples(index=False)) == want
        second = search(spark, source, account=account, page=2, page_size=2, index=folder).toPandas()
        assert second["row_num"].tolist() == list(range(3, min(len(want), 4) + 1))


def test_timeline_is_the_same_from_the_index(spark, index):
    source = data_dir("sf0.001")
    account = reports.most_active_account(Reports(spark, source).portal.select(strip_realm(F.col("user_name")).alias("user_name")))
    plain = reports.account_timeline(spark, source, account).collect()
    assert plain and reports.account_timeline(spark, source, account, index=index).collect() == plain


def test_row_groups_without_the_account_are_skipped(spark, tmp_path):
    days = spark.range(4000).selectExpr("date'2024-02-01' as odate", "timestamp_ntz'2024-02-01 08:00:00' as date_time",
                                        "concat(lpad(id * 2, 6, '0'), '@x') as user_name")
    account_index.index_log(days, str(tmp_path), "portal")

    def scanned(account):
        found = account_index.account_rows(spark, str(tmp_path), "portal", account)
        plan = found._jdf.queryExecution().executedPlan()
        rows = plan.execute().count()
        return rows, plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    rows, read = scanned("000100")
    assert rows == 1 and read > 0
    assert scanned("000101") == (0, 0)          # within the range of a file, but not in its Bloom filter
