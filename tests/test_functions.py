"""Column rules on small hand-built rows, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from wifilens.functions import classify as C
from wifilens.functions.ip import clean_ipv4, ipv4_to_long


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ipv4_validation(spark):
    good = ["0.0.0.0", "255.255.255.255", "10.1.2.3", "172.16.0.1"]
    # Malformed addresses as they appear in dirty logs (invented for the test).
    bad = ["01.2.3.4", "256.1.1.1", "1.2.3", "::1", " 10.1.1.1", "10.1.1.1/24", "10.1.1.1\n", "", "1.2.3.4.5",
           "+1.2.3.4", "1..2.3", "１.2.3.4"]
    assert _eval(spark, good, clean_ipv4) == good
    assert _eval(spark, bad + [None], clean_ipv4) == [None] * (len(bad) + 1)


def test_ipv4_numbers(spark):
    assert _eval(spark, ["10.1.2.3", "255.255.255.255", "0.0.0.0", "1.2.3"], ipv4_to_long) == [
        167838211, 4294967295, 0, None]


def test_user_type(spark):
    names = ["13500000003", "13500000003@web.pc", "s1@EDU.c1", "xx.starbucks", "card01", None, "1350000000",
             "１３５００００００００"]
    assert _eval(spark, names, C.user_type) == [1, 4, 2, 3, 4, 4, 4, 4]


def test_login_types(spark):
    names = ["a@web.pc", "a@Web.Mobile", "a@clt.pc", "a@clt.mobile", "a@ctl.pc", "plain", None]
    assert _eval(spark, names, C.login_type) == [1, 2, 3, 4, 0, 0, 0]
    assert _eval(spark, names, lambda c: C.login_type(c, C.NORMAL_REPORT_CLIENT_MARKERS)) == [1, 2, 0, 0, 3, 0, 0]


def test_strip_realm(spark):
    assert _eval(spark, ["a@b", "@b", "a", None, "a@b@c"], C.strip_realm) == ["a", "@b", "a", None, "a"]


def test_terminal_type(spark):
    rows = [("web.mobile", "UA0001"), ("web.mobile", "UA0047"), ("web.pc", "UA0001"), ("x", "ua0047"),
            ("x", None), ("x", ""), ("web.mobile", None), ("web.mobile", ""), (None, "UA0001"), (None, None)]
    df = spark.createDataFrame(rows, "d string, a string")
    got = [r[0] for r in df.select(C.terminal_type(F.col("d"), F.col("a"))).collect()]
    assert got == [1, 3, 2, 3, 4, 4, 4, 1, 0, 4]


def test_session_login_type(spark):
    rows = [("web.pc", 1), ("clt.mobile", 5), (None, 2), (None, 5), ("WLAN", 3), (None, None)]
    df = spark.createDataFrame(rows, "d string, a int")
    got = [r[0] for r in df.select(C.session_login_type(F.col("d"), F.col("a"))).collect()]
    assert got == [1, 3, 2, 5, 1, 1]
