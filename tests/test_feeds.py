"""Raw feed splitting, escapes, null markers, padding and rejects on hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wifilens.sources import feeds
from wifilens.sources.layouts import typed_rows
from wifilens.sources.loaders import load_usage


def _lines(spark, rows):
    return spark.createDataFrame(
        [(feed, "f_20240201.log", i + 1, line) for i, (feed, line) in enumerate(rows)],
        "feed string, src_file string, line_no long, line string")


def test_split_rules(spark):
    # Lines invented for the test; one carries a deliberately broken character.
    rows = [
        ("cboss", "a {b} {\\N{c\\{d}"),
        ("cboss", ""),
        ("cboss", "{" * 21),
        ("radius", "x[ [z"),
        ("radius", "x[y"),
        ("radius", ""),
        ("access", "1.2.3.4 - - [01/Feb/2024:00:00:00 +0800]@"),
        ("access", "a@]b] c"),
        ("access", "a]b\ufffd"),
    ]
    split = {r["line_no"]: r for r in feeds.read_feed_lines(_lines(spark, rows)).collect()}
    rejects = {r["line_no"]: r["reason"] for r in feeds.quarantine_feed_rejects(_lines(spark, rows)).collect()}
    assert split[1]["fields"][:4] == ["a ", "b} ", None, "c{d}"]
    assert len(split[1]["fields"]) == 21 and split[1]["fields"][4:] == [None] * 17
    assert split[2]["fields"] == [""] + [None] * 20
    assert split[4]["fields"] == ["x", None, "z"]
    assert split[7]["fields"] == ["1.2.3.4 - - [01/Feb/2024:00:00:00 +0800", None]
    assert split[8]["fields"] == ["a]b", " c"]
    assert rejects == {3: "field_count", 5: "field_count", 6: "field_count", 9: "bad_encoding"}
    assert set(split) | set(rejects) == set(range(1, len(rows) + 1))
    assert not set(split) & set(rejects)


def test_reject_limit(spark):
    rows = [("radius", "bad")] * 3
    rejects = feeds.quarantine_feed_rejects(_lines(spark, rows))
    assert feeds.check_reject_limits(rejects) == {"radius": 3}
    with pytest.raises(feeds.RejectLimitExceeded):
        feeds.check_reject_limits(rejects, limits={"radius": 2})


def test_filters_on_parsed_columns_split_no_line_again(spark):
    # Session lines made up for the test: a good one, one with a bad number and one that is cut off.
    good = ["x"] * 59
    for at, text in {3: "2024-02-01 08:00:00", 4: "2024-02-01 09:00:00", 14: "2024-02-01 09:00:00", 15: "1", 17: "1", 23: "2",
                     28: "60", 29: "10", 30: "20", 56: "1"}.items():
        good[at - 1] = text
    bad = ["many" if i == 14 else text for i, text in enumerate(good)]
    lines = spark.createDataFrame([("usage", "a.txt", n, "|".join(parts)) for n, parts in enumerate([good, bad, good[:9]], 1)],
                                  "feed string, src_file string, line_no long, line string")
    rows = typed_rows(feeds.split_feeds(lines, {"usage": feeds.FEEDS["usage"]}), "usage")
    assert {r["line_no"]: r["reason"] for r in rows.collect()} == {1: None, 2: "bad_value", 3: "field_count"}
    loaded = load_usage(rows.filter(F.col("reason").isNull()))
    assert [(r["node_id"], r["wlan_time"]) for r in loaded.collect()] == [(1, 60)]
    plan = loaded._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("split(" in line or "gettimestamp(" in line for line in filters)
