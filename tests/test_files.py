"""Raw GBK files decode into numbered lines that split like the stored raw lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from wifilens.plans import files
from wifilens.sources import feeds
from wifilens.sources.files import read_feed_files


def test_gbk_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gbk-")
    # Log lines made up for the test; the message is Chinese text encoded in GBK.
    lines = ["2024/02/01 08:00:00 {BIP2B147} {x} {T1} {02} {01} {13500000003} {00001} {00} {x} {20240201080000} "
             "{} {} {x} {用户状态异常} {x} {BOSS} {x} {x} {3} {15} ",
             "第二行 {中文} {测试}"]
    with open(os.path.join(folder, "cboss_20240201.c00.log"), "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode("gbk"))
    with open(os.path.join(folder, "cboss_20240202.c00.log"), "wb") as fh:
        fh.write("正常\n".encode("gbk") + b"\xff\xfe broken\n")
    df = read_feed_files(spark, os.path.join(folder, "cboss_*.log"), "cboss")
    got = {(r["src_file"], r["line_no"]): r["line"] for r in df.collect()}
    assert got[("cboss_20240201.c00.log", 1)] == lines[0]
    assert got[("cboss_20240201.c00.log", 2)] == lines[1]
    assert got[("cboss_20240202.c00.log", 1)] == "正常"
    assert "\ufffd" in got[("cboss_20240202.c00.log", 2)]
    assert len(got) == 4
    rejects = {r["line_no"]: r["reason"] for r in feeds.quarantine_feed_rejects(df).collect()
               if r["src_file"] == "cboss_20240202.c00.log"}
    assert rejects == {2: "bad_encoding"}
    accepted = feeds.read_feed_lines(df).filter("line_no = 1 and src_file = 'cboss_20240201.c00.log'").first()
    assert accepted["fields"][14] == "用户状态异常} "


def portal_line(n, time="08:00:00"):
    """A portal log line made up for the test."""
    return f"2024-02-01 {time} -- login -- user{n} 10.0.0.{n % 200} 10.9.9.9 web -- ok -- -- agent -- -- -- --"


@pytest.fixture
def written(monkeypatch):
    """The plans of all rows that are stored by file."""
    plans, replace = [], files.sinks.replace_files

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace(df, *args)

    monkeypatch.setattr(files.sinks, "replace_files", noted)
    return plans


def test_portal_lines_are_split_once(spark, tmp_path, written):
    """Accepted and rejected lines come from the same held rows, and rejected ones keep their numbers in a file of many blocks."""
    lines = [portal_line(n) for n in range(1, 401)]
    # Damaged on purpose: a field too few, a time that is none, an empty line, bytes that are no text.
    lines[6], lines[249], lines[250], lines[399] = "2024-02-01 08:00:00 --", portal_line(250, "late"), "", portal_line(400) + "\udcff"
    source, store, size = tmp_path / "in", str(tmp_path / "store"), "spark.sql.files.maxPartitionBytes"
    source.mkdir()
    (source / "monitor_a.log").write_bytes("\r\n".join(lines).encode("utf-8", "surrogateescape"))
    (source / "monitor_b.log").write_text(f"{portal_line(1)}\n{portal_line(1)}\nshort\n")
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        for _ in range(2):                                  # loading again changes nothing
            loaded = files.load_portal_files(spark, f"{source}/*.log", store, "UTF-8")
            names = [r["user_name"] for r in loaded.collect()]
            assert sorted(names) == sorted([f"user{n}" for n in range(1, 401) if n not in (7, 250, 251, 400)] + ["user1"] * 2)
            rejects = spark.read.parquet(f"{store}/rejected_lines/monitor").select("src_file", "line_no", "reason").collect()
            assert {tuple(r) for r in rejects} == {
                ("monitor_a.log", 7, "field_count"), ("monitor_a.log", 250, "bad_value"), ("monitor_a.log", 251, "field_count"),
                ("monitor_a.log", 400, "bad_encoding"), ("monitor_b.log", 3, "field_count")}
    finally:
        spark.conf.set(size, before)
    assert len(written) == 4 and all("InMemoryTableScan" in plan for plan in written)


def billing_line(fields, **values):
    """A line made up for the test, with the given values at their places (f1 is the first)."""
    return "|".join(values.get(f"f{i}", " ") for i in range(1, fields + 1))


def test_billing_lines_are_split_once(spark, tmp_path, written, monkeypatch):
    dumps, replace = [], files.sinks.replace_table

    def noted(df, path):
        dumps.append(df._jdf.queryExecution().executedPlan().toString())
        replace(df, path)

    monkeypatch.setattr(files.sinks, "replace_table", noted)
    time = "2024-02-01 08:00:00"
    session = {"f3": time, "f14": time, "f15": "1", "f19": "user", "f23": "2", "f26": "10.9.9.9"}
    texts = {"usage": [billing_line(59, **session)] * 2 + [billing_line(59, **session | {"f15": "x"}), "", billing_line(59, **session | {"f26": " "})],
             "subscription": [billing_line(33, f1="1", f6="user"), billing_line(33)],
             "package": [billing_line(8, f1="user", f2="00011"), billing_line(8, f1="user"), billing_line(7)],
             "cookie": [billing_line(6, f1="user"), billing_line(6, f4="many")]}
    for feed, lines in texts.items():
        (tmp_path / f"{feed}.txt").write_text("\n".join(lines) + "\n")
    store = str(tmp_path / "store")
    for _ in range(2):                                      # loading again changes nothing
        loaded = files.load_billing_files(spark, {feed: f"{tmp_path}/{feed}.txt" for feed in texts}, store)
        assert [(r["user_name"], r["node_id"], r["wlan_time"]) for r in loaded.collect()] == [("user", 1, 0)] * 2
        assert [spark.read.parquet(f"{store}/{table}").count() for table in ("load_subscriptions", "load_packages", "load_cookies")] == [2, 1, 1]
        rejects = {feed: spark.read.parquet(f"{store}/rejected_lines/{feed}").select("line_no", "reason").collect()
                   for feed in ("usage", "package", "cookie")}
        assert {feed: {tuple(r) for r in rows} for feed, rows in rejects.items()} == {
            "usage": {(3, "bad_value"), (4, "field_count")}, "package": {(3, "field_count")}, "cookie": {(2, "bad_value")}}
    assert len(written) == 10 and len(dumps) == 6
    assert all("InMemoryTableScan" in plan for plan in written + dumps)
