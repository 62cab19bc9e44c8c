"""Load the source systems' text files into the stored tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources import feeds, loaders, sinks
from ..sources.files import FILE_NAME, PLACE, file_blocks, number_lines, read_feed_files
from ..sources.layouts import typed_rows


@contextmanager
def _split_once(spark: SparkSession, path: str, feed: str, store: str, encoding: str,
                name_pattern: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The accepted rows and the names of all files; rejected lines are stored beside the tables.

    Files are read and their lines split and typed once.  The rows are held on the executors' disks until the caller has
    stored the accepted ones.
    """
    ensure_checkpoint_dir(spark)
    lines = read_feed_files(spark, path, feed, encoding, name_pattern, numbered=False)
    rows = typed_rows(feeds.split_feeds(lines, {feed: feeds.FEEDS[feed]}, PLACE), feed, PLACE)
    rejected = F.col("reason").isNotNull()
    rows = rows.withColumn("line", F.when(rejected, F.col("line"))).persist(StorageLevel.DISK_ONLY)
    try:
        blocks = file_blocks(rows).checkpoint()       # counted first, in the pass that fills the held rows
        files = blocks.select("src_file").distinct()
        rejects = number_lines(rows.filter(rejected), blocks).select("feed", "src_file", "line_no", F.col("line").alias("raw"), "reason")
        feeds.check_reject_limits(sinks.replace_files(rejects, f"{store}/rejected_lines/{feed}", files, []))
        yield rows.filter(~rejected), files
    finally:
        rows.unpersist()


def load_portal_files(spark: SparkSession, path: str, store: str, encoding: str = "GBK",
                      name_pattern: str = FILE_NAME) -> DataFrame:
    """Load portal log files (a glob) into the store's day table and return the table.

    Loading a file again replaces all of its rows, on days it no longer has rows for as well.  Lines with broken
    encoding, a wrong number of fields or values that fail to type go to ``rejected_lines``.
    """
    with _split_once(spark, path, "monitor", store, encoding, name_pattern) as (rows, files):
        loaded = loaders.load_portal_log(rows, keep_source=True)
        return sinks.replace_files(loaded, f"{store}/load_portal_log", files).select(*loaders.PORTAL_COLUMNS)


# Encodings of the billing system's dumps.
BILLING_ENCODINGS = {"usage": "UTF-8", "subscription": "UTF-8", "package": "GBK", "cookie": "UTF-8"}
BILLING_DUMPS = {"subscription": ("load_subscriptions", loaders.load_subscriptions),
                 "package": ("load_packages", loaders.load_packages),
                 "cookie": ("load_cookies", loaders.load_cookies)}


def load_billing_files(spark: SparkSession, paths: dict[str, str], store: str, encodings: dict[str, str] | None = None,
                       name_pattern: str = FILE_NAME) -> DataFrame:
    """Load the billing dumps (feed -> glob) into the store and return the sessions.

    Sessions are kept by day and file; subscriptions, packages and cookies are whole dumps that replace the last one.
    """
    encodings = BILLING_ENCODINGS | (encodings or {})
    for feed, (table, load) in BILLING_DUMPS.items():
        with _split_once(spark, paths[feed], feed, store, encodings[feed], name_pattern) as (rows, _):
            sinks.replace_table(load(rows), f"{store}/{table}")
    with _split_once(spark, paths["usage"], "usage", store, encodings["usage"], name_pattern) as (rows, files):
        loaded = loaders.load_usage(rows, keep_source=True)
        return sinks.replace_files(loaded, f"{store}/load_usage_day", files).select(*loaders.USAGE_COLUMNS)
