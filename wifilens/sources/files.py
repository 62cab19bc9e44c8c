"""Read raw log files (any Java charset, GBK included) into the raw line table layout.

Files are split over tasks at line ends, whatever their size, and each line is decoded on its executor before it is
split into fields: a GBK trail byte can equal a delimiter byte, though never a line feed.  Undecodable bytes become
U+FFFD, which sends the line to quarantine.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Settings under which an expression decodes legacy charsets and replaces bad bytes.
CHARSET_CONF = {"spark.sql.legacy.javaCharsets": "true", "spark.sql.legacy.codingErrorAction": "true"}

# Where a file's name stands in its path.
FILE_NAME = r"([^/]+)$"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the expressions built inside; they keep them, the session does not."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Where a line was read: its file, the file's block and a number that grows within the block.
PLACE = ("_file", "_block", "_id")


def _lines(spark: SparkSession, path: str, encoding: str, name_pattern: str) -> DataFrame:
    raw = spark.read.option("lineSep", "\n").text(path)
    with _settings(spark, CHARSET_CONF):
        text = F.decode(F.col("value").cast("binary"), encoding)
        return raw.select(F.regexp_extract(F.col("_metadata.file_path"), name_pattern, 1).alias("src_file"),
                          F.regexp_replace(text, "\r$", "").alias("line"),
                          F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_id"))


def read_feed_files(spark: SparkSession, path: str, feed: str, encoding: str = "GBK",
                    name_pattern: str = FILE_NAME, numbered: bool = True) -> DataFrame:
    """``feed, src_file, line_no, line`` for every line of the files under ``path`` (a glob).

    Numbering reads the files once more.  A job that holds what it makes of the lines can do without: lines that aren't
    ``numbered`` have their ``PLACE`` instead, which gives their numbers later.
    """
    lines = _lines(spark, path, encoding, name_pattern).withColumn("feed", F.lit(feed))
    if not numbered:
        return lines
    return number_lines(lines, file_blocks(lines)).select("feed", "src_file", "line_no", "line")


def file_blocks(lines: DataFrame) -> DataFrame:
    """One row for each block of a file, with its first line's ``_id`` and its number of lines."""
    return lines.groupBy("src_file", "_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))


def number_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Lines with their ``line_no`` instead of their place.

    It comes from the line counts of each file's blocks, so a large file is numbered without gathering it.
    """
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each block of a file, so lines stay where they are read.
    return (lines.join(F.broadcast(shifts), ["_file", "_block"])
            .withColumn("line_no", F.col("_id") + F.col("_shift") + 1).drop(*PLACE, "_shift"))
