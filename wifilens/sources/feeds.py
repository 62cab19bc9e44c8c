"""Split raw feed lines into fields and divert malformed lines.

Each feed is a delimited text format with an escape character and a null
marker.  Splitting runs as native column expressions: escaped characters are
first tagged with a private-use mark, escaped delimiters are protected, the line
is split, and each field is un-escaped with a higher-order ``transform``.  No
Python runs per line.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Private-use characters that stand for "the next character was escaped" and
# "an escaped delimiter" while a line is split.
_ESC_MARK = "\ue000"
_DELIM_MARK = "\ue001"
# Such characters in the line itself are spelled out with a third one meanwhile.
_SPELLED = [("\ue002", "\ue0022"), (_ESC_MARK, "\ue0020"), (_DELIM_MARK, "\ue0021")]
REPLACEMENT_CHAR = "\ufffd"


@dataclass(frozen=True)
class FeedSpec:
    """Layout of one text feed."""

    name: str
    delimiter: str
    escape: str
    null_marker: str
    field_count: int
    pad_short: bool
    reject_limit: int


# Layouts of the feeds: delimiter, escape, null marker, field count, fill missing fields, reject limit.
FEEDS: dict[str, FeedSpec] = {
    "access": FeedSpec("access", "]", "@", "@", 2, False, 1_000_000_000),
    "radius": FeedSpec("radius", "[", "\\", " ", 3, False, 200_000_000),
    "cboss": FeedSpec("cboss", "{", "\\", "\\N", 21, True, 200_000_000),
    "cboss_do": FeedSpec("cboss_do", "{", "\\", "\\N", 20, True, 200_000_000),
    "monitor": FeedSpec("monitor", " ", "\\", "--", 18, False, 200_000_000),
    "usage": FeedSpec("usage", "|", "\\", " ", 59, False, 200_000_000),
    "subscription": FeedSpec("subscription", "|", "\\", " ", 33, False, 200_000_000),
    "package": FeedSpec("package", "|", "\\", " ", 8, False, 200_000_000),
    "cookie": FeedSpec("cookie", "|", "\\", " ", 6, False, 200_000_000),
}


def _marked(text: str, escape: str) -> str:
    """Apply the escape tagging to a Python string (used for null markers)."""
    return re.sub(re.escape(escape) + r"([\s\S])", lambda m: _ESC_MARK + m.group(1), text)


def _is_plain(line: Column, spec: FeedSpec) -> Column:
    """Whether a line can be split as it is: nothing is escaped and no mark stands in it.  Nearly all lines are plain."""
    return ~reduce(or_, [line.contains(text) for text in (spec.escape, *[own for own, _ in _SPELLED])])


def _raw_parts(line: Column, spec: FeedSpec) -> Column:
    plain = F.split(line, re.escape(spec.delimiter), -1)
    for own, spelled in _SPELLED:
        line = F.replace(line, F.lit(own), F.lit(spelled))
    tagged = F.regexp_replace(line, re.escape(spec.escape) + r"([\s\S])", _ESC_MARK + "$1")
    protected = F.replace(tagged, F.lit(_ESC_MARK + spec.delimiter), F.lit(_DELIM_MARK))
    return F.when(F.col("_plain"), plain).otherwise(F.split(protected, re.escape(spec.delimiter), -1))


def _unescape_fields(parts: Column, spec: FeedSpec) -> Column:
    null_form = _marked(spec.null_marker, spec.escape)

    def one(x: Column) -> Column:
        text = F.replace(F.replace(x, F.lit(_DELIM_MARK), F.lit(spec.delimiter)),
                         F.lit(_ESC_MARK), F.lit(""))
        for own, spelled in reversed(_SPELLED):
            text = F.replace(text, F.lit(spelled), F.lit(own))
        return F.when(x == F.lit(null_form), F.lit(None).cast("string")).when(F.col("_plain"), x).otherwise(text)

    return F.transform(parts, one)


def split_feeds(lines: DataFrame, specs: dict[str, FeedSpec] = FEEDS, place: Sequence[str] = ("line_no",)) -> DataFrame:
    """Lines of the given feeds with ``fields`` (array) and ``reason`` (null when accepted).

    Each line is split by the rules of its own feed.  ``place`` are the columns that say where it stands in its file.
    """
    def by_feed(rule) -> Column:
        return F.coalesce(*[F.when(F.col("feed") == spec.name, rule(spec)) for spec in specs.values()])

    def reject(spec: FeedSpec) -> Column:
        n = F.size(F.col("_parts"))
        wrong = (n > spec.field_count) if spec.pad_short else (n != spec.field_count)
        return (F.when(F.col("line").contains(REPLACEMENT_CHAR), F.lit("bad_encoding"))
                .when(wrong, F.lit("field_count")))

    def values(spec: FeedSpec) -> Column:
        fields = _unescape_fields(F.col("_parts"), spec)
        if not spec.pad_short:
            return fields
        missing = F.greatest(F.lit(spec.field_count) - F.size(F.col("_parts")), F.lit(0))
        return F.concat(fields, F.array_repeat(F.lit(None).cast("string"), missing))

    return (lines.filter(F.col("feed").isin(*specs))
            .withColumn("_plain", by_feed(lambda spec: _is_plain(F.col("line"), spec)))
            .withColumn("_parts", by_feed(lambda spec: _raw_parts(F.col("line"), spec)))
            .withColumn("reason", by_feed(reject))
            # A generated row is worked out once; later filters on plain columns would split the line again for every field.
            .select("feed", "src_file", *place, "line", F.inline(F.array(F.struct(
                F.when(F.col("reason").isNull(), by_feed(values)).alias("fields"), F.col("reason").alias("reason"))))))


# Feeds that the raw line table holds.
LINE_FEEDS = {name: FEEDS[name] for name in ("access", "radius", "cboss", "cboss_do")}


def _split_each(lines: DataFrame, specs: dict[str, FeedSpec]) -> DataFrame:
    """Split feed by feed, which keeps each compiled expression small."""
    return reduce(DataFrame.unionByName, [split_feeds(lines, {name: spec}) for name, spec in specs.items()])


def read_feed_lines(raw_lines: DataFrame, feeds: list[str] | None = None,
                    specs: dict[str, FeedSpec] = LINE_FEEDS) -> DataFrame:
    """Accepted lines: ``feed, src_file, line_no, fields`` with the feed's field count."""
    chosen = {k: v for k, v in specs.items() if feeds is None or k in feeds}
    return (_split_each(raw_lines, chosen).filter(F.col("reason").isNull())
            .select("feed", "src_file", "line_no", "fields"))


def may_name(account: str) -> Column:
    """Whether a RADIUS or provisioning line can hold the account's name; escapes and the request mark may split it."""
    plain = F.replace(F.col("line"), F.lit("Access-Request:"), F.lit(""))
    return plain.contains(account) | F.col("line").contains("\\")


def quarantine_feed_rejects(raw_lines: DataFrame, feeds: list[str] | None = None,
                            specs: dict[str, FeedSpec] = LINE_FEEDS) -> DataFrame:
    """Rejected lines: ``feed, src_file, line_no, raw, reason``."""
    chosen = {k: v for k, v in specs.items() if feeds is None or k in feeds}
    return (_split_each(raw_lines, chosen).filter(F.col("reason").isNotNull())
            .select("feed", "src_file", "line_no", F.col("line").alias("raw"), "reason"))


# How each feed's lines write the day of their event, and the month.
DATE_TEXTS = {"access": ("dd/MMM/yyyy", "/MMM/yyyy"), "radius": ("yyyy/MM/dd", "yyyy/MM/"),
              "cboss": ("yyyy/MM/dd", "yyyy/MM/"), "cboss_do": ("yyyy-MM-dd", "yyyy-MM-")}


def may_be_of(day: dt.date, month: bool = False) -> Column:
    """Whether a raw line can hold an event of the day (or its month), told before it is parsed.

    Lines with escaped characters always pass, since an escape may stand inside the date.
    """
    def of_feed(feed: str) -> Column:
        written = F.date_format(F.lit(day), DATE_TEXTS[feed][month])
        return F.upper("line").contains(F.upper(written)) | F.col("line").contains(FEEDS[feed].escape)

    return F.coalesce(*[F.when(F.col("feed") == feed, of_feed(feed)) for feed in DATE_TEXTS])


class RejectLimitExceeded(RuntimeError):
    """A feed produced more rejected lines than its limit allows."""


def check_reject_limits(rejects: DataFrame, specs: dict[str, FeedSpec] = FEEDS,
                        limits: dict[str, int] | None = None) -> dict[str, int]:
    """Count rejects per feed and raise when a feed passes its limit.

    Only the per-feed counts (one row per feed) reach the driver.
    """
    counts = {r["feed"]: r["n"] for r in rejects.groupBy("feed").agg(F.count("*").alias("n")).collect()}
    for feed, n in counts.items():
        limit = (limits or {}).get(feed, specs[feed].reject_limit if feed in specs else None)
        if limit is not None and n > limit:
            raise RejectLimitExceeded(f"feed {feed}: {n} rejected lines exceed the limit {limit}")
    return counts


def field(i: int) -> Column:
    """Field ``i`` (1-based) of the split ``fields`` array, null when missing."""
    return F.try_element_at(F.col("fields"), F.lit(i))
