"""Small parsing helpers shared by the loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ntz(col: Column, fmt: str) -> Column:
    """Parse text with a datetime pattern into ``timestamp_ntz``; null when it does not parse.

    ``try_to_timestamp`` reads the wall-clock value in the session zone and the
    cast returns the same wall-clock value, so with the recommended UTC session
    zone the result never shifts.
    """
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def strip_chars(col: Column, chars: str) -> Column:
    """Remove every character of ``chars`` from both ends."""
    return F.btrim(col, F.lit(chars))


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


FILE_DATE_PATTERN = r"_(\d{8})"


def file_day(src_file: Column, pattern: str = FILE_DATE_PATTERN) -> Column:
    """The yyyyMMdd date carried in a log file name (null when absent or invalid)."""
    digits = F.regexp_extract(src_file, pattern, 1)
    return F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("date")
