"""IPv4 validation and numeric conversion as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# Four dotted decimal octets 0-255, no leading zeros, nothing else.  \z is used
# instead of $ because Java's $ also accepts a trailing newline.
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(col: Column) -> Column:
    """True for a valid dotted IPv4 address, false otherwise, null for null."""
    return col.rlike(IPV4_PATTERN)


def clean_ipv4(col: Column) -> Column:
    """The address itself when valid, else null."""
    return F.when(is_ipv4(col), col)


def ipv4_to_long(col: Column) -> Column:
    """The address as a 32-bit number held in a long; null unless valid.

    One regular-expression check and one split per value keep the generated
    code small, so stages that also join and aggregate stay in whole-stage
    code generation.
    """
    octets = F.split(col, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda acc, x: acc * 256 + x.cast("long"))
    return F.when(is_ipv4(col), number)
