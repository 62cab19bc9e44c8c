"""Typed rows from the fields of the portal's and the billing system's text files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import empty_to_null, parse_ntz
from .feeds import field
from .tables import SCHEMAS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Feed -> input table, and where each of the table's columns stands in a line (from 1; a time may take two fields).
LAYOUTS: dict[str, tuple[str, dict[str, int | tuple[int, int]]]] = {
    "monitor": ("portal_log", {
        "date_time": (1, 2), "op_type": 4, "err_type": 5, "user_name": 6, "user_ip": 7, "ac_ip": 8, "stype": 9,
        "detail_info": 11, "user_agent": 14}),
    "usage": ("usage_records", {
        "start_time": 3, "stop_time": 4, "time_stamp": 14, "node_id": 15, "customer_type": 17, "user_name": 19,
        "bms_node_id": 23, "mac_addr": 24, "nas_ip": 26, "wlan_time": 28, "input_octets": 29, "output_octets": 30,
        "user_domain": 36, "nas_identifier": 54, "authen_type": 56}),
    "subscription": ("subscriptions", {
        "bms_subscription_id": 1, "bms_subscription_begin_time": 2, "bms_user_name": 6, "bms_product_id": 9,
        "bms_subscription_status": 14, "bms_subscription_status_time": 15, "bms_create_time": 18, "bms_node_id": 22,
        "bms_customer_type": 25}),
    "package": ("wlan_packages", {
        "bms_user_name": 1, "package_code": 2, "package_name": 3, "abs_effect_time": 4, "abs_expire_time": 5,
        "bms_prefix_type": 6, "abs_res_open": 7, "time_stamp": 8}),
    "cookie": ("wlan_cookies", {
        "bms_user_name": 1, "abs_effect_time": 2, "abs_expire_time": 3, "abs_effect_days": 4, "time_stamp": 5,
        "ua_type": 6}),
}


def _value(position: int | tuple[int, int]) -> Column:
    if isinstance(position, int):
        return field(position)
    return F.concat(field(position[0]), F.lit(" "), field(position[1]))


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return text
    return parse_ntz(F.translate(text, "/", "-"), TIME_FORMAT) if isinstance(kind, T.TimestampNTZType) else text.try_cast(kind)


def typed_rows(split: DataFrame, feed: str, place: Sequence[str] = ("line_no",)) -> DataFrame:
    """Split lines with the columns of the feed's table; a value that fails to type makes ``reason`` ``bad_value``."""
    table, positions = LAYOUTS[feed]
    kinds = {c.name: c.dataType for c in SCHEMAS[table] if c.name in positions}
    # Generated, so that the filters on these columns don't parse the fields again.
    typed = split.select("feed", "src_file", *place, "line", "reason", "fields", F.inline(F.array(F.struct(
        *[_typed(_value(positions[c]), kind).alias(c) for c, kind in kinds.items()]))))
    bad = reduce(or_, [empty_to_null(_value(positions[c])).isNotNull() & F.col(c).isNull()
                       for c, kind in kinds.items() if not isinstance(kind, T.StringType)])
    return typed.withColumn("reason", F.when(bad, F.lit("bad_value")).otherwise(F.col("reason"))).drop("fields")
