"""Explicit schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred, so a drifting file fails loudly instead
of changing the types that downstream joins depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "provinces": _schema(("prov_id", I), ("prov_name", S)),
    "ip_segments": _schema(("idx", L), ("prov_id", I), ("subnet_mask", I), ("start_ip", S),
                           ("end_ip", S), ("create_time", TS), ("update_time", TS), ("state", S)),
    "controllers": _schema(("idx", L), ("ac_prov_id", I), ("ac_city_name", S), ("ac_name", S),
                           ("ac_ip", S), ("create_time", TS), ("update_time", TS), ("state", S)),
    "portal_pages": _schema(("page_id", I), ("page_url", S), ("memo", S), ("status", I)),
    "carrier_prefixes": _schema(("msisdn_header", S), ("provider_id", I), ("provider_name", S)),
    "report_grants": _schema(("user_id", I), ("prov_code", I)),
    "portal_log": _schema(("src_file", S), ("date_time", TS), ("user_name", S), ("user_ip", S),
                          ("ac_ip", S), ("op_type", S), ("stype", S), ("err_type", S),
                          ("detail_info", S), ("user_agent", S)),
    "raw_lines": _schema(("feed", S), ("src_file", S), ("line_no", L), ("line", S)),
    "usage_records": _schema(("start_time", TS), ("stop_time", TS), ("node_id", I),
                             ("bms_node_id", I), ("customer_type", I), ("user_name", S),
                             ("nas_ip", S), ("nas_identifier", S), ("wlan_time", L),
                             ("input_octets", L), ("output_octets", L), ("user_domain", S),
                             ("authen_type", I), ("time_stamp", TS), ("mac_addr", S)),
    "subscriptions": _schema(("bms_subscription_id", L), ("bms_user_name", S),
                             ("bms_product_id", L), ("bms_subscription_status", T.ShortType()),
                             ("bms_subscription_status_time", TS), ("bms_node_id", I),
                             ("bms_customer_type", I), ("bms_subscription_begin_time", TS),
                             ("bms_create_time", TS)),
    "wlan_packages": _schema(("bms_user_name", S), ("package_code", S), ("package_name", S),
                             ("abs_effect_time", TS), ("abs_expire_time", TS),
                             ("bms_prefix_type", I), ("abs_res_open", T.DecimalType(15, 0)),
                             ("time_stamp", TS)),
    "wlan_cookies": _schema(("bms_user_name", S), ("abs_effect_time", TS), ("abs_expire_time", TS),
                            ("abs_effect_days", I), ("ua_type", I), ("time_stamp", TS)),
}

# Dimension tables have a fixed size that does not grow with the facts.  The
# bounds below are generous ceilings used before any of them is broadcast.
DIMENSION_ROW_BOUNDS: dict[str, int] = {
    "provinces": 10_000,
    "ip_segments": 100_000,
    "controllers": 500_000,
    "portal_pages": 10_000,
    "carrier_prefixes": 100_000,
    "report_grants": 500_000,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
