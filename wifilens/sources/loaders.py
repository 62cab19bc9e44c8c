"""Typed loaders: raw feeds and input tables become the stored fact tables.

Every loader is a pure DataFrame transformation.  Each output row keeps the
calendar day of its own timestamp in ``odate``, so late rows land in the day
they belong to whatever file brought them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ip import clean_ipv4
from ..functions.text import empty_to_null, parse_ntz, strip_chars
from .feeds import field

PORTAL_TEXT_COLUMNS = ("user_name", "user_ip", "ac_ip", "op_type", "stype", "err_type",
                       "detail_info", "user_agent")
PORTAL_COLUMNS = ("odate", "date_time") + PORTAL_TEXT_COLUMNS
# Characters removed from both ends of every portal text field.
PORTAL_EDGE_CHARS = "{}|"
PORTAL_TEXT_LIMIT = 100


def load_portal_log(portal_log: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed, cleaned portal events with ``odate``.

    Rows need a timestamp and a raw controller address.  Edge braces and pipes
    are stripped, op_type and detail_info are cut to 100 characters, and
    invalid addresses become null while the row stays.
    """
    df = portal_log.filter(F.col("date_time").isNotNull() & F.col("ac_ip").isNotNull())
    cols = {c: strip_chars(F.col(c), PORTAL_EDGE_CHARS) for c in PORTAL_TEXT_COLUMNS}
    for c in ("op_type", "detail_info"):
        cols[c] = F.substring(cols[c], 1, PORTAL_TEXT_LIMIT)
    for c in ("user_ip", "ac_ip"):
        cols[c] = clean_ipv4(cols[c])
    select = [F.to_date("date_time").alias("odate"), F.col("date_time")]
    select += [cols[c].alias(c) for c in PORTAL_TEXT_COLUMNS]
    if keep_source:
        select = [F.col("src_file")] + select
    return df.select(*select)


RADIUS_COLUMNS = ("odate", "date_time", "user_name", "nas_ip", "mac", "result",
                  "result_type", "authen_type")


def load_radius_log(radius_fields: DataFrame, keep_source: bool = False) -> DataFrame:
    """Parse accepted RADIUS lines (split fields) into access-request rows."""
    f1, f2, f3 = field(1), field(2), field(3)
    df = radius_fields.filter(f1.contains("Access-Request:"))
    user = F.try_element_at(F.split(f1, "#"), F.lit(3))
    user = F.trim(F.replace(strip_chars(user, "-"), F.lit("Access-Request:"), F.lit("")))
    f2_parts = F.split(f2, ",")
    lt = F.instr(f3, "<")
    head = F.when(lt > 0, F.substring_index(f3, "<", 1)).otherwise(f3)
    tail = F.when(lt > 0, F.expr("substring(try_element_at(fields, 3), instr(try_element_at(fields, 3), '<') + 1)"))
    tail_parts = F.split(tail, ";")
    result_piece = F.try_element_at(tail_parts, F.lit(2))
    out = df.select(
        *(["src_file"] if keep_source else []),
        parse_ntz(F.substring(f1, 1, 19), "yyyy/MM/dd HH:mm:ss").alias("date_time"),
        user.alias("user_name"),
        clean_ipv4(F.trim(F.try_element_at(f2_parts, F.lit(1)))).alias("nas_ip"),
        F.trim(F.try_element_at(f2_parts, F.lit(4))).alias("mac"),
        F.substring_index(result_piece, ">", 1).alias("result"),
        F.try_element_at(tail_parts, F.lit(1)).alias("result_type"),
        F.try_element_at(F.split(head, ","), F.lit(4)).alias("authen_type"),
    )
    out = out.filter(F.col("date_time").isNotNull()
                     & F.col("result_type").isNotNull() & (F.length("result_type") <= 50)
                     & F.col("authen_type").isNotNull() & (F.length("authen_type") <= 20))
    lead = ["src_file"] if keep_source else []
    return out.select(*lead, F.to_date("date_time").alias("odate"), *RADIUS_COLUMNS[1:])


def access_requests(access_fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted access line: ``odate, user_ip, status_code, request`` (plus ``keep``)."""
    f1, f2 = field(1), field(2)
    sep = " - - ["
    pos = F.instr(f1, sep)
    user_ip = F.when(pos > 0, F.trim(F.substring_index(f1, sep, 1)))
    after = F.when(pos > 0, F.expr("substring(try_element_at(fields, 1), instr(try_element_at(fields, 1), ' - - [') + 6, 11)"))
    odate = parse_ntz(after, "dd/MMM/yyyy").cast("date")
    return (access_fields
            .select(*keep, odate.alias("odate"), user_ip.alias("user_ip"),
                    F.when(f2.contains(" 200 "), F.lit(200)).otherwise(F.lit(-1)).alias("status_code"),
                    f2.alias("request"))
            .filter(F.col("odate").isNotNull()))


def load_access_log(access_fields: DataFrame, pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page-hit counts per ``odate, user_ip, page_type, status_code``.

    Every portal page whose path occurs in the request counts, so a line that
    names two pages counts for both; a line naming none counts as -1.  The
    page list is a fixed-size dimension joined by broadcast.
    """
    from ..operators.dims import bounded_broadcast
    reqs = access_requests(access_fields, keep)
    page_dim = bounded_broadcast(pages.select("page_id", "page_url"), "portal_pages")
    hits = reqs.join(page_dim, F.col("request").contains(F.col("page_url")), "left")
    return (hits.groupBy(*keep, "odate", "user_ip",
                         F.coalesce(F.col("page_id"), F.lit(-1)).alias("page_type"), "status_code")
            .agg(F.count("*").alias("p_count")))


PROVISIONING_COLUMNS = ("odate", "log_time", "bip_code", "trans_id", "biz_type", "opr_code",
                        "user_name", "sp_biz_code", "user_status", "process_time", "opr_time",
                        "efft_time", "rsp_desc", "orig_domain", "home_prov", "deal_time")
# Business codes kept from the two provisioning layouts.
PROVISIONING_MAIN_CODES = ("BIP2B147", "BIP2B262")
PROVISIONING_DO_CODES = ("BIP3B022",)


def _provisioning_typed(df: DataFrame, layout: str) -> DataFrame:
    def s(i):
        return strip_chars(field(i), "} ")

    is_do = layout == "cboss_do"
    tokens = F.split(F.trim(field(1)), " ")
    stamp = F.concat_ws(" ", F.try_element_at(tokens, F.lit(1)), F.try_element_at(tokens, F.lit(2)))
    log_fmt = "yyyy-MM-dd HH:mm:ss" if is_do else "yyyy/MM/dd HH:mm:ss"
    times = {
        "process_time": (s(11), "yyyyMMddHHmmss"),
        "opr_time": (s(12), "yyyyMMddHHmmss"),
        "efft_time": (s(13), "yyyyMMdd HHmmss" if is_do else "yyyyMMddHHmmss"),
    }
    deal_raw = s(20) if is_do else s(21)
    prov_raw = F.lit(None).cast("string") if is_do else s(20)
    parsed = {k: parse_ntz(empty_to_null(v), fmt) for k, (v, fmt) in times.items()}
    deal = F.expr("try_cast(_deal AS decimal(20,3))")
    home = F.expr("try_cast(_prov AS int)")
    bad = parse_ntz(stamp, log_fmt).isNull()
    for k, (v, _) in times.items():
        bad = bad | (empty_to_null(v).isNotNull() & parsed[k].isNull())
    typed = df.select(
        "feed", "src_file", "line_no", "line",
        parse_ntz(stamp, log_fmt).alias("log_time"),
        s(2).alias("bip_code"), s(4).alias("trans_id"), s(5).alias("biz_type"),
        s(6).alias("opr_code"), s(7).alias("user_name"), s(8).alias("sp_biz_code"),
        s(9).alias("user_status"),
        *[parsed[k].alias(k) for k in times],
        s(15).alias("rsp_desc"),
        (F.lit("BOSS") if is_do else s(17)).alias("orig_domain"),
        prov_raw.alias("_prov"), deal_raw.alias("_deal"), bad.alias("_bad"))
    typed = typed.select(
        "*", home.alias("home_prov"), deal.alias("deal_time"))
    bad_values = (F.col("_bad")
                  | (empty_to_null(F.col("_prov")).isNotNull() & F.col("home_prov").isNull())
                  | (empty_to_null(F.col("_deal")).isNotNull() & F.col("deal_time").isNull()))
    return typed.withColumn("_bad", bad_values)


def _provisioning_all(feed_lines: DataFrame) -> DataFrame:
    main = feed_lines.filter(F.col("feed") == "cboss")
    main = main.filter(strip_chars(field(2), "} ").isin(*PROVISIONING_MAIN_CODES))
    do = feed_lines.filter(F.col("feed") == "cboss_do")
    do = do.filter(strip_chars(field(2), "} ").isin(*PROVISIONING_DO_CODES))
    return _provisioning_typed(main, "cboss").unionByName(_provisioning_typed(do, "cboss_do"))


def load_provisioning(feed_lines: DataFrame) -> DataFrame:
    """Typed provisioning transactions from both layouts (lines that type cleanly).

    ``feed_lines`` are accepted cboss and cboss_do lines with ``fields`` and ``line``.
    """
    df = _provisioning_all(feed_lines).filter(~F.col("_bad"))
    return df.select(F.to_date("log_time").alias("odate"), *PROVISIONING_COLUMNS[1:])


def provisioning_rejects(feed_lines: DataFrame) -> DataFrame:
    """Provisioning lines whose values fail to parse, in the reject-table layout."""
    df = _provisioning_all(feed_lines).filter(F.col("_bad"))
    return df.select("feed", "src_file", "line_no", F.col("line").alias("raw"),
                     F.lit("bad_value").alias("reason"))


USAGE_COLUMNS = ("odate", "start_time", "stop_time", "node_id", "bms_node_id", "customer_type",
                 "user_name", "nas_ip", "nas_identifier", "wlan_time", "input_octets",
                 "output_octets", "user_domain", "authen_type", "time_stamp", "mac_addr")
USAGE_TEXT_COLUMNS = ("user_name", "nas_ip", "nas_identifier", "user_domain", "mac_addr")


def load_usage(usage_records: DataFrame, keep_source: bool = False) -> DataFrame:
    """Session records keyed by the day of ``time_stamp``.

    Rows need a controller, both provinces and a record time; missing online
    time and volumes become 0 and text is trimmed.
    """
    df = usage_records.filter(F.col("nas_ip").isNotNull() & F.col("node_id").isNotNull()
                              & F.col("bms_node_id").isNotNull() & F.col("time_stamp").isNotNull())
    cols = []
    for c in USAGE_COLUMNS[1:]:
        if c in USAGE_TEXT_COLUMNS:
            cols.append(F.trim(F.col(c)).alias(c))
        elif c in ("wlan_time", "input_octets", "output_octets"):
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*(["src_file"] if keep_source else []), F.to_date("time_stamp").alias("odate"), *cols)


SUBSCRIPTION_COLUMNS = ("bms_subscription_id", "bms_user_name", "bms_product_id",
                        "bms_subscription_status", "bms_subscription_status_time", "bms_node_id",
                        "bms_customer_type", "bms_subscription_begin_time", "bms_create_time")


def load_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """The subscriber plan dump, typed, without filtering or deduplication."""
    return subscriptions.select(*SUBSCRIPTION_COLUMNS)


# Add-on package codes of the automatic-login packages.
AUTO_LOGIN_PACKAGE_CODES = ("00011", "00012", "00013")
PACKAGE_COLUMNS = ("bms_user_name", "package_code", "package_name", "abs_effect_time",
                   "abs_expire_time", "bms_prefix_type", "abs_res_open", "time_stamp")


def load_packages(packages: DataFrame, codes=AUTO_LOGIN_PACKAGE_CODES) -> DataFrame:
    """Add-on packages with one of the automatic-login codes."""
    return packages.filter(F.col("package_code").isin(*codes)).select(*PACKAGE_COLUMNS)


COOKIE_COLUMNS = ("bms_user_name", "abs_effect_time", "abs_expire_time", "abs_effect_days",
                  "ua_type", "time_stamp")


def load_cookies(cookies: DataFrame) -> DataFrame:
    """Auto-login cookie records, unchanged."""
    return cookies.select(*COOKIE_COLUMNS)
