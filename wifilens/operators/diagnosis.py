"""Failure diagnosis over normal logins: passwords, carriers, status, challenge and RADIUS errors.

Fact-to-fact matches (portal logins against RADIUS, sessions and cookies) are
equi-joins that carry the day in their key.  Where a report counts pairs, each
side is first reduced to counts per join key, so a hot account name never
multiplies rows inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify as C
from .attacks import CLASS_NORMAL, SCAN_TYPES
from .dims import bounded_broadcast, controller_lookup, ip_range_lookup, live_controllers

# Challenge-stage messages, in the column order of the challenge report, with
# the report column each one feeds.
CHALLENGE_REASONS: tuple[tuple[str, str], ...] = (
    ("connected", C.MSG_CHA_CONNECTED),
    ("rejected", C.MSG_CHA_REJECTED),
    ("blocked", C.MSG_CHA_BLOCKED),
    ("no_acip_found", C.MSG_NO_ACIP_FOUND),
    ("bas_err", C.MSG_CHA_BAS_ERR),
    ("timeout", C.MSG_AC_TIMEOUT),
    ("acname_not_matched", C.MSG_ACNAME),
    ("dup_login", C.MSG_DUP_IP_USER),
)
# Challenge error event types.
EVENT_CONNECTED, EVENT_REJECTED, EVENT_LIMIT, EVENT_BLOCKED = 1, 2, 3, 4
RADIUS_SESSION_LIMIT = "Checking LM"
# RADIUS result texts and the cause each one signals, in matching order.
RADIUS_CAUSES: tuple[tuple[str, str], ...] = (
    ("Can't Found Roaming Domain", "dns_not_found"),
    ("Checking LM", "limit3"),
    ("Authen Attrib(ai-Service-Password) Check Error", "wrong_pwd"),
    ("No Service response", "eap_timeout"),
)
RADIUS_CAUSE_COLUMNS = ("limit3", "wrong_pwd", "dns_not_found", "eap_timeout")
HOME_PROVIDER_ID = 1
CARRIER_NUMBER_LENGTH = 11
# Subscription statuses counted by the status-failure report.
STATUS_DEFAULT_LOCK, STATUS_FLOW_LOCK, STATUS_CANCEL_LOCK = 3, 1, 2


def password_failures(normal: DataFrame, controllers: DataFrame) -> DataFrame:
    """Account-controller pairs with wrong passwords that did, or did not, also succeed."""
    groups = normal.groupBy("odate", "user_name", "ac_ip").agg(
        F.max(F.col("detail_info") == F.lit(C.MSG_WRONG_PASSWORD)).alias("failed"),
        F.max(F.col("detail_info") == F.lit(C.MSG_SUCCESS)).alias("succeeded"))
    groups = controller_lookup(groups, controllers)
    failed = F.coalesce(F.col("failed"), F.lit(False))
    ok = F.coalesce(F.col("succeeded"), F.lit(False))
    return groups.groupBy("odate", "prov_id").agg(
        F.count_if(failed & ok).alias("part_failed_num"),
        F.count_if(failed & ~ok).alias("all_failed_num"))


def carrier_class(logins: DataFrame, prefixes: DataFrame, name_col: str = "user_name") -> DataFrame:
    """Add ``mn_flag``: 1 home-carrier number, 2 other listed carrier, 3 anything else.

    A leading 'jt.' is skipped and the first 11 characters must be ASCII
    digits.  Prefixes are deduplicated and matched by equality on the prefix
    length(s) present in the (fixed-size) prefix table.
    """
    name = F.col(name_col)
    bare = F.when(name.startswith("jt."), F.expr(f"substring({name_col}, 4)")).otherwise(name)
    number = F.substring(bare, 1, CARRIER_NUMBER_LENGTH)
    is_number = number.rlike(rf"^[0-9]{{{CARRIER_NUMBER_LENGTH}}}\z")
    flags = (prefixes.groupBy("msisdn_header")
             .agg(F.max(F.col("provider_id") == HOME_PROVIDER_ID).alias("_home")))
    # A prefix longer than the number never matches, so at most
    # CARRIER_NUMBER_LENGTH distinct lengths are gathered.
    lengths = [r[0] for r in flags.filter(F.length("msisdn_header") <= CARRIER_NUMBER_LENGTH)
               .select(F.length("msisdn_header")).distinct().collect()]
    df = logins.withColumn("_number", F.when(is_number, number))
    home_any = F.lit(False)
    other_any = F.lit(False)
    for i, length in enumerate(sorted(x for x in lengths if x)):
        dim = bounded_broadcast(flags.filter(F.length("msisdn_header") == length)
                                .select(F.col("msisdn_header").alias(f"_h{i}"),
                                        F.col("_home").alias(f"_home{i}")), "carrier_prefixes")
        df = df.join(dim, F.substring(F.col("_number"), 1, length) == F.col(f"_h{i}"), "left")
        home_any = home_any | F.coalesce(F.col(f"_home{i}"), F.lit(False))
        other_any = other_any | F.col(f"_h{i}").isNotNull()
    flag = F.when(home_any, F.lit(1)).when(other_any, F.lit(2)).otherwise(F.lit(3))
    drop = [c for c in df.columns if c.startswith("_h") or c == "_number"]
    return df.withColumn("mn_flag", flag).drop(*drop)


def carrier_mix(normal: DataFrame, prefixes: DataFrame, controllers: DataFrame) -> DataFrame:
    """Normal attempts per day and province by carrier class."""
    rows = controller_lookup(carrier_class(normal.select("odate", "user_name", "ac_ip"), prefixes),
                             controllers)
    return rows.groupBy("odate", "prov_id").agg(
        F.count_if(F.col("mn_flag") == 1).alias("mobile_num"),
        F.count_if(F.col("mn_flag") == 2).alias("other_num"),
        F.count_if(F.col("mn_flag") == 3).alias("err_num"))


def days_served(ts: F.Column) -> F.Column:
    """Days whose closed interval [midnight, next midnight] contains ``ts``.

    A timestamp at exactly midnight belongs to its own day and the day before.
    """
    day = F.to_date(ts)
    at_midnight = ts == day.cast("timestamp_ntz")
    return F.when(at_midnight, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))


def status_failures(normal: DataFrame, subscriptions: DataFrame, controllers: DataFrame) -> DataFrame:
    """Pairs of a status-error login and a subscription of the same name created that day, by lock status."""
    logins = (normal.filter(F.col("detail_info") == F.lit(C.MSG_WRONG_STATUS))
              .groupBy("odate", C.strip_realm(F.col("user_name")).alias("name"), "ac_ip").agg(F.count("*").alias("logins")))
    subs = (subscriptions.filter(F.col("bms_subscription_status").isin(
                STATUS_DEFAULT_LOCK, STATUS_FLOW_LOCK, STATUS_CANCEL_LOCK)
                & F.col("bms_create_time").isNotNull())
            .select(F.explode(days_served(F.col("bms_create_time"))).alias("odate"),
                    F.col("bms_user_name").alias("name"), "bms_node_id",
                    F.col("bms_subscription_status").alias("status"))
            .groupBy("odate", "name", "bms_node_id", "status").agg(F.count("*").alias("subs")))
    pairs = logins.join(subs, ["odate", "name"], "inner")
    triples = controller_lookup(pairs, controllers).filter(F.col("prov_id") == F.col("bms_node_id"))
    locks = {"default_lock_num": STATUS_DEFAULT_LOCK, "flow_lock_num": STATUS_FLOW_LOCK, "cancel_lock_num": STATUS_CANCEL_LOCK}
    return triples.groupBy("odate", "prov_id").agg(*[
        F.sum(F.when(F.col("status") == status, F.col("logins") * F.col("subs")).otherwise(0)).cast("long").alias(name)
        for name, status in locks.items()])


_CHALLENGE_MESSAGES = (C.MSG_CHA_CONNECTED, C.MSG_CHA_REJECTED, C.MSG_CHA_BLOCKED, C.MSG_CHA_BAS_ERR,
                       C.MSG_AC_TIMEOUT, C.MSG_ACNAME, C.MSG_DUP_IP_USER)


def _no_controller_found() -> F.Column:
    return (F.col("detail_info") == F.lit(C.MSG_OTHER)) & (F.col("err_type") == F.lit("AC_ERROR"))


def _challenge_failed() -> F.Column:
    return F.col("detail_info").isin(*_CHALLENGE_MESSAGES) | _no_controller_found()


def challenge_errors_by_controller(normal: DataFrame, controllers: DataFrame) -> DataFrame:
    """Challenge-stage failures per day, province, reason text and controller."""
    rows = normal.filter(_challenge_failed()).select(
        "odate", "ac_ip",
        F.when(_no_controller_found(), F.lit(C.MSG_NO_ACIP_FOUND)).otherwise(F.col("detail_info")).alias("err_reason"))
    rows = controller_lookup(rows, controllers)
    return (rows.groupBy("odate", "prov_id", "err_reason", F.col("ac_ip").alias("nas_ip"))
            .agg(F.count("*").alias("err_num")))


def challenge_errors(by_controller: DataFrame) -> DataFrame:
    """Challenge failures pivoted to one column per reason (explicit values, zero-filled)."""
    aggs = [F.sum(F.when(F.col("err_reason") == F.lit(text), F.col("err_num")).otherwise(F.lit(0)))
            .cast("long").alias(col) for col, text in CHALLENGE_REASONS]
    return by_controller.groupBy("odate", "prov_id").agg(*aggs)


def _radius_keys(radius: DataFrame) -> DataFrame:
    return radius.select("odate", "date_time", "user_name", F.col("nas_ip").alias("ac_ip"), "result")


def challenge_error_events(normal: DataFrame, radius: DataFrame, controllers: DataFrame) -> DataFrame:
    """Challenge error events per account and province, plus rejected logins over the session limit."""
    joined = controller_lookup(normal, controllers)
    detail = F.col("detail_info")
    event = (F.when(detail == F.lit(C.MSG_CHA_CONNECTED), F.lit(EVENT_CONNECTED))
             .when(detail == F.lit(C.MSG_CHA_REJECTED), F.lit(EVENT_REJECTED))
             .when(detail == F.lit(C.MSG_CHA_BLOCKED), F.lit(EVENT_BLOCKED)))
    direct = (joined.withColumn("err_type", event).filter(F.col("err_type").isNotNull())
              .select("odate", "date_time", "prov_id", "user_name", "err_type"))
    rejected = joined.filter(detail == F.lit(C.MSG_AUTH_REJECTED))
    limited = _radius_keys(radius).filter(F.col("result").contains(RADIUS_SESSION_LIMIT)).drop("result")
    over_limit = (rejected.join(limited, ["odate", "date_time", "user_name", "ac_ip"], "inner")
                  .select("odate", "date_time", "prov_id", "user_name",
                          F.lit(EVENT_LIMIT).alias("err_type")))
    return direct.unionByName(over_limit)


def errors_while_online(events: DataFrame, usage: DataFrame) -> DataFrame:
    """Pairs of a challenge error (types 1-3) and a same-day session of the same name."""
    ev = (events.filter(F.col("err_type").isin(EVENT_CONNECTED, EVENT_REJECTED, EVENT_LIMIT)
                        & F.col("user_name").isNotNull())
          .groupBy("odate", "prov_id", "err_type", "user_name").agg(F.count("*").alias("e")))
    sessions = (usage.filter(F.col("user_name").isNotNull())
                .groupBy("odate", "user_name").agg(F.count("*").alias("s")))
    pairs = ev.join(sessions, ["odate", "user_name"], "inner")
    return pairs.groupBy("odate", "prov_id", "err_type").agg(
        F.sum(F.col("e") * F.col("s")).cast("long").alias("err_num"))


def cookie_conflicts(events: DataFrame, cookies: DataFrame) -> DataFrame:
    """Blocked-login accounts per day and province, and their pairs with that day's cookies."""
    ev = (events.filter(F.col("err_type") == EVENT_BLOCKED)
          .groupBy("odate", "prov_id", "user_name").agg(F.count("*").alias("e")))
    ck = (cookies.filter(F.col("bms_user_name").isNotNull() & F.col("time_stamp").isNotNull())
          .groupBy(F.to_date("time_stamp").alias("odate"), F.col("bms_user_name").alias("user_name"))
          .agg(F.count("*").alias("c")))
    joined = ev.join(ck, ["odate", "user_name"], "left")
    return joined.groupBy("odate", "prov_id").agg(
        F.count_distinct("user_name").alias("err_num"),
        F.sum(F.col("e") * F.coalesce(F.col("c"), F.lit(0))).cast("long").alias("cookie_num"))


def auth_errors(normal: DataFrame, radius: DataFrame, controllers: DataFrame,
                bas_message: str = C.MSG_AUTH_BAS_ERR_REPORT, blocked_placeholder: int = -1) -> DataFrame:
    """Rejected normal logins that never reached RADIUS, per day and province."""
    detail = F.col("detail_info")
    rows = normal.filter(detail.isin(C.MSG_AUTH_REJECTED, bas_message))
    seen = _radius_keys(radius).drop("result")
    missing = rows.join(seen, ["odate", "date_time", "user_name", "ac_ip"], "left_anti")
    missing = controller_lookup(missing, controllers)
    return missing.groupBy("odate", "prov_id").agg(
        F.count_if(detail == F.lit(C.MSG_AUTH_REJECTED)).alias("connected_num"),
        F.lit(blocked_placeholder).cast("long").alias("blocked_num"),
        F.count_if(detail == F.lit(bas_message)).alias("bas_err_num"))


def radius_causes_by_controller(normal: DataFrame, radius: DataFrame) -> DataFrame:
    """RADIUS rejection causes behind rejected normal logins, per day and controller address."""
    logins = (normal.filter(F.col("detail_info") == F.lit(C.MSG_AUTH_REJECTED))
              .select("odate", "date_time", "user_name", "ac_ip").distinct())
    result = F.col("result")
    cause = None
    for text, name in RADIUS_CAUSES:
        cond = result.contains(text)
        cause = F.when(cond, F.lit(name)) if cause is None else cause.when(cond, F.lit(name))
    matched = (logins.join(_radius_keys(radius), ["odate", "date_time", "user_name", "ac_ip"], "inner")
               .withColumn("cause", cause).filter(F.col("cause").isNotNull()))
    return matched.groupBy("odate", "ac_ip").agg(
        *[F.count_if(F.col("cause") == F.lit(c)).alias(c) for c in RADIUS_CAUSE_COLUMNS])


def radius_errors(normal: DataFrame, radius: DataFrame, segments: DataFrame) -> DataFrame:
    """RADIUS rejection causes behind rejected normal logins, per day, province and controller."""
    per_ac = radius_causes_by_controller(normal, radius)
    located = ip_range_lookup(per_ac, "ac_ip", segments, "inner")
    return located.groupBy("odate", "prov_id", "ac_ip").agg(
        *[F.sum(c).cast("long").alias(c) for c in RADIUS_CAUSE_COLUMNS])


def controller_health(classified: DataFrame, radius_causes: DataFrame,
                      usage: DataFrame, controllers: DataFrame) -> DataFrame:
    """Per day and controller address: load, failures at each stage, and sessions carried.

    Login attempts of every class, the normal logins and their successes,
    challenge-stage failures, RADIUS rejections and accounting sessions are
    each reduced to one row per (day, controller) before a full outer join,
    so a controller seen in only some logs still gets a row and busy
    controllers are pre-aggregated on the map side.  ``prov_id`` is the
    controller's live province (the lowest one if it is listed twice),
    null for controllers not in the dimension.
    """
    keys = ["odate", "ac_ip"]
    cls = F.col("login_class")
    logins = classified.filter(F.col("ac_ip").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("attempts"),
        F.count_if(cls.isin(*SCAN_TYPES)).alias("attack_attempts"),
        F.count_if(cls == F.lit(CLASS_NORMAL)).alias("normal_attempts"),
        F.count_if((cls == F.lit(CLASS_NORMAL)) & (F.col("detail_info") == F.lit(C.MSG_SUCCESS)))
        .alias("normal_successes"),
        F.count_if((cls == F.lit(CLASS_NORMAL)) & _challenge_failed()).alias("_challenge_errors"))
    rejects = radius_causes.select(*keys, sum((F.col(c) for c in RADIUS_CAUSE_COLUMNS), F.lit(0))
                                   .alias("radius_rejects"))
    sessions = (usage.groupBy("odate", F.col("nas_ip").alias("ac_ip"))
                .agg(F.count("*").alias("sessions"), F.count_distinct("user_name").alias("session_users"),
                     F.sum("wlan_time").alias("online_time")))
    joined = logins
    for part in (rejects, sessions):
        joined = joined.join(part, keys, "full")
    home = live_controllers(controllers).groupBy("ac_ip").agg(F.min("prov_id").alias("prov_id"))
    joined = joined.join(bounded_broadcast(home, "controllers"), "ac_ip", "left")
    # Counted before the controller lookup, so that one listed twice doesn't count its errors twice.
    joined = joined.withColumn("challenge_errors", F.when(F.col("prov_id").isNotNull(), F.col("_challenge_errors")))
    counts = ("attempts", "attack_attempts", "normal_attempts", "normal_successes", "challenge_errors",
              "radius_rejects", "sessions", "session_users", "online_time")
    out = joined.select("odate", "prov_id", "ac_ip",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    failed = F.col("normal_attempts") - F.col("normal_successes")
    return out.withColumn("normal_failure_rate",
                          F.when(F.col("normal_attempts") > 0, failed / F.col("normal_attempts")))


def failure_shift(outcomes: DataFrame, days: int = 7) -> DataFrame:
    """Each failure's share of a province's normal logins per day, beside its share over the ``days`` before.

    ``base_share`` divides the totals of the earlier days; it is null when none of them has logins.
    """
    failures = C.FAILURE_COLUMNS + ("other_errors",)
    daily = outcomes.groupBy("odate", "prov_id").agg(
        F.sum(F.col("failed_total") + F.col("other_errors") + F.col("success_total")).alias("attempts"),
        *[F.sum(c).alias(c) for c in failures])
    long = daily.select("odate", "prov_id", "attempts", F.inline(F.array(
        *[F.struct(F.lit(c).alias("failure"), F.col(c).alias("failures")) for c in failures])))
    before = Window.partitionBy("prov_id", "failure").orderBy(F.unix_date("odate")).rangeBetween(-days, -1)
    return long.select("odate", "prov_id", "failure", "attempts", "failures",
                       (F.col("failures") / F.col("attempts")).alias("share"),
                       (F.sum("failures").over(before) / F.sum("attempts").over(before)).alias("base_share"))
