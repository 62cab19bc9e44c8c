"""Login attempts: the three attack tiers, normal logins and outcome pivots.

The tiers form a cascade over one day's attempts; each tier only sees what the
earlier tiers left.  Hot keys are expected (one address and controller may
carry a large share of a day), so nothing is windowed per key: counts are
partial aggregates (map-side combined), and the resulting key sets tag the
attempts through size-checked broadcast joins without shuffling the attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify as C
from .dims import broadcast_key_set, controller_lookup
from .ranking import top_k_per_group

FIXED_PARAM_THRESHOLD = 1000
IP_THRESHOLD = 100
ACCOUNT_THRESHOLD = 50

TIER_GROUP_COLUMNS = ("odate", "user_ip", "ac_ip", "stype", "err_type", "detail_info",
                      "user_agent", "user_type", "login_type")
LOGIN_COLUMNS = ("odate", "date_time", "user_name", "user_ip", "ac_ip", "stype", "err_type",
                 "detail_info", "user_agent")
# Login classes in cascade order, with the scan type each attack tier reports as.
CLASS_FIXED_PARAM, CLASS_IP, CLASS_ACCOUNT = "fixed_param", "ip", "account"
CLASS_NORMAL, CLASS_NONE = "normal", "none"
SCAN_TYPES = {CLASS_FIXED_PARAM: 1, CLASS_IP: 2, CLASS_ACCOUNT: 3}


def login_attempts(portal: DataFrame) -> DataFrame:
    """Loaded portal rows that are login attempts with a known controller address."""
    return portal.filter((F.col("op_type") == C.LOGIN_ATTEMPT_OP) & F.col("ac_ip").isNotNull())


def classify_attempts(attempts: DataFrame, fixed_param_threshold: int = FIXED_PARAM_THRESHOLD,
                      ip_threshold: int = IP_THRESHOLD,
                      account_threshold: int = ACCOUNT_THRESHOLD) -> DataFrame:
    """Tag every attempt with ``login_class`` following the tier cascade.

    Tier 1: a (user_ip, ac_ip) pair with more than ``fixed_param_threshold``
    attempts that day.  Tier 2: an address with more than ``ip_threshold``
    attempts left after tier 1.  Tier 3: an account name with more than
    ``account_threshold`` wrong passwords among what is left.  Null names form
    one group; if that group passes the account threshold its rows are class
    'none' (no tier takes them).  Everything else is 'normal'.

    The attempts are read several times (pair counts, the account count, the
    tagging), so callers should pass a persisted or stored DataFrame.
    """
    pair_counts = (attempts.filter(F.col("user_ip").isNotNull())
                   .groupBy("odate", "user_ip", "ac_ip").agg(F.count("*").alias("n")))
    tier1 = broadcast_key_set(pair_counts.filter(F.col("n") > fixed_param_threshold)
                              .select("odate", "user_ip", "ac_ip", F.lit(1).alias("_t1")))
    tier2_keys = (pair_counts.filter(F.col("n") <= fixed_param_threshold)
                  .groupBy("odate", "user_ip").agg(F.sum("n").alias("n"))
                  .filter(F.col("n") > ip_threshold)
                  .select("odate", "user_ip", F.lit(1).alias("_t2")))
    tier2 = broadcast_key_set(tier2_keys)
    tagged = (attempts.join(tier1, ["odate", "user_ip", "ac_ip"], "left")
              .join(tier2, ["odate", "user_ip"], "left")
              .withColumn("_tier", F.when(F.col("_t1").isNotNull(), F.lit(CLASS_FIXED_PARAM))
                          .when(F.col("_t2").isNotNull(), F.lit(CLASS_IP)))
              .drop("_t1", "_t2"))
    wrong = F.col("detail_info") == F.lit(C.MSG_WRONG_PASSWORD)
    heavy_names = (tagged.filter(F.col("_tier").isNull())
                   .groupBy("odate", "user_name").agg(F.count_if(wrong).alias("n"))
                   .filter(F.col("n") > account_threshold)
                   .select(F.col("odate").alias("_h_odate"), F.col("user_name").alias("_h_name"),
                           F.lit(1).alias("_t3")))
    heavy = broadcast_key_set(heavy_names)
    cond = (F.col("odate") == F.col("_h_odate")) & F.col("user_name").eqNullSafe(F.col("_h_name"))
    joined = tagged.join(heavy, cond & F.col("_tier").isNull(), "left")
    login_class = (F.when(F.col("_tier").isNotNull(), F.col("_tier"))
                   .when(F.col("_t3").isNotNull() & F.col("user_name").isNotNull(), F.lit(CLASS_ACCOUNT))
                   .when(F.col("_t3").isNotNull(), F.lit(CLASS_NONE))
                   .otherwise(F.lit(CLASS_NORMAL)))
    return joined.withColumn("login_class", login_class).drop("_tier", "_t3", "_h_odate", "_h_name")


def tier_groups(classified: DataFrame, login_class: str) -> DataFrame:
    """Attempts of one attack tier grouped with counts (``num``); nulls group as one value."""
    rows = classified.filter(F.col("login_class") == login_class)
    rows = rows.withColumn("user_type", C.user_type(F.col("user_name"))) \
               .withColumn("login_type", C.login_type(F.col("user_name")))
    return rows.groupBy(*TIER_GROUP_COLUMNS).agg(F.count("*").alias("num"))


def normal_logins(classified: DataFrame) -> DataFrame:
    """One row per normal attempt, columns as loaded."""
    return classified.filter(F.col("login_class") == CLASS_NORMAL).select(*LOGIN_COLUMNS)


def class_summary(classified: DataFrame) -> DataFrame:
    """Attempts per day and login class."""
    return classified.groupBy("odate", "login_class").agg(F.count("*").alias("attempts"))


def successful_logins(portal: DataFrame) -> DataFrame:
    """Successful attempts of any tier, name cut before its realm."""
    rows = login_attempts(portal).filter(F.col("detail_info") == F.lit(C.MSG_SUCCESS))
    return rows.select("odate", "date_time", C.strip_realm(F.col("user_name")).alias("user_name"),
                       "user_agent")


def _outcome_sums(weight, extra=()):
    conds = C.outcome_conditions()
    aggs = [F.sum(F.when(conds[name], weight).otherwise(F.lit(0))).cast("long").alias(name)
            for name in C.OUTCOME_COLUMNS + ("success_total",)]
    return list(extra) + aggs


def _finish_outcomes(df: DataFrame, keys: list[str], total_col: str, lead: list[str]) -> DataFrame:
    failed = sum((F.col(c) for c in C.FAILURE_COLUMNS), F.lit(0).cast("long"))
    df = df.withColumn("failed_total", failed)
    df = df.withColumn("other_errors", F.col(total_col) - F.col("failed_total") - F.col("success_total"))
    return df.select(*keys, *lead, *C.OUTCOME_COLUMNS, "other_errors", "failed_total", "success_total")


def normal_outcomes(normal: DataFrame, controllers: DataFrame) -> DataFrame:
    """Normal logins per day, controller province, account type and client type, by outcome."""
    rows = normal.withColumn("user_type", C.user_type(F.col("user_name"))) \
                 .withColumn("login_type", C.login_type(F.col("user_name"),
                                                        C.NORMAL_REPORT_CLIENT_MARKERS))
    rows = controller_lookup(rows.select("odate", "ac_ip", "user_type", "login_type", "detail_info",
                                         "err_type", "stype"), controllers)
    keys = ["odate", "prov_id", "user_type", "login_type"]
    agg = rows.groupBy(*keys).agg(*_outcome_sums(F.lit(1), [F.count("*").alias("_total")]))
    return _finish_outcomes(agg, keys, "_total", [])


def attack_rows(tiers: dict[str, DataFrame]) -> DataFrame:
    """The three tier tables in one, tagged with ``scan_type``."""
    out = None
    for cls, df in tiers.items():
        part = df.withColumn("scan_type", F.lit(SCAN_TYPES[cls]))
        out = part if out is None else out.unionByName(part)
    return out


def attack_outcomes(attacks: DataFrame, controllers: DataFrame) -> DataFrame:
    """Attack attempts per day, tier, province, account and client type, by outcome (weighted by num)."""
    rows = controller_lookup(attacks, controllers)
    keys = ["odate", "scan_type", "prov_id", "user_type", "login_type"]
    agg = rows.groupBy(*keys).agg(*_outcome_sums(F.col("num"), [F.sum("num").cast("long").alias("scan_num")]))
    return _finish_outcomes(agg, keys, "scan_num", ["scan_num"])


def attack_outcomes_long(outcomes: DataFrame) -> DataFrame:
    """One row per attack outcome row and outcome id (1-24), zeros kept, keys not regrouped."""
    ordered = sorted(C.OUTCOME_IDS.items(), key=lambda kv: kv[1])
    pairs = F.array(*[F.struct(F.lit(i).alias("err_type"), F.col(name).cast("long").alias("err_num"))
                      for name, i in ordered])
    return (outcomes.select("odate", "prov_id", "scan_type", F.explode(pairs).alias("_o"))
            .select("odate", "prov_id", "scan_type", "_o.err_type", "_o.err_num"))


def attack_sources(classified: DataFrame, k: int = 50) -> DataFrame:
    """Per day, the ``k`` client addresses with the most attack attempts (tiers 1-3).

    Each address row carries its attempts, distinct account names and
    controllers, the tiers that took it, and its first and last attempt time.
    Addresses are ranked by attempts, then address; rank is unique.
    """
    attacks = classified.filter(F.col("login_class").isin(*SCAN_TYPES) & F.col("user_ip").isNotNull())
    per_ip = attacks.groupBy("odate", "user_ip").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("user_name").alias("names"),
        F.count_distinct("ac_ip").alias("controllers"),
        F.array_sort(F.collect_set(F.col("login_class"))).alias("tiers"),
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"))
    order = [F.col("attempts").desc(), F.col("user_ip").asc()]
    return (top_k_per_group(per_ip, ["odate"], order, k, "user_ip")
            .select("odate", "rank", "user_ip", "attempts", "names", "controllers", "tiers", "first_seen",
                    "last_seen"))


def attack_targets(classified: DataFrame, k: int = 50) -> DataFrame:
    """Per day, the ``k`` account names with the most attack attempts (tiers 1-3).

    Each account row carries its attack attempts, how many were wrong passwords
    and how many succeeded (a success inside attack traffic suggests a guessed
    password), the distinct source addresses and controllers, the tiers that
    took its attempts, and its first and last attempt time.  Accounts are
    ranked by attempts, then name; rank is unique.  Distinct counts are
    pre-aggregated per (account, address) before the per-account merge, so an
    account attacked from many addresses is not gathered raw in one task.
    """
    attacks = classified.filter(F.col("login_class").isin(*SCAN_TYPES) & F.col("user_name").isNotNull())
    detail = F.col("detail_info")
    per_name = attacks.groupBy("odate", "user_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(detail == F.lit(C.MSG_WRONG_PASSWORD)).alias("wrong_pwd"),
        F.count_if(detail == F.lit(C.MSG_SUCCESS)).alias("successes"),
        F.count_distinct("user_ip").alias("sources"),
        F.count_distinct("ac_ip").alias("controllers"),
        F.array_sort(F.collect_set(F.col("login_class"))).alias("tiers"),
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"))
    order = [F.col("attempts").desc(), F.col("user_name").asc()]
    return (top_k_per_group(per_name, ["odate"], order, k, "user_name")
            .select("odate", "rank", "user_name", "attempts", "wrong_pwd", "successes", "sources",
                    "controllers", "tiers", "first_seen", "last_seen"))


def attack_trend(classified: DataFrame, controllers: DataFrame) -> DataFrame:
    """Per month and controller province: attempts, attack attempts by tier and attacking addresses.

    Tiers are decided per day; the month adds up the days' attempts and
    counts distinct attacking addresses over the whole month (never summed
    from days).  ``attack_share`` is the attack attempts' share of all
    attempts.  The distinct count is two-phase (per address first), so a hot
    address does not gather raw rows in one task.
    """
    cls = F.col("login_class")
    rows = controller_lookup(classified.select(F.trunc("odate", "month").alias("odate"), "ac_ip", "user_ip",
                                               "login_class"), controllers)
    is_attack = cls.isin(*SCAN_TYPES)
    out = rows.groupBy("odate", "prov_id").agg(
        F.count("*").alias("attempts"),
        *[F.count_if(cls == F.lit(c)).alias(f"{c}_attempts") for c in SCAN_TYPES],
        F.count_distinct(F.when(is_attack, F.col("user_ip"))).alias("attack_addresses"))
    attack = sum((F.col(f"{c}_attempts") for c in SCAN_TYPES), F.lit(0).cast("long"))
    return out.withColumn("attack_attempts", attack).withColumn(
        "attack_share", F.when(F.col("attempts") > 0, attack / F.col("attempts")))
