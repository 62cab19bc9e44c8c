"""Session usage: active users, terminals, new users, hotspots, plans and usage summaries.

Distinct counts are always recomputed at the grain of the report (a month is
never summed from its days).  Sessions are first reduced to one row per user and
key combination, then to sums per key combination; only these few rows are
expanded into the groupings of a report.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify as C
from .dims import bounded_broadcast
from .ranking import HOT_KEY_ROWS, row_number_by_key
from .traffic import month_of

# Months that are broadcast; a longer history is joined by shuffling.
MONTH_BROADCAST_ROWS = 100_000

U1_KEYS = ("node_id", "bms_node_id", "acip", "user_type", "login_type")
# stat_type -> grouping keys of the active-user report; 99 carries the volumes.
ACTIVE_USER_SETS: dict[int, tuple[str, ...]] = {
    1: (), 2: ("node_id",), 3: ("bms_node_id",), 4: ("node_id", "acip"), 5: ("user_type",),
    6: ("node_id", "user_type"), 7: ("login_type",), 8: ("node_id", "login_type"),
    9: ("node_id", "bms_node_id"), 99: U1_KEYS,
}
VOLUME_STAT_TYPE = 99
PC_AGENT = "UA0047"


def _grouping_id(keys: tuple[str, ...], all_keys: tuple[str, ...]) -> int:
    """Spark's grouping_id for a set: one bit per column, first column most significant."""
    gid = 0
    for k in all_keys:
        gid = (gid << 1) | (0 if k in keys else 1)
    return gid


def session_facts(usage: DataFrame) -> DataFrame:
    """Sessions with the report keys: acip, account type and session login type."""
    return usage.select(
        "odate", "node_id", "bms_node_id", F.col("nas_ip").alias("acip"),
        C.user_type(F.col("user_name")).alias("user_type"),
        C.session_login_type(F.col("user_domain"), F.col("authen_type")).alias("login_type"),
        "user_name", "wlan_time", (F.col("input_octets") + F.col("output_octets")).alias("octets"))


# Keys within which accounts are counted once: each chain gives the groupings by its first keys.  The last key only orders.
# An account has one type, so a grouping by type as well counts the same rows.
ACCOUNT_CHAINS = (("node_id", "acip", "login_type"), ("bms_node_id", "node_id", "acip"), ("login_type", "node_id", "acip"))
# Sessions whose accounts one task sorts: more sessions take more tasks, not more memory in each.
SESSIONS_PER_TASK = 250_000


def _mark_first_rows(fine: DataFrame, sessions: int) -> tuple[DataFrame, dict[frozenset[str], str]]:
    """Mark one row for each named account and key combination, so that sums of marks count distinct accounts.

    Returns the marked rows and the column of marks for each set of keys.  All marks of an account are set in one task,
    on sorted rows, without a copy of the rows for each grouping.  ``sessions`` is the number of sessions behind ``fine``.
    """
    account, marks = ["odate", "user_name"], {}
    tasks = max(fine.sparkSession.sparkContext.defaultParallelism, math.ceil(sessions / SESSIONS_PER_TASK))
    rows = fine.repartition(tasks, *account)
    for chain in ACCOUNT_CHAINS:
        for n in range(len(chain)):
            keys = frozenset(chain[:n])
            if keys in marks:
                continue
            marks[keys] = "_".join(["_first", *chain[:n]])
            first = F.row_number().over(Window.partitionBy(*account, *chain[:n]).orderBy(*chain[n:])) == 1
            rows = rows.withColumn(marks[keys], (first & F.col("user_name").isNotNull()).cast("long"))
    return rows, marks


def active_users(usage: DataFrame, period: str = "day") -> DataFrame:
    """Distinct active accounts in nine groupings plus volume totals (stat_type 99)."""
    facts = session_facts(usage)
    if period == "month":
        facts = facts.withColumn("odate", month_of())
    fine = facts.groupBy("odate", *U1_KEYS, "user_name").agg(
        F.sum("wlan_time").alias("wlan_time"), F.sum("octets").alias("octets"),
        F.count("user_name").alias("uses"))
    marked, marks = _mark_first_rows(fine, usage.count())
    sums = [F.sum(c).alias(c) for c in ("wlan_time", "octets", "uses", *marks.values())]
    sets = [["odate", *keys] for keys in ACTIVE_USER_SETS.values()]
    grouped = (marked.groupBy("odate", *U1_KEYS).agg(*sums)
               .groupingSets(sets, "odate", *U1_KEYS).agg(*sums, F.grouping_id().alias("_gid")))
    all_keys = ("odate",) + U1_KEYS
    stat = users = F
    for code, keys in ACTIVE_USER_SETS.items():
        cond = F.col("_gid") == _grouping_id(("odate",) + keys, all_keys)
        stat = stat.when(cond, F.lit(code))
        if code != VOLUME_STAT_TYPE:
            users = users.when(cond, F.col(marks[frozenset(keys) - {"user_type"}]))
    is_volume = F.col("stat_type") == VOLUME_STAT_TYPE
    return (grouped.withColumn("stat_type", stat)
            .select("odate", "stat_type", *U1_KEYS, users.alias("active_user"),
                    F.when(is_volume, F.col("wlan_time")).cast("long").alias("wlan_time"),
                    F.when(is_volume, F.col("octets")).cast("long").alias("in_out_octets"),
                    F.when(is_volume, F.col("uses")).cast("long").alias("use_num")))


def pair_sessions_with_logins(usage: DataFrame, logins: DataFrame, period: str = "day",
                              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Ordinal join: a user's n-th session of the period pairs with their n-th successful login.

    Sessions order by start_time, then domain, visited province, time and
    volume; logins by time then agent; nulls last.  Leftovers are dropped and
    null names never pair.  Accounts with more than ``hot_rows`` rows in a
    period are numbered across several tasks instead of one window partition.
    """
    sessions = usage.filter(F.col("user_name").isNotNull()).withColumn(
        "octets", F.col("input_octets") + F.col("output_octets"))
    logins = logins.filter(F.col("user_name").isNotNull())
    if period == "month":
        sessions = sessions.withColumn("odate", month_of())
        logins = logins.withColumn("odate", month_of())
    s_order = [F.col(c).asc_nulls_last() for c in ("start_time", "user_domain", "node_id", "wlan_time", "octets")]
    l_order = [F.col("date_time").asc_nulls_last(), F.col("user_agent").asc_nulls_last()]
    s = row_number_by_key(sessions.select("odate", "user_name", "start_time", "user_domain", "node_id",
                                          "wlan_time", "octets"), ["odate", "user_name"], s_order,
                          hot_rows=hot_rows).drop("start_time")
    lg = row_number_by_key(logins.select("odate", "user_name", "date_time", "user_agent"),
                           ["odate", "user_name"], l_order, hot_rows=hot_rows).drop("date_time")
    pairs = s.join(lg, ["odate", "user_name", "_n"], "inner").drop("_n")
    return pairs.withColumn("ua_type", C.terminal_type(F.col("user_domain"), F.col("user_agent"), PC_AGENT))


def _terminal_active(pairs: DataFrame, keys: list[str]) -> DataFrame:
    triples = pairs.select("odate", *keys, "user_name", "user_agent", "user_domain").distinct()
    return triples.groupBy("odate", *keys).agg(F.count("*").alias("active_user"))


def terminal_usage(pairs: DataFrame, with_volume: bool = True) -> DataFrame:
    """Active (user, agent, domain) triples by terminal type, plus volumes (type 99)."""
    t1 = _terminal_active(pairs, ["ua_type"]).select(
        "odate", F.lit(1).alias("stat_type"), F.lit(None).cast("int").alias("prov_id"),
        F.lit(None).cast("int").alias("user_type"), "ua_type", "active_user")
    t2 = _terminal_active(pairs.withColumnRenamed("node_id", "prov_id"), ["prov_id", "ua_type"]).select(
        "odate", F.lit(2).alias("stat_type"), "prov_id",
        F.lit(None).cast("int").alias("user_type"), "ua_type", "active_user")
    out = t1.unionByName(t2)
    if not with_volume:
        return out.drop("user_type")
    nulls = [F.lit(None).cast("long").alias(c) for c in ("wlan_time", "in_out_octets", "use_num")]
    out = out.select("*", *nulls)
    vol = (pairs.withColumn("user_type", C.user_type(F.col("user_name")))
           .groupBy("odate", F.col("node_id").alias("prov_id"), "user_type", "ua_type")
           .agg(F.sum("wlan_time").cast("long").alias("wlan_time"),
                F.sum("octets").cast("long").alias("in_out_octets"),
                F.count("*").alias("use_num"))
           .select("odate", F.lit(VOLUME_STAT_TYPE).alias("stat_type"), "prov_id", "user_type", "ua_type",
                   F.lit(None).cast("long").alias("active_user"), "wlan_time", "in_out_octets", "use_num"))
    return out.unionByName(vol)


def new_active_users(usage: DataFrame) -> DataFrame:
    """Accounts active in a province this month but not in that province the month before."""
    pairs = (usage.filter(F.col("user_name").isNotNull())
             .select(month_of().alias("odate"), "node_id", "user_name").distinct())
    previous = pairs.select(F.add_months("odate", 1).alias("odate"), "node_id", "user_name")
    new = pairs.join(previous, ["odate", "node_id", "user_name"], "left_anti")
    return (new.groupBy("odate", F.col("node_id").alias("prov_id"),
                        C.user_type(F.col("user_name")).alias("user_type"))
            .agg(F.count("*").alias("active_user")))


# Hotspot size bands by distinct users: (column, upper bound inclusive).
HOTSPOT_BANDS = (("hotspot_l10_num", 10), ("hotspot_l100_num", 100), ("hotspot_l500_num", 500),
                 ("hotspot_l1000_num", 1000), ("hotspot_g1000_num", None))
HOTSPOT_COLUMNS = ("pub_ac_num", "pub_hotspot_num", "edu_ac_num", "edu_hotspot_num") + tuple(
    b[0] for b in HOTSPOT_BANDS)


def periods_by_province(periods: DataFrame, provinces: DataFrame, period_col: str = "odate") -> DataFrame:
    """Every province for every period: each period carries the list of provinces.

    Periods stay a DataFrame, however many there are.  The provinces are a dimension of a few dozen rows.
    """
    codes = [row.prov_id for row in provinces.select("prov_id").toLocalIterator()]
    listed = F.array(*[F.lit(c) for c in codes]).cast("array<int>")
    return periods.select(period_col).distinct().select(period_col, F.explode(listed).alias("prov_id"))


def hotspot_usage(usage: DataFrame, provinces: DataFrame, period: str = "month") -> DataFrame:
    """Controllers and hotspots by public and campus accounts, and hotspots by user band.

    ``period`` is ``"month"`` (the monthly report) or ``"day"`` (the same figures per day, to
    watch new hotspots between monthly runs); distinct counts are taken at that grain.
    """
    period_col = month_of() if period == "month" else F.col("odate")
    facts = usage.select(period_col.alias("odate"), F.col("node_id").alias("prov_id"), "nas_ip",
                         "nas_identifier", "user_name", C.user_type(F.col("user_name")).alias("ut"))
    by_type = facts.groupBy("odate", "prov_id").agg(
        F.count_distinct(F.when(F.col("ut") == 1, F.col("nas_ip"))).alias("pub_ac_num"),
        F.count_distinct(F.when(F.col("ut") == 1, F.col("nas_identifier"))).alias("pub_hotspot_num"),
        F.count_distinct(F.when(F.col("ut") == 2, F.col("nas_ip"))).alias("edu_ac_num"),
        F.count_distinct(F.when(F.col("ut") == 2, F.col("nas_identifier"))).alias("edu_hotspot_num"))
    per_hotspot = facts.groupBy("odate", "prov_id", "nas_identifier").agg(
        F.count_distinct("user_name").alias("u"))
    band_aggs = []
    low = 0
    for name, high in HOTSPOT_BANDS:
        cond = F.col("u") > low if high is None else (F.col("u") > low) & (F.col("u") <= high)
        if low == 0:
            cond = F.col("u") <= high
        band_aggs.append(F.count_if(cond).alias(name))
        low = high if high is not None else low
    bands = per_hotspot.groupBy("odate", "prov_id").agg(*band_aggs)
    grid = periods_by_province(facts.select("odate"), provinces)
    out = grid.join(by_type, ["odate", "prov_id"], "left").join(bands, ["odate", "prov_id"], "left")
    return out.select("odate", "prov_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in HOTSPOT_COLUMNS])


def roaming_flows(active: DataFrame) -> DataFrame:
    """Users, time and traffic from each home province to each other visited province."""
    pairs = active.filter((F.col("stat_type") == 9) & F.col("node_id").isNotNull()
                          & F.col("bms_node_id").isNotNull() & (F.col("node_id") != F.col("bms_node_id")))
    vol = (active.filter(F.col("stat_type") == VOLUME_STAT_TYPE)
           .groupBy("odate", "node_id", "bms_node_id")
           .agg(*[F.sum(c).cast("long").alias(c) for c in ("wlan_time", "in_out_octets", "use_num")]))
    out = pairs.select("odate", "node_id", "bms_node_id", "active_user").join(
        vol, ["odate", "node_id", "bms_node_id"], "left")
    return out.select("odate", F.col("bms_node_id").alias("home_prov"), F.col("node_id").alias("visit_prov"),
                      "active_user", "wlan_time", "in_out_octets", "use_num")


def usage_summary(active: DataFrame) -> DataFrame:
    """Per day and visited province, plus a national row: users, totals and per-user figures."""
    vols = ("wlan_time", "in_out_octets", "use_num")
    v99 = active.filter(F.col("stat_type") == VOLUME_STAT_TYPE)
    prov_vol = v99.groupBy("odate", "node_id").agg(*[F.sum(c).cast("long").alias(c) for c in vols])
    prov = (active.filter(F.col("stat_type") == 2).select("odate", "node_id", "active_user")
            .join(prov_vol, ["odate", "node_id"], "left"))
    nat_vol = v99.groupBy("odate").agg(*[F.sum(c).cast("long").alias(c) for c in vols])
    nat = (active.filter(F.col("stat_type") == 1).select("odate", "active_user")
           .join(nat_vol, ["odate"], "left").withColumn("node_id", F.lit(None).cast("int")))
    out = prov.unionByName(nat)
    per = {"time_per_user": "wlan_time", "octets_per_user": "in_out_octets", "sessions_per_user": "use_num"}
    return out.select("odate", "node_id", "active_user", *vols,
                      *[F.when(F.col("active_user") != 0, F.col(v).cast("double") / F.col("active_user"))
                        .alias(k) for k, v in per.items()])


# Default band edges per measure (ascending; the last band is open above).
USAGE_BAND_EDGES = {
    "wlan_time": (0, 3600, 36000, 360000),
    "octets": (0, 100000000, 1000000000, 10000000000),
    "active_days": (1, 5, 10, 20),
}


def usage_bands(usage: DataFrame, edges: dict[str, tuple[int, ...]] | None = None) -> DataFrame:
    """Accounts per band of monthly online time, traffic or active days; empty bands give 0."""
    edges = edges or USAGE_BAND_EDGES
    per_user = (usage.filter(F.col("user_name").isNotNull())
                .groupBy(month_of().alias("odate"), "user_name")
                .agg(F.sum("wlan_time").alias("wlan_time"),
                     F.sum(F.col("input_octets") + F.col("output_octets")).alias("octets"),
                     F.count_distinct("odate").alias("active_days")))
    measures = []
    for measure, bounds in edges.items():
        band = None
        for i, lo in enumerate(bounds):
            hi = bounds[i + 1] if i + 1 < len(bounds) else None
            cond = F.col(measure) >= lo if hi is None else (F.col(measure) >= lo) & (F.col(measure) < hi)
            band = F.when(cond, F.lit(lo)) if band is None else band.when(cond, F.lit(lo))
        measures.append(F.struct(F.lit(measure).alias("measure"), band.cast("long").alias("band_low")))
    counts = (per_user.select("odate", F.explode(F.array(*measures)).alias("_m"))
              .select("odate", "_m.measure", "_m.band_low").filter(F.col("band_low").isNotNull())
              .groupBy("odate", "measure", "band_low").agg(F.count("*").alias("users")))
    band_rows = [F.struct(F.lit(m).alias("measure"), F.lit(lo).cast("long").alias("band_low"),
                          F.lit(b[i + 1] if i + 1 < len(b) else None).cast("long").alias("band_high"))
                 for m, b in edges.items() for i, lo in enumerate(b)]
    months = usage.select(month_of().alias("odate")).distinct()      # a month of unnamed sessions has bands too
    grid = (months.select("odate", F.explode(F.array(*band_rows)).alias("_b"))
            .select("odate", "_b.measure", "_b.band_low", "_b.band_high"))
    return (grid.join(counts, ["odate", "measure", "band_low"], "left")
            .select("odate", "measure", "band_low", "band_high",
                    F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")))


def approx_active_users(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of monthly distinct accounts per visited province."""
    return (usage.groupBy(month_of().alias("odate"), "node_id")
            .agg(F.approx_count_distinct("user_name", rsd).cast("double").alias("active_user_est")))


def approx_usage_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of monthly online time per account, per visited province."""
    per_user = (usage.filter(F.col("user_name").isNotNull())
                .groupBy(month_of().alias("odate"), "node_id", "user_name")
                .agg(F.sum("wlan_time").alias("total")))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy("odate", "node_id").agg(F.count("*").alias("accounts"), q.alias("_q"))
            .select("odate", "node_id", "accounts",
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


# Product id -> time plan for active subscriptions.
TIME_PLAN_PRODUCTS = {22: 1, 81: 2, 82: 3, 83: 4, 16: 5, 19: 5, 17: 6, 20: 6, 18: 7, 21: 7, 84: 8,
                      33: 12, 40: 12, 34: 13, 41: 13, 35: 14, 42: 14}
# Package name -> data plan.
DATA_PLAN_PACKAGES = {"10元自动认证套餐": 9, "20元自动认证套餐": 10, "包月1G": 10, "50元自动认证套餐": 11}
EXCLUDED_DATA_PRODUCT = 32
ACTIVE_STATUS = 0


def _map_expr(col: F.Column, mapping: dict) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(0))


def subscriptions_by_plan(subs: DataFrame, packages: DataFrame, provinces: DataFrame,
                          report_days: DataFrame) -> DataFrame:
    """Subscriptions per report day, home province and plan, with those created that day.

    A report day counts everything created before the next month's start, so
    monthly totals are computed once per report month (a small calendar joined
    by broadcast on a range condition) and attached to each day.  Data plans
    count subscription-package pairs; both sides are reduced to counts per
    name first so a name with many rows multiplies counts, not rows.
    """
    days = report_days.select("odate", month_of().alias("month")).distinct()
    months = bounded_broadcast(days.select("month").distinct(), max_rows=MONTH_BROADCAST_ROWS)
    created = F.to_date("bms_create_time")
    status_ok = F.col("bms_subscription_status") == ACTIVE_STATUS
    time_rows = (subs.filter((F.col("bms_node_id") != 0) & F.col("bms_create_time").isNotNull())
                 .select(F.col("bms_node_id").alias("prov_id"), created.alias("cday"),
                         F.col("bms_user_name").isNotNull().cast("int").alias("named"),
                         F.when(status_ok, _map_expr(F.col("bms_product_id"), TIME_PLAN_PRODUCTS))
                         .otherwise(F.lit(0)).alias("plan"))
                 .groupBy("prov_id", "plan", "cday").agg(F.sum("named").alias("named"),
                                                        F.count("*").alias("rows"))
                 .withColumn("pm", F.trunc("cday", "month")))
    sub_side = (subs.filter((F.col("bms_product_id") != EXCLUDED_DATA_PRODUCT) & F.col("bms_user_name").isNotNull())
                .groupBy(F.col("bms_user_name").alias("name"), F.col("bms_node_id").alias("prov_id"),
                         created.alias("cday"))
                .agg(F.count("*").alias("ns")))
    pkg_side = (packages.filter(F.col("bms_user_name").isNotNull() & F.col("time_stamp").isNotNull())
                .groupBy(F.col("bms_user_name").alias("name"),
                         _map_expr(F.col("package_name"), DATA_PLAN_PACKAGES).alias("plan"),
                         F.trunc(F.to_date("time_stamp"), "month").alias("pm"))
                .agg(F.count("*").alias("np")))
    data_rows = (sub_side.join(pkg_side, ["name"], "inner")
                 .groupBy("prov_id", "plan", "cday", "pm")
                 .agg(F.sum(F.col("ns") * F.col("np")).alias("rows"))
                 .withColumn("named", F.col("rows")))

    def per_day(rows: DataFrame, branch: int, month_key: str) -> DataFrame:
        # month_key: the month from which a row counts (creation month or package month).
        totals = (rows.join(months, F.col(month_key) <= F.col("month"))
                  .groupBy("month", "prov_id", "plan").agg(F.sum("named").alias("user_num")))
        new = (rows.join(months, F.col(month_key) <= F.col("month"))
               .filter(F.trunc("cday", "month") == F.col("month"))
               .groupBy(F.col("cday").alias("odate"), "prov_id", "plan").agg(F.sum("rows").alias("new_user_num")))
        out = (days.join(totals, ["month"], "inner")
               .join(new, ["odate", "prov_id", "plan"], "left"))
        return out.select("odate", "prov_id", "plan", F.lit(branch).alias("branch"),
                          F.col("user_num").cast("long").alias("user_num"),
                          F.coalesce(F.col("new_user_num"), F.lit(0)).cast("long").alias("new_user_num"))

    branches = per_day(time_rows, 1, "pm").unionByName(per_day(data_rows, 2, "pm"))
    grid = periods_by_province(days.select("odate"), provinces.select("prov_id"))
    out = grid.join(branches, ["odate", "prov_id"], "left")
    return out.select("odate", F.col("prov_id").alias("bms_node_id"), F.col("plan").alias("user_suite_type"),
                      F.coalesce(F.col("user_num"), F.lit(0)).cast("long").alias("user_num"),
                      F.coalesce(F.col("new_user_num"), F.lit(0)).cast("long").alias("new_user_num"))


def plan_holders(subs: DataFrame, packages: DataFrame) -> DataFrame:
    """``name, bms_node_id, user_suite_type`` of every plan holder, with the month (``since``) it first counts.

    Names are trimmed; rows without a name or home province are left out.
    """
    status_ok = F.col("bms_subscription_status") == ACTIVE_STATUS
    time_plans = subs.filter(F.col("bms_create_time").isNotNull()).select(
        F.col("bms_user_name").alias("name"), "bms_node_id",
        F.when(status_ok, _map_expr(F.col("bms_product_id"), TIME_PLAN_PRODUCTS)).otherwise(F.lit(0))
        .alias("user_suite_type"), F.trunc("bms_create_time", "month").alias("since"))
    # One row per name and province, and per name and plan, before they meet.
    homes = (subs.filter(F.col("bms_product_id") != EXCLUDED_DATA_PRODUCT)
             .select(F.col("bms_user_name").alias("name"), "bms_node_id").distinct())
    bought = (packages.filter(F.col("time_stamp").isNotNull())
              .groupBy(F.col("bms_user_name").alias("name"),
                       _map_expr(F.col("package_name"), DATA_PLAN_PACKAGES).alias("user_suite_type"))
              .agg(F.trunc(F.min("time_stamp"), "month").alias("since")))
    rows = time_plans.unionByName(homes.join(bought, "name")).withColumn("name", F.trim("name"))
    return (rows.filter((F.col("name") != "") & (F.col("bms_node_id") != 0))
            .groupBy("name", "bms_node_id", "user_suite_type").agg(F.min("since").alias("since")))


def provisioning_outcomes(provisioning: DataFrame) -> DataFrame:
    """Per day, business code, operation code and user status: transactions, accounts and deal time.

    One distinct count per group; Spark first reduces to one row per group and
    account on the map side, so a busy business code never gathers its raw
    transactions in one task.
    """
    return (provisioning.groupBy("odate", "bip_code", "opr_code", "user_status")
            .agg(F.count("*").alias("transactions"),
                 F.count_distinct("user_name").alias("accounts"),
                 F.count("deal_time").alias("timed_transactions"),
                 F.avg(F.col("deal_time").cast("double")).alias("mean_deal_time"),
                 F.max("deal_time").cast("double").alias("max_deal_time")))
