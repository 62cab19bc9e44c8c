"""Authentication funnels: the seven-step long form and the wide stage report.

All reports behind a funnel are first added up to one row per day and province
(``province_counts``).  That table is small enough to keep for every day, and
both funnels are computed from its rows alone, without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify as C
from .diagnosis import RADIUS_CAUSE_COLUMNS
from .dims import controller_lookup

KEYS = ["odate", "prov_id"]
NETWORK_COLUMNS = ("obs_failed", "obs_resp_expired", "ac_bas_resp_expired", "auth_bas_err", "cha_bas_err")
# Normal-outcome columns removed before the challenge stage of the wide funnel.
PRE_CHALLENGE_COLUMNS = ("obs_failed", "other_obs_failed", "no_subscription", "wrong_pwd", "wrong_status",
                         "other_portal_failed", "auto_expired", "pwd_expired", "no_wlan_time",
                         "card_expired")


def _sum_cols(cols) -> F.Column:
    return sum((F.col(c) for c in cols), F.lit(0).cast("long"))


def portal_addresses(portal: DataFrame) -> DataFrame:
    """Portal rows of any type per day, client address and controller.

    ``at_midnight`` counts those in the day's first second, and ``attempted`` says whether one is a login attempt.
    """
    return (portal.filter(F.col("user_ip").isNotNull()).groupBy("odate", "user_ip", "ac_ip")
            .agg(F.count("*").alias("num"),
                 F.count_if(F.col("date_time") == F.col("odate").cast("timestamp_ntz")).alias("at_midnight"),
                 F.coalesce(F.max(F.col("op_type") == C.LOGIN_ATTEMPT_OP), F.lit(False)).alias("attempted")))


def pushed_portals(addresses: DataFrame, controllers: DataFrame) -> DataFrame:
    """Portal rows with an address per day and province; rows at midnight also end the day before."""
    served = F.array(F.struct(F.col("odate"), F.col("num")),
                     F.struct(F.date_sub("odate", 1).alias("odate"), F.col("at_midnight").alias("num")))
    rows = (addresses.select("ac_ip", F.inline(served)).filter(F.col("num") > 0)
            .groupBy("odate", "ac_ip").agg(F.sum("num").alias("num")))
    return controller_lookup(rows, controllers).groupBy(*KEYS).agg(F.sum("num").alias("pushed"))


def province_counts(traffic: DataFrame, pushed: DataFrame, normal_out: DataFrame, attack_out: DataFrame,
                    challenge_by_ac: DataFrame, auth: DataFrame, radius_err: DataFrame) -> DataFrame:
    """What the funnels count, one row per day and province; null where a report has no rows.

    ``radius_failed`` lists the failures of each controller, because the last step is reported per controller.
    """
    def outcomes(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            *KEYS, F.lit(1).alias(f"{kind}_rows"), F.col("success_total").alias(f"{kind}_ok"),
            F.col("failed_total").alias(f"{kind}_failed"), _sum_cols(NETWORK_COLUMNS).alias(f"{kind}_network"),
            _sum_cols(("other_errors", "failed_total", "success_total")).alias(f"{kind}_logins"),
            _sum_cols(PRE_CHALLENGE_COLUMNS).alias(f"{kind}_before_challenge"))

    parts = [
        traffic.select(*KEYS, F.col("pv_num").alias("views"), F.col("success_num").alias("served")),
        pushed.select(*KEYS, "pushed"),
        outcomes(normal_out, "normal"),
        outcomes(attack_out, "attack").drop("attack_before_challenge"),
        challenge_by_ac.select(*KEYS, F.col("err_num").alias("challenge_failed")),
        auth.select(*KEYS, _sum_cols(("connected_num", "blocked_num", "bas_err_num")).alias("auth_failed")),
        radius_err.select(*KEYS, _sum_cols(RADIUS_CAUSE_COLUMNS).alias("radius_failed")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [c for c in rows.columns if c not in (*KEYS, "radius_failed")]
    return rows.groupBy(*KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in sums],
                                   F.collect_list("radius_failed").alias("radius_failed"))


def _in_known_province() -> F.Column:
    """Reports are matched by day and province; rows without one match nothing."""
    return F.col("odate").isNotNull() & F.col("prov_id").isNotNull()


def step_status(counts: DataFrame) -> DataFrame:
    """The seven-step funnel in long form, from ``province_counts``.

    Step 3 adds up every pair of a normal and an attack outcome row, so each side counts once per row of the other.
    """
    def step(number: int, success: F.Column, failed: F.Column, network: F.Column | None = None) -> F.Column:
        return F.struct(F.lit(number).alias("step"), success.cast("long").alias("success_num"),
                        failed.cast("long").alias("failed_num"),
                        (F.lit(0) if network is None else network).cast("long").alias("network_failed_num"))

    def pairs(what: str) -> F.Column:
        return F.col("normal_rows") * F.col(f"attack_{what}") + F.col("attack_rows") * F.col(f"normal_{what}")

    served, pushed, challenge, auth = (F.col(c) for c in ("served", "pushed", "challenge_failed", "auth_failed"))
    challenged = F.col("normal_ok") - challenge
    authorised = challenged - auth
    steps = F.array(step(1, served, F.col("views") - served), step(2, pushed, served - pushed),
                    step(3, pairs("ok"), pairs("failed"), pairs("network")),
                    step(4, F.col("normal_ok"), F.col("normal_failed")),
                    step(5, challenged, challenge), step(6, authorised, auth))
    per_controller = F.transform("radius_failed", lambda failed: step(7, authorised - failed, failed))
    # A step without one of its reports has a null count.
    return (counts.select(*KEYS, F.inline(F.concat(steps, per_controller)))
            .filter(F.col("success_num").isNotNull() & F.col("failed_num").isNotNull()
                    & (_in_known_province() | F.col("step").isin(1, 4))))


def auth_funnel(counts: DataFrame) -> DataFrame:
    """The wide funnel from ``province_counts``, one row per day and province with portal traffic; a stage is 0 when a term is missing."""
    def known(name: str) -> F.Column:
        return F.when(_in_known_province(), F.col(name))

    radius = F.when(F.size("radius_failed") > 0, F.aggregate("radius_failed", F.lit(0).cast("long"), lambda a, b: a + b))
    normal = known("normal_logins")
    challenged = normal - F.col("normal_before_challenge")
    authorised = challenged - F.col("challenge_failed")
    asked = authorised - F.col("auth_failed")
    stages = {"all_login_request": normal + F.col("attack_logins"), "normal_login_request": normal,
              "cha_request": challenged, "auth_request": authorised, "radius_request": asked, "auth_success": asked - radius}
    return counts.filter(F.col("served").isNotNull()).select(
        *KEYS, F.col("views").alias("portal_index_request"), F.col("served").alias("ac_push_portal"),
        *[F.coalesce(stage, F.lit(0)).cast("long").alias(name) for name, stage in stages.items()])
