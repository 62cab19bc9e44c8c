"""Capacity planning: concurrent sessions, plan use and controller registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ip import clean_ipv4
from .dims import LIVE, PENDING, bounded_broadcast
from .traffic import month_of
from .usage import MONTH_BROADCAST_ROWS, plan_holders


def peak_sessions(usage: DataFrame) -> DataFrame:
    """Per day, the most sessions online at one moment, by controller and by province (null ``nas_ip``).

    Sessions become steps up and down, summed per moment before anything is ordered.  A day opens with the sum of
    all earlier days' steps, so no window holds more than the seconds of one day, however busy the province is.
    """
    sessions = usage.distinct().filter(F.col("stop_time") > F.col("start_time"))
    steps = sessions.select("node_id", "nas_ip", F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("started")),
        F.struct(F.col("stop_time").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("started")))))
    sums = [F.sum("step").alias("step"), F.sum("started").alias("started")]
    by_controller = steps.groupBy("node_id", "nas_ip", "at").agg(*sums)
    by_province = by_controller.groupBy("node_id", "at").agg(*sums).withColumn("nas_ip", F.lit(None).cast("string"))
    place = ["node_id", "nas_ip"]
    moments = by_controller.unionByName(by_province).withColumn("odate", F.to_date("at"))

    earlier = Window.partitionBy(*place).orderBy("odate").rowsBetween(Window.unboundedPreceding, -1)
    opening = (moments.groupBy("odate", *place).agg(F.sum("step").alias("net"))
               .select("odate", *place, F.col("odate").cast("timestamp_ntz").alias("at"),
                       F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("step"), F.lit(0).alias("started")))
    # Steps of the same moment are peers in the default window frame, so they count together.
    so_far = Window.partitionBy("odate", *place).orderBy("at")
    online = moments.unionByName(opening).withColumn("online", F.sum("step").over(so_far))
    return (online.groupBy("odate", *place)
            .agg(F.min(F.struct((-F.col("online")).alias("below"), "at")).alias("peak"),
                 F.sum("started").alias("started"))
            .filter(F.col("started") > 0)
            .select("odate", *place, (-F.col("peak.below")).alias("peak_sessions"), F.col("peak.at").alias("peak_at")))


def plan_usage(subscriptions: DataFrame, packages: DataFrame, usage: DataFrame) -> DataFrame:
    """Per month, home province and plan: subscribers, how many went online, and their time and traffic."""
    plan = ["bms_node_id", "user_suite_type"]
    holders = plan_holders(subscriptions, packages)
    months = bounded_broadcast(usage.select(month_of().alias("month")).distinct(), max_rows=MONTH_BROADCAST_ROWS)
    subscribers = (holders.groupBy(*plan, "since").agg(F.count("*").alias("n"))
                   .join(months, F.col("since") <= F.col("month"))
                   .groupBy("month", *plan).agg(F.sum("n").alias("subscribers")))
    online = (usage.filter(F.col("user_name").isNotNull())
              .groupBy(month_of().alias("month"), F.col("user_name").alias("name"))
              .agg(F.sum("wlan_time").alias("wlan_time"),
                   F.sum(F.col("input_octets") + F.col("output_octets")).alias("in_out_octets")))
    active = (holders.join(online, "name").filter(F.col("since") <= F.col("month"))
              .groupBy("month", *plan)
              .agg(F.count("*").alias("active_users"), F.sum("wlan_time").alias("wlan_time"),
                   F.sum("in_out_octets").alias("in_out_octets")))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active_users", "wlan_time", "in_out_octets")]
    return subscribers.join(active, ["month", *plan], "left").select("month", *plan, "subscribers", *counts)


def controller_lookup_gaps(attempts: DataFrame, radius: DataFrame, usage: DataFrame,
                           controllers: DataFrame) -> DataFrame:
    """Controllers that the logs name and that have no live registration, or several."""
    def seen(df: DataFrame, source: str, address: str, at: str, province: str | None = None) -> DataFrame:
        node = F.col(province) if province else F.lit(None).cast("int")
        return df.select(clean_ipv4(F.col(address)).alias("ac_ip"), F.col(at).alias("at"), node.alias("node_id"),
                         *[F.lit(int(source == s)).alias(s) for s in sources])

    sources = ("login_attempts", "radius_requests", "sessions")
    rows = (seen(attempts, "login_attempts", "ac_ip", "date_time")
            .unionByName(seen(radius, "radius_requests", "nas_ip", "date_time"))
            .unionByName(seen(usage, "sessions", "nas_ip", "start_time", "node_id")).filter(F.col("ac_ip").isNotNull()))
    per_province = rows.groupBy("ac_ip", "node_id").agg(
        *[F.sum(s).alias(s) for s in sources], F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))
    home = F.min(F.when(F.col("node_id").isNotNull(), F.struct((-F.col("sessions")).alias("below"), "node_id")))
    per_controller = per_province.groupBy("ac_ip").agg(
        *[F.sum(s).alias(s) for s in sources], F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), home.alias("home"))
    entries = controllers.groupBy("ac_ip").agg(F.count_if(F.col("state") == LIVE).alias("live_entries"),
                                               F.count_if(F.col("state") == PENDING).alias("pending_entries"))
    known = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("live_entries", "pending_entries")]
    return (per_controller.join(entries, "ac_ip", "left")
            .select("ac_ip", *known, *sources, "first_seen", "last_seen", F.col("home.node_id").alias("prov_id"))
            .filter(F.col("live_entries") != 1))
