"""Dimension access: size-checked broadcasts, IP-range and controller lookups."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ip import ipv4_to_long
from ..session import ensure_checkpoint_dir
from ..sources.tables import DIMENSION_ROW_BOUNDS

LIVE = "live"
PENDING = "pending"
# Width of the address blocks that bucket the range join (a /16 block).
RANGE_BUCKET_BITS = 16
# Ceiling for broadcasting a derived key set (rows).  Above it the join is a
# shuffle join and AQE splits skewed partitions.
KEY_SET_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, dimension: str | None = None,
                      max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is within a known bound.

    Dimension tables have fixed sizes; the count is still checked so that an
    unexpectedly large table falls back to a shuffle join instead of
    overwhelming executors.
    """
    limit = max_rows if max_rows is not None else DIMENSION_ROW_BOUNDS.get(dimension or "", 0)
    if limit and _row_count(df) <= limit:
        return F.broadcast(df)
    return df


def _row_count(df: DataFrame) -> int:
    """The current row count: a table may have grown since it was last joined."""
    return df.count()


# Lookup tables made from a dimension, kept as long as its DataFrame.  That always reads the files it was made with, so
# a size checked once stays right.
_lookups: WeakKeyDictionary[DataFrame, dict[str, DataFrame]] = WeakKeyDictionary()


def _lookup_table(dimension: DataFrame, kind: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The lookup table of one kind, whose size is checked for the first of a job's joins only."""
    known = _lookups.setdefault(dimension, {})
    if kind not in known:
        known[kind] = build()
    return known[kind]


def live_rows(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("state") == LIVE)


def live_controllers(controllers: DataFrame) -> DataFrame:
    """``ac_ip, prov_id`` of live controllers; a re-registered address appears twice."""
    return live_rows(controllers).select("ac_ip", F.col("ac_prov_id").alias("prov_id"))


def controller_lookup(df: DataFrame, controllers: DataFrame, ip_col: str = "ac_ip") -> DataFrame:
    """Inner equi-join on the controller address; adds ``prov_id``.

    Unknown controllers vanish and an address listed twice doubles its rows.
    """
    dim = _lookup_table(controllers, "controllers", lambda: bounded_broadcast(live_controllers(controllers), "controllers"))
    return df.join(dim.withColumnRenamed("ac_ip", "_dim_ac_ip"),
                   F.col(ip_col) == F.col("_dim_ac_ip"), "inner").drop("_dim_ac_ip")


def range_buckets(segments: DataFrame, *also: str) -> DataFrame:
    """Live IP ranges exploded into /16 blocks: ``bucket, ip_lo, ip_hi, prov_id`` and the columns ``also``.

    A range of at most 262,144 addresses spans at most five blocks, so the
    bucket table stays within a small multiple of the range count.
    """
    rng = (live_rows(segments)
           .select(*also, F.col("prov_id"), ipv4_to_long(F.col("start_ip")).alias("ip_lo"),
                   ipv4_to_long(F.col("end_ip")).alias("ip_hi"))
           .filter(F.col("ip_lo").isNotNull() & F.col("ip_hi").isNotNull()
                   & (F.col("ip_lo") <= F.col("ip_hi"))))
    return rng.select(
        F.explode(F.sequence(F.shiftright("ip_lo", RANGE_BUCKET_BITS),
                             F.shiftright("ip_hi", RANGE_BUCKET_BITS))).alias("bucket"),
        "ip_lo", "ip_hi", "prov_id", *also)


def ip_range_lookup(df: DataFrame, ip_col: str, segments: DataFrame, how: str = "inner",
                    miss_value: int = -1) -> DataFrame:
    """Add ``prov_id`` of each live range containing the address (inclusive, numeric).

    The range join is an equi-join on the /16 block plus a residual ``between``,
    so it plans as a broadcast hash join, not a nested loop.  ``how='inner'``
    drops unlocated rows; ``how='left'`` keeps them once with ``miss_value``.
    Overlapping ranges multiply rows.
    """
    buckets = _lookup_table(segments, "ranges", lambda: bounded_broadcast(
        range_buckets(segments), max_rows=5 * DIMENSION_ROW_BOUNDS["ip_segments"]))
    ip_num = ipv4_to_long(F.col(ip_col))
    left = df.withColumn("_ip_num", ip_num).withColumn(
        "_bucket", F.shiftright(F.col("_ip_num"), RANGE_BUCKET_BITS))
    cond = ((F.col("_bucket") == F.col("bucket"))
            & F.col("_ip_num").between(F.col("ip_lo"), F.col("ip_hi")))
    joined = left.join(buckets, cond, how)
    if how == "left":
        joined = joined.withColumn("prov_id", F.coalesce(F.col("prov_id"), F.lit(miss_value)))
    return joined.drop("_ip_num", "_bucket", "bucket", "ip_lo", "ip_hi")


def broadcast_key_set(keys: DataFrame, max_rows: int = KEY_SET_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a derived key set only when it is small enough.

    The keys are stored first: counting them and each later join would otherwise search the rows behind them again.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    return bounded_broadcast(keys.checkpoint(eager=True), max_rows=max_rows)
