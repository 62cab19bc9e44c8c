"""Global row numbering without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned on the ordering, each
partition is sorted and numbered locally, and a per-partition offset (one row
per partition) turns local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_num",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows by ``order`` across the whole frame."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    located = ranged.select(F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
                            (F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_pos"), "*")
    sizes = located.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size"))
                           .alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop(
        "_part", "_pos", "_mid", "_offset")


# Keys with more rows than this are numbered without a per-key window.
HOT_KEY_ROWS = 1_000_000
_KEY_SET_ROWS = 2_000_000


def _ranked_hot_rows(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Per-key numbering that splits each hot key across range partitions."""
    from .dims import bounded_broadcast
    n = df.sparkSession.sparkContext.defaultParallelism
    sort = [F.col(k) for k in keys] + order
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    located = (ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    stats = located.groupBy("_part", *keys).agg(F.count("*").alias("_size"), F.min("_pos").alias("_first"))
    offsets = stats.withColumn(
        "_offset", F.sum("_size").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_size"))
    offsets = bounded_broadcast(offsets.drop("_size"), max_rows=_KEY_SET_ROWS)
    numbered = located.join(offsets, ["_part", *keys], "inner")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1).drop(
        "_part", "_pos", "_mid", "_offset", "_first")


def row_number_by_key(df: DataFrame, keys: list[str], order: list[Column], name: str = "_n",
                      hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``row_number()`` per key, safe for hot keys.

    Ordinary keys use a window.  Keys with more than ``hot_rows`` rows (found
    with a partial aggregate and joined back by broadcast) are range
    partitioned on key and order, so one key can span many tasks; local
    positions plus per-partition offsets give the same numbers a window would.
    """
    from .dims import _row_count, bounded_broadcast
    counts = df.groupBy(*keys).agg(F.count("*").alias("_cnt"))
    hot_keys = counts.filter(F.col("_cnt") > hot_rows).select(*keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    if _row_count(hot_keys) == 0:
        return df.withColumn(name, F.row_number().over(window))
    hot = bounded_broadcast(hot_keys, max_rows=_KEY_SET_ROWS)
    cold = df.join(hot, keys, "left_anti")
    numbered = cold.withColumn(name, F.row_number().over(window))
    heavy = df.join(hot, keys, "left_semi")
    return numbered.unionByName(_ranked_hot_rows(heavy, keys, order, name))


TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, spread_col: str,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group (unique ranks), without one task sorting a whole group.

    Ranks are first taken within hash buckets of ``spread_col``; only the best
    ``k`` of each bucket take part in the final per-group ranking.
    """
    bucket = F.pmod(F.hash(spread_col), F.lit(TOP_K_BUCKETS))
    local = (df.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_b", "_r"))
    ranked = local.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.filter(F.col(name) <= k)
