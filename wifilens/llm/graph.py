"""Groups of linked rows, and pairs within large groups dealt out in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifilens.llm.common import store


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of the links ``a``, ``b`` (longs).

    Each round takes the smallest root of the neighbours and then the root's own root, so that long
    chains shorten quickly; rounds end when nothing changes.  Only pre-aggregated rows meet in a hot node.
    """
    both = store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                 "links")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near")))
        jump = labels.select(F.col("node").alias("via"), F.col("root").alias("far"))
        step = (labels.join(near, F.col("node") == F.col("a"))
                .withColumn("best", F.least("root", "near"))
                .join(jump, F.col("best") == F.col("via"))
                .select("node", F.least("best", "far").alias("root"), F.col("root").alias("before")))
        found = store(step, "labels")
        labels = found.select("node", "root")
        if found.where("root <> before").isEmpty():
            return labels


def block_pairs(rows: DataFrame, key: str, node: str, size: int) -> DataFrame:
    """Deals the rows of each key so that every two of them meet in one group ``key``, ``left``, ``right``.

    A key of up to ``size`` rows is one group.  A larger one is cut into blocks by a hash of the node,
    and each pair of blocks is a group: ``block`` says which of the two a row belongs to.
    """
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"))
    return (rows.join(counts, F.col(key) == F.col("_key"))
            .withColumn("block", F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("left", F.least("block", "_other")).withColumn("right", F.greatest("block", "_other"))
            .drop("_key", "_blocks", "_other"))
