"""Near-duplicate documents: circulant MinHash finds candidates, whole shingle sets decide.

Documents with equal sets form one class, and only classes are compared.  In each
band bucket every class is first compared with the smallest one, which links most
copies without listing pairs.  What is still apart then but shares a bucket is compared
block by block, and only links that join something new leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import store, table
from wifilens.llm.graph import block_pairs, components
from wifilens.llm.minhash import BANDS, ROWS, band_matches, coordinates, set_prints
from wifilens.llm.shingles import shingle_sets

SIMILAR = 75            # per cent of the union that two sets share at least
_AGREE = 0.52           # share of equal coordinates; a pair at 0.75 has less once in ten million times
_GROUP_SHINGLES = 500_000
_BLOCK = 1024


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, coords = [], [], []
        for items in shingle_sets(batch.column(2)):
            sizes.append(len(items))
            prints.append(set_prints(items))
            coords.append(coordinates(items).tobytes() if len(items) else b"")
        a, b = zip(*prints) if prints else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
             pa.array(b, pa.int64()), pa.array(coords, pa.binary())],
            ["row_id", "digest", "n_shingles", "node", "check", "coords"])


def _confirm(group: pa.Table) -> pa.Table:
    """Links between a leader's set and those dealt to it."""
    group = group.sort_by("role").combine_chunks()
    sets = shingle_sets(group.column("text").combine_chunks())
    leader, linked = next(sets), []
    for node, items in zip(group.column("node").to_pylist()[1:], sets):
        shared = len(np.intersect1d(leader, items, assume_unique=True))
        if 100 * shared >= SIMILAR * (len(leader) + len(items) - shared):
            linked.append(node)
    return pa.table({"a": pa.array([group.column("leader")[0].as_py()] * len(linked), pa.int64()),
                     "b": pa.array(linked, pa.int64())})


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs ``leader``, ``node`` those whose whole sets are similar, as links ``a``, ``b``.

    A leader's partners are dealt to parts of bounded size, and its text goes to each part.
    """
    sizes = classes.select("node", "n_shingles", "row_id", "digest")
    members = pairs.join(sizes, "node")
    parts = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / _GROUP_SHINGLES).cast("int").alias("parts"))
    dealt = (members.join(parts, "leader")
             .select("leader", "node", "row_id", "digest", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"),
                     F.lit(1).alias("role")))
    heads = (parts.join(sizes, F.col("leader") == F.col("node"))
             .select("leader", "node", "row_id", "digest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.lit(0).alias("role")))
    roles = (dealt.unionByName(heads).groupBy("row_id", "digest", "node")
             .agg(F.collect_list(F.struct("leader", "part", "role")).alias("roles")))
    return (texts.join(roles, ["row_id", "digest"]).select("node", "text", F.inline("roles"))
            .groupBy("leader", "part").applyInArrow(_confirm, "a long, b long"))


def _link_rest(group: pa.Table) -> pa.Table:
    """Links between different components among one bucket's classes.

    Each pair is looked at in the first band that it shares, if its signatures agree well.  Pairs that earlier links
    already join are skipped, so there are fewer links than classes however large the bucket is.
    """
    nodes, roots = group.column("node").to_pylist(), group.column("root").to_pylist()
    band = group.column("band")[0].as_py()
    left, right, block = (group.column(c).to_numpy() for c in ("left", "right", "block"))
    signs = np.frombuffer(b"".join(group.column("coords").to_pylist()), np.uint16).reshape(len(nodes), BANDS * ROWS)
    labels = np.unique(np.array(roots), return_inverse=True)[1]
    joined = list(range(len(nodes)))

    def root(label: int) -> int:
        while joined[label] != label:
            joined[label] = label = joined[joined[label]]
        return label

    sets: list[frozenset[int]] = []
    theirs, a, b = np.flatnonzero(block == right), [], []
    for i in np.flatnonzero(block == left):
        others = theirs[theirs > i] if left[0] == right[0] else theirs
        others = others[labels[others] != labels[i]]
        same = signs[others] == signs[i]
        for j in others[(same.mean(axis=1) >= _AGREE) & (band_matches(same).argmax(axis=1) == band)]:
            x, y = root(int(labels[i])), root(int(labels[j]))
            if x == y:
                continue
            sets = sets or [frozenset(s.tolist()) for s in shingle_sets(group.column("text").combine_chunks())]
            shared = len(sets[i] & sets[j])
            if 100 * shared >= SIMILAR * (len(sets[i]) + len(sets[j]) - shared):
                joined[y] = x
                a.append(nodes[i])
                b.append(nodes[j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _rest_links(members: DataFrame, links: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between classes that share a bucket but that ``links`` leave apart."""
    labelled = store(members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "buckets")
    apart = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    dealt = block_pairs(labelled.join(apart, "bucket", "left_semi"), "bucket", "node", _BLOCK)
    roles = (dealt.groupBy("node", "root").agg(F.collect_list(F.struct("bucket", "band", "block", "left", "right")).alias("roles"))
             .join(classes.select("node", "row_id", "digest", "coords"), "node"))
    return (texts.join(roles, ["row_id", "digest"]).select("node", "root", "coords", "text", F.inline("roles"))
            .groupBy("bucket", "left", "right").applyInArrow(_link_rest, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents that share 75 % of their five-word shingles are linked; a component's id is its smallest
    document id, and that document is kept.  A null text or one without words has no shingles and is
    linked with nothing.  Rows without an id can belong to a component but not name it; rows that
    repeat an id are kept or dropped together.  Classes are told apart by 64 bits.
    """
    digest = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("row_id"), digest.alias("digest"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    signed = store(texts.mapInArrow(_sign, f"row_id {kind}, digest long, n_shingles long, node long, check long, coords binary"),
                   "signatures")
    first = F.min(F.struct("row_id", "digest", "coords")).alias("first")
    classes = store(signed.where("n_shingles > 0 and row_id is not null").groupBy("node", "check", "n_shingles").agg(first)
                    .select("node", "n_shingles", "first.*"), "classes")

    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda j: F.struct(
        j.alias("band"), F.xxhash64(j, F.substring("coords", j * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("bucket"))))
    members = classes.select("node", bands.alias("b")).select("node", "b.*")
    shared = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("leader")).where("n > 1")
              .select("bucket", "leader"))
    members = store(members.join(shared, "bucket"), "buckets")

    stars = store(members.where("node <> leader").select("leader", "node").distinct(), "stars")
    links = store(_confirmed(stars, classes, texts), "links")
    more = store(_rest_links(members, links, classes, texts), "links")
    roots = components(links.unionByName(more))

    named = classes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "row_id")
    names = named.groupBy("root").agg(F.min("row_id").alias("component_id"))
    groups = named.join(names, "root").select("node", "component_id")
    found = signed.join(groups, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "row_id")).otherwise(F.col("row_id"))
    return found.select("row_id", "digest", "n_shingles", component.alias("component_id"),
                        F.col("row_id").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document stays."""
    return (near_duplicates(table(spark, sf_dir, "documents"))
            .select(F.col("row_id").alias("doc_id"), "n_shingles", "component_id", "kept"))
