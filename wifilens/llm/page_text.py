"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  A page's tree is aligned with those of several other
pages of its host: texts that most of them repeat at the same place belong to the template, and the
element that holds what varies is the slot for content.  Menus, forms and the like go in any case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import store, table
from wifilens.llm.page_tree import Node, align, content_slot, heading_texts, leaves, parse_page

SAMPLES = 3         # other pages that a page is aligned with


def _repeats(tree: Node, others: list[Node]) -> list[set[int]]:
    """For each other page the texts that it repeats in place.

    A page that repeats everything is a copy, says nothing about the template and is left out.
    """
    every = leaves(tree)
    found = [{id(leaf) for leaf in align(tree, other)[1]} for other in others]
    return [same for same in found if not all(leaf.around or id(leaf) in same for leaf in every)]


def _most(found: list[set[int]]) -> set[int]:
    """What more than half of the sets hold."""
    return {leaf for leaf, count in Counter(chain.from_iterable(found)).items() if 2 * count > len(found)}


def main_text(page: str, others: list[Node]) -> str:
    """Blocks of the article, parted by an empty line; ``others`` are the trees of other pages of the host.

    The part of the tree where most pages differ is the slot for content.  Inside it, texts go that all of at least
    ``SAMPLES`` pages with articles of their own repeat, apart from headings.  Fewer pages can't tell a notice from a sentence
    that articles share: then all of the slot stays, and on a page without a slot what stands between two texts that vary.  A
    name such as "related" or "search" on a section of the article only excludes it if the other pages repeat all of it.
    """
    tree = parse_page(page)
    repeats = _repeats(tree, others)
    same = _most(repeats)
    sections = {id(leaf.named) for leaf in leaves(tree) if same and leaf.named and leaf.article and id(leaf) not in same}
    slot = content_slot(tree, same)
    inside = slot.tag not in ("html", "body")
    texts = [leaf for leaf in leaves(slot) if not leaf.around or id(leaf.named) in sections]
    total = sum(len(leaf.text) for leaf in texts)
    # Near copies of the article repeat most of it.
    apart = [found for found in repeats if 2 * sum(len(leaf.text) for leaf in texts if id(leaf) in found) < total]
    if len(apart) >= SAMPLES:
        gone = set.intersection(*apart) - (heading_texts(slot) if inside else set())
    else:
        fixed = [True, *(id(leaf) in same for leaf in texts), True]
        gone = {id(leaf) for i, leaf in enumerate(texts, 1) if not inside and fixed[i] and (fixed[i - 1] or fixed[i + 1])}
    return "\n\n".join(leaf.text for leaf in texts if id(leaf) not in gone)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree_of = lru_cache(maxsize=4 * SAMPLES)(parse_page)
    for batch in batches:
        texts = []
        for page, others in zip(batch.column("html"), batch.column("others")):
            texts.append(main_text(page.as_py() or "", [tree_of(other) for other in others.as_py() or ()]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url`` and the main ``text``, empty if there is none.

    Each page is aligned with up to ``SAMPLES`` other pages of its host that hashes pick, never with itself; a host's only page
    and those without an address are judged by their elements alone.  A null page is empty.  Time grows with a page's
    length, and pages of any length are read whole.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    picks = [F.min(F.struct(F.xxhash64("html", F.lit(i)), "html")).alias(f"pick_{i}") for i in range(SAMPLES + 1)]
    # Stored, so that the join below has a shuffle of its own, in which Spark can split a host with many pages.
    samples = store(rows.where("host <> '' and html is not null").groupBy("host").agg(*picks)
                    .select("host", F.array_distinct(F.array(*[f"pick_{i}.html" for i in range(SAMPLES + 1)])).alias("samples")), "page-samples")
    others = F.slice(F.filter("samples", lambda other: other != F.col("html")), 1, SAMPLES)
    kinds = ", ".join(f"{name} {pages.schema[c].dataType.simpleString()}" for name, c in (("page_id", id_col), ("url", url_col)))
    return (rows.join(samples, "host", "left").select("page_id", "url", "html", others.alias("others"))
            .mapInArrow(_extract, f"{kinds}, text string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_pages(table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
