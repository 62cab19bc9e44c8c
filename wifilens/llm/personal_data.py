"""Personal data in text: fixed forms, and identifiers that known labels lead to.

Emails, IPv4 addresses, card numbers and phone numbers have forms of their own.  Other
identifiers (``customer: 88-1702``) are only known by the label before them.
The fixed forms are the seeds: labels that mostly precede seeds become patterns, the
shapes seen after good patterns become good instances, and both are scored in turn on
the graph of labels and shapes.  Labels that end with a high score then mark the values of good
shape that no fixed form covers.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifilens.llm.common import count_kind, span_list, store, table

BASE_KINDS = ["email", "ip", "card", "phone"]
LABELLED = "labelled"
ROUNDS = 3
MIN_SCORE = 0.8         # a label's share of seeds and good shapes among the values after it
MIN_SEEDS = 3           # seeds that a label must precede
SPANS = "array<struct<kind:string,start:long,end:long>>"

# A match starts where no character of its first run stands before it, or right after the previous match;
# possessive repeats then find the same matches as greedy ones, in time that grows with the text's length.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LABEL = r"(?:(?<![\p{L}_-])|\G)\p{L}[\p{L}_-]*+[\x20]?[:=#][\x20]?"
_VALUE = r"[^\s,;\"'<>]++"


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their place: what stands between them tells where each begins."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    zero = F.struct(F.lit(0).cast("long").alias("at"),
                    F.array().cast("array<struct<value:string,start:long,end:long>>").alias("done"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["done"], F.array(F.struct(
            pair["value"].alias("value"), start.alias("start"), end.alias("end")))).alias("done"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, zero, step, lambda state: state["done"])


def _small_parts(address: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
    return F.forall(F.split(address, r"\."), lambda p: (F.length(part(p)) <= 3)
                    & (F.coalesce(part(p).try_cast("int"), F.lit(256)) <= 255))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """12 to 19 digits whose checksum, every second one doubled from the right, ends in 0."""
    figures = F.split(F.reverse(_digits(value)), "")
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(figures, lambda d, i: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), i))
    total = F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": _small_parts,
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}
# What a text must hold for a kind to occur; most texts are passed over after this quick look.
_NEEDS = {
    "email": lambda t: F.contains(t, F.lit("@")),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]++\."),
    "card": lambda t: t.rlike(r"[0-9](?:[\x20-]?+[0-9]){11}"),
    "phone": lambda t: F.contains(t, F.lit("+")),
}


def _spans_of(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, _PATTERNS[kind]), lambda m: _VALID[kind](m["value"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(_NEEDS[kind](text), spans).otherwise(F.array().cast(SPANS))


def fixed_forms(text: Column) -> Column:
    """Spans of the four fixed forms; those of a kind never overlap."""
    return F.concat(*[_spans_of(text, kind) for kind in BASE_KINDS])


def _labelled_values(text: Column) -> Column:
    """What follows a label such as ``name:``, with the label and the place of the value."""
    parts = F.transform(_matches(text, _LABEL + _VALUE), lambda m: F.struct(
        F.lower(F.regexp_extract(m["value"], r"^[\p{L}_-]+", 0)).alias("label"),
        F.regexp_replace(m["value"], "^" + r"\p{L}[\p{L}_-]*+[\x20]?[:=#][\x20]?", "").alias("value"),
        m["end"].alias("end")))
    return F.when(text.rlike("[:=#]"), F.filter(parts, lambda p: p["value"].rlike("[0-9]"))).otherwise(
        F.array().cast("array<struct<label:string,value:string,end:long>>"))


def _shape(value: Column) -> Column:
    """Runs of digits as 9, of letters as a: values of one make have one shape."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]+", "9")


def _good_labels(values: DataFrame, rounds: int, min_score: float, min_seeds: int) -> DataFrame:
    """Label and shape pairs to trust, from scores passed to and fro over the graph of labels and shapes."""
    edges = store(values.groupBy("label", "shape").agg(F.count("*").alias("n"), F.sum(F.col("seed").cast("long")).alias("seeds")),
                  "label-graph")
    shapes = edges.groupBy("shape").agg((F.sum("seeds") / F.sum("n")).alias("shape_score"))
    for _ in range(rounds):
        known = F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("shape_score")
        labels = (edges.join(shapes, "shape").groupBy("label")
                  .agg((F.sum(known) / F.sum("n")).alias("label_score"), F.sum("seeds").alias("label_seeds")))
        passed = F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("label_score")
        shapes = edges.join(labels, "label").groupBy("shape").agg((F.sum(passed) / F.sum("n")).alias("shape_score"))
    return (edges.join(labels, "label").join(shapes, "shape")
            .where((F.col("label_score") >= min_score) & (F.col("label_seeds") >= min_seeds)
                   & (F.col("shape_score") >= min_score)).select("label", "shape"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS,
                   min_score: float = MIN_SCORE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """One row per input row: ``row_id``, a digest of its text, ``base`` and ``labelled`` spans.

    Spans count code points; ends are exclusive.  A null text is empty and has no spans.
    Rows that repeat an id keep a row each; equal texts under one id have equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = store(docs.select(F.col(id_col).alias("row_id"), F.xxhash64(text).alias("digest"),
                              fixed_forms(text).alias("base"), _labelled_values(text).alias("values")), "personal")
    values = (found.where(F.size("values") > 0).withColumn("v", F.explode("values"))
              .select("row_id", "digest", "base", "v.*")
              .withColumn("start", F.col("end") - F.length("value")).withColumn("shape", _shape(F.col("value")))
              .withColumn("seed", F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))))
    good = _good_labels(values, rounds, min_score, min_seeds)
    new = (values.where(~F.col("seed")).join(good, ["label", "shape"], "left_semi")
           .groupBy(F.col("row_id").alias("n_id"), F.col("digest").alias("n_digest"))
           .agg(F.collect_set(F.struct(F.lit(LABELLED).alias("kind"), "start", "end")).alias("labelled")))
    return (found.join(new, F.col("row_id").eqNullSafe(F.col("n_id")) & (F.col("digest") == F.col("n_digest")), "left")
            .select("row_id", "digest", "base", F.coalesce("labelled", F.array().cast(SPANS)).alias("labelled")))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed forms and the list of all spans."""
    found = personal_spans(table(spark, sf_dir, "documents"))
    return found.select(F.col("row_id").alias("doc_id"),
                        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(span_list(F.col("base"), BASE_KINDS), 256).alias("base_sha256"),
                        span_list(F.concat("base", "labelled"), [*BASE_KINDS, LABELLED]).alias("spans"))
