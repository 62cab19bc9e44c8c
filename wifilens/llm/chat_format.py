"""Chats as training text with a loss mask, checked by reading the text back.

A turn is ``<|turn ROLE|>``, a line break, its text, ``<|end|>`` and a line break.
A parser reads the rendered text back.  Where the turns that come back differ from
the source, the content holds something that looks like a mark; such a conversation is
rendered with a backslash inside each ``<|`` and ``|>`` of its content, which
the parser takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\|\\(\\*)>", r"|$1>"), r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|turn "), role, F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(TURN_END))), "")


def _pieces(rendered: Column) -> Column:
    """Role and text of each turn as they stand in the rendered text."""
    turns = F.filter(F.split(rendered, r"<\|end\|>\n", -1), lambda t: t != "")
    head = lambda t: F.substring_index(t, "|>\n", 1)
    return F.transform(turns, lambda t: F.struct(
        F.substring(head(t), 8, 2147483647).alias("role"),
        F.substring(t, F.length(head(t)) + 4, F.lit(2147483647)).alias("text")))


def parse_turns(rendered: Column) -> Column:
    """The turns of a rendered chat, an array of role and text."""
    return F.transform(_pieces(rendered), lambda t: F.struct(_unescape(t["role"]).alias("role"),
                                                             _unescape(t["text"]).alias("text")))


def format_chats(chats: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``exact``.

    ``loss_spans`` are the code points of assistant texts in ``formatted``, ends exclusive;
    ``exact`` says that the parsed text equals the source.  Null roles and texts are empty.  Rows that share
    a turn number are ordered by role and text, and repeated rows stay repeated; rows without an id are one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    turns = (chats.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))
    guarded = F.transform("turns", lambda t: F.struct(_escape(t["role"]).alias("role"), _escape(t["text"]).alias("text")))
    plain = turns.withColumn("formatted", _render(F.col("turns")))
    mended = plain.withColumn("formatted", F.when(parse_turns(F.col("formatted")) == F.col("turns"), F.col("formatted"))
                              .otherwise(_render(guarded)))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(_header(t["role"]))
        end = start + F.length(t["text"])
        spans = F.when(t["role"] == TRAINED_ROLE, F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"))))).otherwise(done["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    return mended.select("conv_id", "formatted",
                         F.aggregate(_pieces(F.col("formatted")), zero, step, lambda done: done["spans"]).alias("loss_spans"),
                         (parse_turns(F.col("formatted")) == F.col("turns")).alias("exact"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation, read back from its formatted text, as counts and digests."""
    turns = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform("loss_spans", lambda s: _unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return (format_chats(chats).withColumn("_turns", turns).withColumn("_loss", loss)
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "exact"))
