"""Chat formatting that survives a round trip through its own grammar.

A formatted conversation is a sequence of turns ``<s>role NEWLINE text</s>``.  Texts are
first written as they are and parsed back; where the recovered turns differ from the
source, because a text or role holds control strings, the conversation is written with
them escaped.  Parsing always undoes escapes, so what comes back equals what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Stands for a line break within a role, which would otherwise end the role.
BREAK = "</s+>"


def escape(text: Column) -> Column:
    r"""``</s>`` becomes ``</s\>``; an escape already there gets one more backslash."""
    return F.regexp_replace(text, r"</s([\\+]*)>", r"</s\\$1>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"</s\\([\\+]*)>", r"</s$1>")


def written(turns: Column) -> Column:
    """One string of (role, text) turns, exactly as given."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE))), "")


def _pieces(formatted: Column) -> Column:
    found = F.split(formatted, CLOSE)
    return F.slice(found, 1, F.size(found) - 1)


def _written_role(piece: Column) -> Column:
    return F.substring(F.substring_index(piece, "\n", 1), len(OPEN) + 1, 2**31 - 1)


def _role(piece: Column) -> Column:
    return unescape(F.replace(_written_role(piece), F.lit(BREAK), F.lit("\n")))


def parsed(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, with escapes undone."""
    return F.transform(_pieces(formatted), lambda p: F.struct(
        _role(p).alias("role"),
        unescape(F.substring(p, F.char_length(F.substring_index(p, "\n", 1)) + 2, F.lit(2**31 - 1))).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """(start, length) in code points, from 0, of each text of ``role``: what a model is trained on."""
    def step(state: Column, p: Column) -> Column:
        head = F.char_length(F.substring_index(p, "\n", 1)) + 1
        span = F.struct((state["at"] + head).alias("start"), (F.char_length(p) - head).alias("length"))
        return F.struct((state["at"] + F.char_length(p) + len(CLOSE)).alias("at"),
                        F.when(_role(p) == role, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(_pieces(formatted), start, step, lambda s: s["spans"])


def span_text(formatted: Column, spans: Column) -> Column:
    """All text under ``spans``, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """(conv, formatted, escaped, loss_spans), one row per conversation.

    Turns are ordered by ``turn``, rows of one turn by role and text; null turns come
    first and repeated rows stay.  A null role or text counts as empty.  Rows without a
    conversation key form one conversation.  No rows give no conversations.
    """
    turns = rows.groupBy(F.col(conv).alias("conv")).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")))).alias("turns"))
    turns = turns.select("conv", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    plain = turns.withColumn("plain", written(F.col("turns")))
    safe = F.transform("turns", lambda t: F.struct(
        F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)).alias("role"), escape(t["text"]).alias("text")))
    compared = plain.withColumn("escaped", parsed(F.col("plain")) != F.col("turns"))
    done = compared.select("conv", "escaped", F.when(F.col("escaped"), written(safe)).otherwise(F.col("plain"))
                           .alias("formatted"))
    return done.select(F.col("conv").alias(conv), "formatted", "escaped",
                       loss_spans(F.col("formatted"), trained_role).alias("loss_spans"))


def digests(chats: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, all read back from ``formatted``."""
    read = chats.select(conv, "formatted", parsed(F.col("formatted")).alias("turns"),
                        span_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conv, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
