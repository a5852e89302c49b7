"""Format conversations as training text with a loss mask, and read them back.

A run of turns by one role becomes `<turn>ROLE<says>TEXT<next>TEXT</turn>`.
Where a role or text contains one of these marks itself, a backslash after its `<`
keeps it apart; marks already written that way get one more, so reading removes exactly
what formatting added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = r"(turn>|says>|next>|/turn>)"
TURN = "struct<role:string,text:string>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + MARK, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + MARK, "<$1$2")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per `conv_id`: `formatted` and `loss_spans` (start and length in code points).

    `turns` has `conv_id`, `turn`, `role` and `text`.  The collected turns are sorted by number,
    those without one last, ties by role and text.  A null role or text is empty; a repeated
    row is a turn of its own; rows without a `conv_id` form one conversation.  The spans cover
    the texts of the role `learn_from` and nothing between them.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        first = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        last = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != t["role"])
        head = F.when(first, F.concat(F.lit("<turn>"), escape(t["role"]), F.lit("<says>"))).otherwise("<next>")
        return F.struct(head.alias("head"), escape(t["text"]).alias("text"), F.when(last, "</turn>").otherwise("").alias("tail"),
                        (t["role"] == learn_from).alias("learn"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.char_length(p["head"])
        length = F.char_length(p["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + F.char_length(p["tail"])).alias("at"),
                        F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (grouped.select("conv_id", F.transform("turns", piece).alias("pieces"))
            .select("conv_id",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
                    F.aggregate("pieces", begin, add, lambda state: state["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, as an array of `role` and `text`."""
    def turns(run: Column) -> Column:
        role = unescape(F.substring_index(run, "<says>", 1))
        said = F.substring(run, F.instr(run, "<says>") + F.lit(len("<says>")), F.char_length(run))
        return F.transform(F.split(said, "<next>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    runs = F.filter(F.split(formatted, "</turn>", -1), lambda run: run != "")
    return F.flatten(F.transform(runs, lambda run: turns(F.substring(run, len("<turn>") + 1, F.char_length(run)))))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check values of formatted conversations, all taken from the formatted text."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
