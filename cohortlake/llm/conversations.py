"""Keeping only the longest snapshot of every logged conversation, rendered as chat text.

Chat logs often store a conversation anew after each turn, so one conversation appears
as many, each a beginning of the next.  A running hash over position, role and text
names every beginning of a conversation; a conversation whose full hash is a shorter
beginning of another one is dropped, and of equal conversations the least id stays.

Turns are ordered by turn number, nulls first, then role and text; exactly repeated
turns of a conversation count once.  Null roles and texts differ from empty ones in the
hash and are rendered as empty.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rowwise import write_once

#: One rendered turn; the arguments are the role and the text.
TURN_FORMAT = "<|%s|>\n%s\n"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) with repeated turns removed and positions from 1."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turn = F.struct("turn", "role", "text")
    return (
        turns.select("conv_id", "turn", "role", "text", F.lag(turn).over(in_order).alias("before"))
        .where(~F.col("before").eqNullSafe(turn))
        .select("conv_id", F.row_number().over(in_order).alias("position"), "role", "text")
    )


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, position, low, high, is_whole): the running hash after every turn of a conversation."""
    in_order = Window.partitionBy("conv_id").orderBy("position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ["position", F.isnull("role"), "role", F.isnull("text"), "text"]
    hashed = turns.select("conv_id", "position", F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))
    return hashed.select(
        "conv_id",
        "position",
        F.bit_xor("a").over(so_far).alias("low"),
        F.bit_xor("b").over(so_far).alias("high"),
        F.lead("position").over(in_order).isNull().alias("is_whole"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no other continues."""
    begun = write_once(beginnings(numbered_turns(turns)), "conversation-beginnings")
    key = ["position", "low", "high"]
    whole = begun.where("is_whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    continued = begun.where("not is_whole").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("position").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """(conv_id, n_turns, n_copies, chat): each conversation to keep, its turns as one text in order."""
    kept = maximal_conversations(turns)
    turn = F.format_string(turn_format, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    chats = (
        numbered_turns(turns)
        .groupBy(F.col("conv_id").alias("chat_id"))
        .agg(F.sort_array(F.collect_list(F.struct("position", turn.alias("shown")))).alias("turns"))
        .select("chat_id", F.array_join(F.col("turns.shown"), "").alias("chat"))
    )
    return kept.join(chats, kept.conv_id.eqNullSafe(chats.chat_id)).select("conv_id", "n_turns", "n_copies", "chat")
