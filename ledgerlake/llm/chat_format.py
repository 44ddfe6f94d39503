"""Chat formatting that first drops logged snapshots of conversations that went on.

Chat logs often store the whole conversation again after each turn.  A running hash
over the turns names every prefix of a conversation, so a snapshot is found by an
equi-join on hashes, without comparing texts pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>"


def _role() -> Column:
    return F.coalesce(F.lower(F.trim("role")), F.lit("unknown"))


def _content() -> Column:
    """The turn's text; markers inside it are broken up, so that no text can open or close a turn."""
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def turn_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: its place in the conversation and a 128-bit hash of all turns up to it.

    The hash of a prefix is the running xor of its turns' hashes, each taken with the
    turn's place, so the order counts.  Only hashes are shuffled, no text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "content")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = turns.select("conv_id", "turn", F.xxhash64(_role(), _content()).alias("content"), F.hash(_content(), _role()).alias("check"))
    return hashed.withColumn("place", F.row_number().over(order)).select(
        "conv_id",
        "place",
        F.bit_xor(F.xxhash64("place", "content", "check")).over(upto).alias("h1"),
        F.bit_xor(F.xxhash64("check", "content", "place")).over(upto).alias("h2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no prefix of a longer one: conv_id, n_turns and copies.

    Of equal conversations the one with the smallest conv_id stays; ``copies`` counts them.
    """
    prefixes = turn_prefix_hashes(turns)
    whole = (
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct("place", "h1", "h2")).alias("last"))
        .groupBy("last.place", "last.h1", "last.h2")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    )
    last = F.max("place").over(Window.partitionBy("conv_id"))
    inner = prefixes.withColumn("n_turns", last).filter("place < n_turns").select("place", "h1", "h2").distinct()
    return whole.join(inner, ["place", "h1", "h2"], "left_anti").select("conv_id", F.col("place").alias("n_turns"), "copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation as one training text.

    Turns follow their number, null numbers last; a null role reads ``unknown`` and a null
    text is empty.  Returns conv_id, n_turns, copies and text; no turns give no rows.
    A rendered conversation is one string, so its turns fit in a row by definition.
    """
    rendered = F.concat(F.lit(TURN_OPEN), _role(), F.lit("\n"), _content(), F.lit(TURN_CLOSE + "\n"))
    lines = turns.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("last"), "turn", F.xxhash64(_role(), _content()).alias("tie"), rendered.alias("line")).alias("row"),
    )
    return (
        lines.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("row")), lambda x: x["line"]), "").alias("text"))
    )
