"""Logged conversations as chat training text, without logs that a longer one continues.

Chat services log a conversation anew after each turn, so most logs are beginnings of later
ones. A running hash over turns gives every beginning a short name; logs whose full name is
another log's beginning go, and of equal logs the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = 256  # turns rendered into one row at most, counted by turn number


def _prefixes(turns: DataFrame) -> DataFrame:
    """Adds ``prefix``: the combined hash of all turns up to this one. Sums over blocks of
    turns come first, so that even one endless conversation is spread over tasks."""
    names = [F.xxhash64(F.lit(seed), "turn", "role", "text") for seed in (1, 2)]
    turns = turns.withColumn("h1", names[0]).withColumn("h2", names[1])
    before = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conversation", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    blocks = blocks.select("conversation", "block", *(F.coalesce(F.bit_xor(b).over(before), F.lit(0)).alias(b) for b in ("b1", "b2")))
    within = Window.partitionBy("conversation", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    name = F.struct(*(F.bit_xor(h).over(within).bitwiseXOR(F.col(b)).alias(h) for h, b in (("h1", "b1"), ("h2", "b2"))))
    return turns.join(blocks, ["conversation", "block"]).select("conversation", "turn", name.alias("prefix"))


def whole_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """``conversation, part, n_turns, text``: the maximal conversations in chat markup.

    Each turn reads ``<|im_start|>role``, its text on new lines, then ``<|im_end|>``. A
    conversation longer than 256 turns spans several parts in order.

    Rows without a conversation or turn number are left out, as their place is unknown, and
    repeated rows count once. Different rows of one turn stay together, sorted by role and
    text. A null role reads ``unknown``, a null text empty. Other columns are ignored.
    """
    turns = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                         F.coalesce(F.col(f"`{role}`"), F.lit("unknown")).alias("role"),
                         F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    turns = turns.where("conversation is not null and turn is not null").distinct().withColumn("block", F.floor(F.col("turn") / PART))
    prefixes = _prefixes(turns)
    whole = prefixes.groupBy("conversation").agg(F.max_by(F.struct("turn", "prefix"), "turn").alias("end")).select("conversation", "end.*")
    first = whole.groupBy("turn", "prefix").agg(F.min("conversation").alias("conversation"))
    inner = (prefixes.join(whole.select("conversation", F.col("turn").alias("last")), "conversation")
             .where("turn < last").select("turn", "prefix").distinct())
    kept = first.join(inner, ["turn", "prefix"], "left_anti").select("conversation")
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>"))
    return (turns.join(kept, "conversation", "left_semi").groupBy("conversation", F.col("block").alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("turns"))
            .select("conversation", "part", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.col("turns.line"), "\n").alias("text")))
