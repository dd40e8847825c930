"""Collapse logged snapshots of growing conversations and render the full ones.

Chat services often log a conversation again after every turn, so the log holds
each conversation many times, every copy a prefix of the next.  A rolling hash of
the turns so far identifies each prefix.  A conversation whose whole hash equals
another one's prefix hash adds nothing and is dropped with an anti join.

The turns of a conversation are numbered in parts of ``PART`` turn numbers.
Only hashes and counts of whole parts are combined per conversation, so a
conversation that holds a large share of the log is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.sources.tables import fresh_dir

PART = 256


def _ordered_turns(log: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns with their part, position, and the hashes of all turns up to them."""
    turns = log.select(
        F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.lower(F.trim(F.coalesce(F.col(role).cast("string"), F.lit("unknown")))).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).where(F.col("conv").isNotNull()).distinct()
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(2**62)).cast("long"))

    sizes = turns.groupBy("conv", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier_parts = W.partitionBy("conv").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.select("conv", "part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("offset"))
    in_part = W.partitionBy("conv", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.join(offsets, ["conv", "part"]).withColumn("pos", F.col("offset") + F.row_number().over(in_part))

    # The position is hashed with the turn, so the exclusive or of the turns keeps their order.
    hashed = (placed.withColumn("h1", F.xxhash64("pos", "role", "text"))
              .withColumn("h2", F.xxhash64(F.lit("second"), "text", "pos", "role")))
    whole = hashed.groupBy("conv", "part").agg(F.bit_xor("h1").alias("p1"), F.bit_xor("h2").alias("p2"))
    carried = whole.select("conv", "part", *[
        F.coalesce(F.bit_xor(p).over(earlier_parts), F.lit(0)).alias(p) for p in ("p1", "p2")])
    so_far = in_part.rowsBetween(W.unboundedPreceding, W.currentRow)
    return hashed.join(carried, ["conv", "part"]).select(
        "conv", "part", "pos", "role", "text",
        F.bit_xor("h1").over(so_far).bitwiseXOR(F.col("p1")).alias("prefix1"),
        F.bit_xor("h2").over(so_far).bitwiseXOR(F.col("p2")).alias("prefix2"))


def _rendered(role: Column, text: Column) -> Column:
    # Neither may open or close a turn: markers never go on with a second bar.
    role, text = (F.replace(c, F.lit("<|"), F.lit("<||")) for c in (role, text))
    return F.concat(F.lit("<|start|>"), role, F.lit("\n"), text, F.lit("<|end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Of ordered turns, the conversations that no other one continues: (conv, n_turns).

    Of conversations with equal turns the smallest id stays.
    """
    last = turns.groupBy("conv").agg(F.max(F.struct("pos", "prefix1", "prefix2")).alias("last")).select(
        "conv", F.col("last.pos").alias("n_turns"), F.col("last.prefix1").alias("prefix1"),
        F.col("last.prefix2").alias("prefix2"))
    key = ["n_turns", "prefix1", "prefix2"]
    distinct = last.groupBy(*key).agg(F.min("conv").alias("conv"))
    # A prefix shared by many conversations is reduced to one row before the join.
    continued = (turns.join(last.select("conv", "n_turns"), "conv").where(F.col("pos") < F.col("n_turns"))
                 .select(F.col("pos").alias("n_turns"), "prefix1", "prefix2").distinct())
    return distinct.join(continued, key, "left_anti").select("conv", "n_turns")


def format_conversations(log: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    Returns (conv, part, n_turns, text), named after the ``conv`` column: the turns in
    order, each between start and end markers.  A conversation is one row per ``PART``
    turn numbers, nearly always a single row, whose texts joined in part order are the
    whole.  Turns are ordered by number, then role and text; turns without a number come
    last.  Exact repeats of a turn count once, a null role reads "unknown", a null text is
    empty, rows without a conversation id are left out, and other columns are ignored.

    ``<|`` inside a role or text is written ``<||``, so only markers read ``<|start|>`` or
    ``<|end|>``; replacing it back gives the original.
    """
    # Stored once: finding the maximal conversations reads the hashes alone.
    place = fresh_dir(log.sparkSession, "turns")
    _ordered_turns(log, conv, turn, role, text).write.parquet(place)
    turns = log.sparkSession.read.parquet(place)
    kept = turns.join(maximal_conversations(turns), "conv")
    return kept.groupBy("conv", "part").agg(
        F.first("n_turns").cast("long").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("pos", _rendered(F.col("role"), F.col("text")).alias("s")))).alias("t"),
    ).select(F.col("conv").alias(conv), "part", "n_turns",
             F.array_join(F.transform("t", lambda x: x["s"]), "").alias("text"))
