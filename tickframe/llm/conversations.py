"""Chat transcripts from logs that hold growing snapshots of conversations.

A chat service logs the whole conversation at every request, so most logged
conversations are the beginning of a longer one.  A running sum of turn hashes
identifies every beginning; a conversation whose hash is a proper beginning of
another is dropped with an anti-join, equal ones are kept once, and what is left
is rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SUMS = ["sum0", "sum1", "sum2", "sum3"]


def _turn_hash(seed: str) -> Column:
    parts = [F.col("turn"), F.col("role"), F.col("text")]
    return F.xxhash64(F.lit(seed), *parts, *[part.isNull() for part in parts])


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, ``turns`` (in it),
    ``all_turns`` (of the conversation) and a 128-bit hash in four sums.

    The hash of a turn covers its number, role and text.  It is summed in pieces
    of 32 bits, which cannot overflow."""
    low = F.lit((1 << 32) - 1)
    slim = turns.select("conv_id", "turn", _turn_hash("a").alias("a"), _turn_hash("b").alias("b")).distinct()
    pieces = [F.col("a").bitwiseAND(low), F.shiftrightunsigned("a", 32), F.col("b").bitwiseAND(low), F.shiftrightunsigned("b", 32)]
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("turn")  # includes all rows of the same turn
    return slim.select(
        "conv_id",
        F.count("*").over(so_far).alias("turns"),
        F.count("*").over(whole).alias("all_turns"),
        *[F.sum(piece).over(so_far).alias(name) for name, piece in zip(_SUMS, pieces, strict=True)],
    ).distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``times_logged`` of conversations that begin no longer one.

    Of equal conversations the smallest id stays and counts them."""
    beginnings = prefix_hashes(turns)
    key = ["turns", *_SUMS]
    complete = (
        beginnings.where(F.col("turns") == F.col("all_turns"))
        .groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("times_logged"))
    )
    proper = beginnings.where(F.col("turns") < F.col("all_turns")).select(*key).distinct()
    return complete.join(proper, key, "left_anti").select("conv_id", "times_logged")


def rendered_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``,
    ``times_logged`` and ``chat``, its turns in order between turn marks.

    Repeated rows count once.  Rows of one turn with different texts are all
    rendered, by role and text; null turn numbers come first, a null role is
    rendered as empty, and so is a null text.  Rows without a conversation id
    belong to no conversation and are left out.  Other columns are ignored.
    """
    chosen = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"),
        F.col(role_column).alias("role"), F.col(text_column).alias("text"),
    )

    def render(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))

    return (
        chosen.join(maximal_conversations(chosen), "conv_id")
        .groupBy("conv_id", "times_logged").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("log"))
        .select(
            "conv_id", F.size("log").cast("long").alias("n_turns"), "times_logged",
            F.array_join(F.transform("log", render), "").alias("chat"),
        )
    )
