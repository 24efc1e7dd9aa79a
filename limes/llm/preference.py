"""Preference pairs for chat training: shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "\n<|end|>\n"
TRAINED_ROLE = "assistant"


def _turns(turns: DataFrame, side: str) -> DataFrame:
    """One row for each conversation, its turns in order as an array."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias(side))


def _rendered(turn: Column) -> Column:
    head, tail = TURN_START.split("{role}")
    return F.concat(F.lit(head), turn.role, F.lit(tail), turn.text, F.lit(TURN_END))


def _completion(turns: Column) -> Column:
    """The turns as segments; only those of the trained role count in the loss."""
    return F.transform(turns, lambda t: F.struct(_rendered(t).alias("text"), (t.role == TRAINED_ROLE).alias("trained")))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(conv_id, shared_turns, prompt, chosen, rejected)`` for each conversation on both sides.

    Both inputs hold ``(conv_id, turn, role, text)``. The longest run of equal
    turns (role and text) from the start is rendered once as ``prompt``. What
    follows on each side is a list of segments ``(text, trained)``, where
    ``trained`` is true for the turns that the loss may use. Equal
    conversations give two empty completions; one side may be a prefix of the
    other. A null role reads as user, a null text as empty; repeated turn
    numbers sort by role and text; a conversation on one side only, or without
    an id, gives no pair. A conversation becomes one row, as trainers read it.
    """
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    same = F.zip_with(F.transform("good", lambda t: F.struct(t.role, t.text)),
                      F.transform("bad", lambda t: F.struct(t.role, t.text)), lambda a, b: a.eqNullSafe(b))
    first_change = F.array_position(same, F.lit(False))
    shared = F.when(first_change > 0, first_change - 1).otherwise(F.size("good")).cast("int")
    rest = lambda side: _completion(F.slice(side, F.col("shared_turns") + 1, F.size(side)))
    return pairs.withColumn("shared_turns", shared).select(
        "conv_id", "shared_turns",
        F.array_join(F.transform(F.slice("good", F.lit(1), F.col("shared_turns")), _rendered), "").alias("prompt"),
        rest("good").alias("chosen"), rest("bad").alias("rejected"))
