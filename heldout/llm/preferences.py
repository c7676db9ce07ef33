"""Format preference pairs: one prompt, and a chosen and a rejected completion.

The prompt is the longest run of turns that both conversations begin with,
rendered once. What follows in each is its completion, with the spans of
assistant text that a model should learn from; everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|", "|>\n", "\n<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(MIDDLE))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(CLOSE))), "")


def _learned(turns: Column) -> Column:
    """Start and length, in characters, of each assistant text in the rendered turns."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start, size = state["at"] + F.length(_header(turn)), F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(CLOSE)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair in ``turns`` (pair_id, side, turn, role, text), side being chosen or rejected.

    Returns pair_id, n_common, prompt, chosen, rejected, chosen_spans and
    rejected_spans. Turns are put in order; exact repeats count once. Null texts
    are empty and null roles ``user``. Equal conversations, and sides that are
    missing, have an empty completion. Rows without a pair_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = {x: F.sort_array(F.collect_set(F.when(F.col("side") == x, turn))).alias(x) for x in ("chosen", "rejected")}
    pairs = turns.where("pair_id is not null").groupBy("pair_id").agg(*side.values())
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))), True)
    common = F.when(differs > 0, differs - 1).otherwise(F.greatest(F.size("chosen"), F.size("rejected"))).cast("int")
    # No turn is common when one conversation is missing.
    pairs = pairs.withColumn("n_common", F.when((F.size("chosen") == 0) | (F.size("rejected") == 0), 0).otherwise(common))
    rest = {x: F.slice(x, F.col("n_common") + 1, F.greatest(F.size(x), F.lit(1))) for x in side}
    return pairs.select("pair_id", "n_common", _rendered(F.slice("chosen", F.lit(1), F.col("n_common"))).alias("prompt"),
                        *(_rendered(rest[x]).alias(x) for x in side), *(_learned(rest[x]).alias(f"{x}_spans") for x in side))
