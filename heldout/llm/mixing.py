"""Mix sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). Bisection finds the smallest exponent
that keeps the mix under a target entropy and repeats no source more often
than allowed. The largest source is used once and smaller ones are repeated,
so no document is lost.

Every source is dealt into blocks by a hash of the document ids. Each pass over
a source takes its blocks in a new pseudo-random order, and the last pass stops
at the block where the source's token budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.llm.scratch import Scratch
from heldout.llm.words import column_function, slices
from heldout.plans.workspace import broadcast_if_small

MAX_REPEATS = 1.5
BLOCKS = 1024
_STEPS = 20


def _counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([n for texts in slices(column) for n in texts.per_text(texts.text).tolist()], pa.int64())


def _place() -> list[Column]:
    """The source and block of a document; a null source is a source of its own."""
    return [F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none")).alias("mix_source"),
            F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(BLOCKS)).alias("mix_block")]


def exponent(totals: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None) -> float:
    """The smallest exponent within the limits, for sources with these ``tokens``; 1 if only that will do.

    ``max_entropy`` is in bits. Each step is one aggregation over the sources.
    """
    largest = totals.agg(F.max("tokens")).first()[0] or 1

    def within(x: float) -> bool:
        w = F.pow(F.col("tokens") / F.lit(float(largest)), F.lit(x))
        r = totals.agg(F.sum(w).alias("all"), F.sum(w * F.log2(w)).alias("log"), F.max(w * largest / F.col("tokens")).alias("repeats")).first()
        if r["all"] is None:
            return True
        entropy = math.log2(r["all"]) - r["log"] / r["all"]
        return r["repeats"] <= max_repeats and (max_entropy is None or entropy <= max_entropy)

    low, high = 0.0, 1.0
    if within(low):
        return low
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mixing_plan(docs: DataFrame, scratch: Scratch, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None) -> DataFrame:
    """When each block of each source is read: mix_source, mix_block, weight, epoch and position.

    ``position`` runs from 0 to 1 over the whole mix; reading in its order keeps
    the weights throughout. A source without any words is read once.
    """
    blocks = scratch.keep(docs.select(*_place(), column_function(_counted, "bigint")("text").alias("tokens"))
                          .groupBy("mix_source", "mix_block").agg(F.sum("tokens").alias("tokens")), "blocks")
    totals = scratch.keep(blocks.groupBy("mix_source").agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("tokens")), "sources")
    power = exponent(totals, max_repeats, max_entropy)
    largest = float(totals.agg(F.max("tokens")).first()[0] or 1)
    raw = F.pow(F.col("tokens") / largest, F.lit(power))
    whole = totals.agg(F.sum(raw)).first()[0] or 1.0
    weights = totals.select("mix_source", F.col("tokens").alias("source_tokens"), (raw / whole).alias("weight"),
                            (raw * largest / F.col("tokens")).alias("repeats"))
    # At most BLOCKS rows of a source and pass share a window.
    order = Window.partitionBy("mix_source", "epoch").orderBy(F.xxhash64("mix_block", "epoch"), "mix_block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passes = (blocks.join(weights, "mix_source")
              .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("repeats") - 1e-6).cast("int"))))
              .withColumn("before", before))
    at = F.col("epoch") - 1 + F.col("before") / F.col("source_tokens")
    middle = at + F.col("tokens") / F.col("source_tokens") / 2
    return scratch.keep(passes.where((F.col("epoch") == 1) | (middle <= F.col("repeats"))).select(
        "mix_source", "mix_block", "weight", "epoch", F.least(at / F.col("repeats"), F.lit(1.0)).alias("position")), "plan")


def mixed_documents(docs: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None) -> DataFrame:
    """Every reading of every document in the mix: doc_id, source, weight, epoch, position.

    Each row of ``docs`` (doc_id, source, text) appears once for each pass that
    reads it, at least once. Null sources form one source, null texts have no words.
    """
    plan = mixing_plan(docs, Scratch(docs.sparkSession), max_repeats, max_entropy)
    return docs.select("doc_id", "source", *_place()).join(broadcast_if_small(plan, 200_000), ["mix_source", "mix_block"]).select(
        "doc_id", "source", "weight", "epoch", "position")


def repeat_to_weights(docs: DataFrame, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mix reads them."""
    plan = mixing_plan(docs.select("doc_id", "source", "text"), Scratch(docs.sparkSession), max_repeats, max_entropy)
    readings = plan.groupBy("mix_source", "mix_block").agg(F.count("*").cast("int").alias("mix_readings"))
    own = [x for x in docs.columns if x not in ("mix_source", "mix_block", "mix_readings")]
    clash = {x: f"{x}_of_document" for x in docs.columns if x not in own}
    placed = docs.withColumnsRenamed(clash).select("*", *_place())
    joined = placed.join(broadcast_if_small(readings, 200_000), ["mix_source", "mix_block"])
    again = joined.withColumn("mix_readings", F.explode(F.sequence(F.lit(1), F.col("mix_readings"))))
    return again.select(*(F.col(clash.get(x, x)).alias(x) for x in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents over their sources."""
    return mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
