"""Queries over a model: top-k next words, context lookups, request answers, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.plans.workspace import broadcast_if_small, materialize, scratch_folder

CONTEXT = ["w1", "w2"]


def rank_in_context(model: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``rank`` (from 1): probability descending, then w3 ascending, per context."""
    w = (Window.partitionBy(*(by or []), *CONTEXT)
         .orderBy(F.col("probability").desc(), F.col("w3")))
    return model.withColumn("rank", F.row_number().over(w))


def top_k_next_words(model: DataFrame, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """The k most probable next words of every context: (by...,) w1, w2, rank, w3, probability.

    With a literal k, Spark keeps only the best k rows of each context in
    every task before the shuffle (a group limit), so a context with millions
    of continuations sends at most k rows per task.
    """
    ranked = rank_in_context(model, by).where(F.col("rank") <= F.lit(int(k)))
    return ranked.select(*(by or []), *CONTEXT, "rank", "w3", "probability")


def rank_all_next_words(model: DataFrame) -> DataFrame:
    """Every row of a model with its rank in its context, however large the context.

    The whole model is sorted over the cluster, and a rank is a row's distance
    from the first row of its context. The sorted rows are written before they
    meet the first places, so adaptive execution can split a large context.
    """
    folder = scratch_folder(model.sparkSession, "ranks")
    order = [*CONTEXT, F.col("probability").desc(), "w3"]
    placed = with_position(model.select(*CONTEXT, "w3", "probability").orderBy(*order), f"{folder}/rows")
    starts = materialize(placed.groupBy(*CONTEXT).agg(F.min("position").alias("first")), f"{folder}/starts")
    return placed.join(broadcast_if_small(starts), CONTEXT).select(
        *CONTEXT, "w3", "probability", (F.col("position") - F.col("first") + 1).cast("int").alias("rank"))


def clean_requests(pairs: DataFrame) -> DataFrame:
    """One row per request: trimmed words, effective k, validity and arrival lag.

    Retries repeat a request exactly, so any copy stands for it. Columns:
    request_id, w1, w2, k_effective, valid, asked_at, lag_seconds, late.
    """
    one = pairs.dropDuplicates(["request_id"])
    k_eff = F.coalesce(F.col("k"), F.lit(5)).cast("int")
    lag = C.seconds_between("asked_at", "received_at")
    return one.select(
        "request_id", C.trim_blank("w1").alias("w1"), C.trim_blank("w2").alias("w2"),
        k_eff.alias("k_effective"),
        (F.col("w2").isNotNull() & (k_eff > 0)).alias("valid"),
        "asked_at", lag.alias("lag_seconds"), (lag > 3600.0).alias("late"))


def requested_contexts(requests: DataFrame) -> DataFrame:
    """Distinct (w1, w2) of requests that name a full context."""
    return requests.where(F.col("w2").isNotNull()).select(*CONTEXT).distinct()


def lookup_contexts(model: DataFrame, contexts: DataFrame) -> DataFrame:
    """Every model row whose (w1, w2) is one of ``contexts``, once."""
    return model.join(broadcast_if_small(contexts.select(*CONTEXT).distinct()), CONTEXT, "left_semi")


def answer_requests(model: DataFrame, requests: DataFrame) -> DataFrame:
    """The k best next words of each valid request: request_id, rank, w3, probability.

    The rows of the requested contexts are sorted over the whole cluster, and a
    rank is a row's distance from the first row of its context. So no context
    has to fit into one task, however many words or requests it has, and each
    is cut at the largest k asked of it alone. The requests and the ranked rows
    are written before they meet, which lets adaptive execution split a context
    that very many requests ask for.
    """
    folder = scratch_folder(model.sparkSession, "answers")
    asked = materialize(requests.where("valid").select("request_id", *CONTEXT, "k_effective"), f"{folder}/requests")
    rows = lookup_contexts(model, asked).select(*CONTEXT, "w3", "probability")
    placed = with_position(rows.orderBy(*CONTEXT, F.col("probability").desc(), "w3"), f"{folder}/rows")
    most = asked.groupBy(*CONTEXT).agg(F.max("k_effective").alias("most"))
    starts = materialize(placed.groupBy(*CONTEXT).agg(F.min("position").alias("first")).join(most, CONTEXT), f"{folder}/starts")
    rank = (F.col("position") - F.col("first") + 1).cast("int")
    ranked = materialize(placed.join(broadcast_if_small(starts), CONTEXT).withColumn("rank", rank)
                         .where(F.col("rank") <= F.col("most")).select(*CONTEXT, "rank", "w3", "probability"), f"{folder}/ranked")
    return (asked.join(ranked, CONTEXT).where(F.col("rank") <= F.col("k_effective"))
                 .select("request_id", "rank", "w3", "probability"))


def with_position(sorted_df: DataFrame, folder: str) -> DataFrame:
    """Add ``position``, the 0-based place of each row in the order of ``sorted_df``.

    The sorted rows are written once with their task number and in-task
    number; a table with one row per task gives each task's offset. Only that
    table (one row per task, so bounded by the task count) is broadcast; no
    step moves all rows into one task.
    """
    tagged = (sorted_df.withColumn("_pid", F.spark_partition_id())
                       .withColumn("_mid", F.monotonically_increasing_id()))
    t = materialize(tagged, folder)
    sizes = t.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = t.join(F.broadcast(offsets.select("_pid", "_off", "_base")), "_pid")
    cols = [c for c in sorted_df.columns]
    return out.select((F.col("_off") + F.col("_mid") - F.col("_base")).cast("bigint").alias("position"),
                      *cols)
