"""Jobs and reports over typed n-gram count rows (``ngram_counts``).

The typed rows carry a ``corpus`` column; the per-corpus jobs estimate each
corpus on its own (its own N and class table) in one pass, keyed by corpus,
instead of one job per corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators import estimate as E
from heldout.operators import ranking as RK
from heldout.operators import records as R
from heldout.operators import trends
from heldout.plans import estimation as J
from heldout.plans.workspace import broadcast_if_small, shared_root
from heldout.sources.tables import read_table

# A corpus whose estimate is below this many contexts is counted exactly.
EXACT_BELOW = 1_000


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ngram_counts")


def deleted_estimation_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus's own deleted-estimation model, sorted by corpus and model order.

    Rows with a NULL match_count that pass the filters are quarantined; the
    sorted model of every corpus is written as text in its own folder.
    """
    return J.run_counts_job(spark, _rows(spark, folder), per_corpus=True).sorted()


def hebrew_deleted_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """The model of trigrams that begin with a Hebrew letter, all corpora pooled."""
    run = J.run_counts_job(spark, _rows(spark, folder), script="hebrew", per_corpus=False,
                           job="estimation-hebrew")
    return run.sorted()


def next_words_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The five most probable next words of every context, per corpus."""
    records = R.count_records(R.kept_count_rows(_rows(spark, folder)))
    run = J.build_model(spark, E.fold_counts(E.assign_fold(records), ["corpus"]), by=["corpus"])
    return RK.top_k_next_words(run.model, 5, by=["corpus"])


def class_table_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """r with Nr and Tr, per corpus."""
    records = R.count_records(R.kept_count_rows(_rows(spark, folder)))
    counts = E.fold_counts(E.assign_fold(records), ["corpus"])
    return E.frequency_class_table(counts, ["corpus"])


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus: rows, repeats, missing counts, kept records, N, trigrams, year range.

    One aggregation over the raw rows and one over the distinct rows; the
    distinct trigram count is a distinct aggregate in the same pass, so the
    row-level shuffles are the distinct itself and the trigram distinct.
    """
    rows = _rows(spark, folder)
    raw = rows.groupBy("corpus").agg(F.count(F.lit(1)).alias("rows"),
                                     F.min("year").alias("min_year"),
                                     F.max("year").alias("max_year"))
    kept = R.kept_ngram("ngram") & F.col("match_count").isNotNull()
    parts = R.C.trigram_parts("ngram")
    per = (rows.dropDuplicates()
           .select("corpus", "match_count", kept.alias("kept"),
                   F.when(kept, F.struct(*(F.get(parts, i).alias(f"w{i + 1}") for i in range(3))))
                   .alias("trigram"))
           .groupBy("corpus").agg(
               F.count(F.lit(1)).alias("distinct_rows"),
               F.count(F.when(F.col("match_count").isNull(), 1)).alias("null_counts"),
               F.count(F.when(F.col("kept"), 1)).alias("kept_records"),
               F.coalesce(F.sum(F.when(F.col("kept"), F.col("match_count"))), F.lit(0))
                .cast("bigint").alias("n"),
               F.count_distinct("trigram").alias("trigrams")))
    out = raw.join(per, "corpus")
    return out.select("corpus", "rows", "distinct_rows", "null_counts", "kept_records", "n",
                      F.col("trigrams").cast("bigint"), "min_year", "max_year")


def approx_distinct_contexts_by_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct (w1, w2) of kept records per corpus; small corpora exactly.

    A HyperLogLog++ sketch per corpus (relative standard deviation 0.5%) is
    merged across tasks, so only one sketch per task and corpus is shuffled.
    Corpora estimated under about 1,000 contexts are then counted exactly over
    their rows alone (a semi join with a list of at most a few corpus names).
    """
    # Repeated rows don't change a number of distinct contexts.
    records = R.count_records(R.kept_count_rows(_rows(spark, folder), dedup=False))
    approx = records.groupBy("corpus").agg(
        F.approx_count_distinct(F.concat_ws("\u0000", "w1", "w2"), 0.005).alias("estimate"))
    shared_root(spark)  # makes sure the session has a checkpoint folder
    approx_m = approx.checkpoint(eager=True)
    small = approx_m.where(F.col("estimate") < int(EXACT_BELOW * 1.1)).select("corpus")
    exact = (records.join(broadcast_if_small(small), "corpus", "left_semi")
             .select("corpus", "w1", "w2").distinct()
             .groupBy("corpus").agg(F.count(F.lit(1)).alias("exact")))
    out = approx_m.join(exact, "corpus", "left")
    return out.select("corpus",
                      F.when(F.col("exact").isNotNull() & (F.col("exact") < EXACT_BELOW),
                             F.col("exact")).otherwise(F.col("estimate"))
                      .cast("double").alias("contexts"))


def usage_change_years(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus and kept trigram, the year in which its use changed most against the whole corpus."""
    rows = R.kept_count_rows(_rows(spark, folder))
    return trends.change_years(rows.where(F.col("year").isNotNull() & (F.col("occurrences") > 0)))
