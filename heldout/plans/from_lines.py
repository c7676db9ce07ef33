"""Jobs and reports over raw 3-gram count lines (``ngram_lines``).

Every function takes a session and the folder that holds the tables, and
returns a DataFrame. Jobs that save stage tables write them under the
session's shared folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.functions.stopwords import DEFAULT_STOPWORDS
from heldout.operators import estimate as E
from heldout.operators import filters as FL
from heldout.operators import interpolation
from heldout.operators import phrases as P
from heldout.operators import ranking as RK
from heldout.operators import records as R
from heldout.operators import spelling, substitutes
from heldout.plans import estimation as J
from heldout.plans.workspace import (broadcast_if_small, materialize, new_run_folder,
                                     scratch_folder)
from heldout.sources.stage_text import model_line, write_model_text
from heldout.sources.tables import TYPED_LINES, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ngram_lines", spark.sparkContext.defaultParallelism)


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return J.line_fold_counts(_lines(spark, folder))


def _model(spark: SparkSession, folder: str) -> DataFrame:
    return J.model_from_lines(spark, _lines(spark, folder)).model


# ---- the estimation job ----------------------------------------------------


def deleted_estimation_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept trigram of the raw lines with its deleted estimate, sorted.

    Runs the whole job: quarantine, fold counts, class table and result text
    are written under a run folder named by the run's start time.
    """
    return J.run_lines_job(spark, _lines(spark, folder)).sorted()


def deleted_estimation_custom_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The estimation job with every extra stop-word list added to the default list."""
    run = J.run_lines_job(spark, _lines(spark, folder),
                          stop_lists=read_table(spark, folder, "stop_lists"),
                          job="estimation-custom-stopwords")
    return run.sorted()


def per_fold_class_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted estimation with each fold's statistics looked up at that fold's own count."""
    return J.per_fold_model(spark, _lines(spark, folder))


def ngram_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines whose count is missing or unreadable, with the reason; saved as a table."""
    quarantine = R.line_quarantine(R.kept_lines(_lines(spark, folder)))
    _, run = new_run_folder(spark, "quarantine")
    return materialize(quarantine, f"{run}/quarantine")


def ngram_lines_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw line parsed once into typed columns, saved as Parquet.

    The table is written and read back under the declared ``TYPED_LINES``
    schema, never an inferred one.
    """
    typed = R.ngram_lines_to_records(_lines(spark, folder))
    typed = typed.select(*(F.col(f.name).cast(f.dataType) for f in TYPED_LINES.fields))
    _, run = new_run_folder(spark, "records")
    typed.write.mode("overwrite").parquet(f"{run}/records")
    return spark.read.schema(TYPED_LINES).parquet(f"{run}/records")


def parse_ngram_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines as typed records: n-gram, record key (year text) and occurrences."""
    return R.parse_ngram_records(_lines(spark, folder))


# ---- one filter at a time --------------------------------------------------


def filter_leading_script(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose n-gram starts with an ASCII letter and holds no line break."""
    return FL.filter_leading_script(_lines(spark, folder), "latin")


def filter_arity(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose n-gram has exactly three single-space parts."""
    return FL.filter_arity(_lines(spark, folder), 3)


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Three-part n-grams as w1, w2, w3."""
    return FL.split_words(_lines(spark, folder))


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Three-part n-grams whose parts all have two or more characters."""
    return FL.filter_min_length(_lines(spark, folder), 2)


def filter_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Three-part n-grams with no default stop word."""
    return FL.filter_stopwords(_lines(spark, folder))


def filter_custom_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Lines passing the four filters and free of every extra stop list's words."""
    return FL.filter_custom_stopwords(_lines(spark, folder), read_table(spark, folder, "stop_lists"))


# ---- folds, counts and classes ---------------------------------------------


def assign_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Every record (kept line with a readable count) with its reproducible fold."""
    kept = R.kept_lines(_lines(spark, folder)).where(F.col("reason").isNull())
    rec = kept.select("shard", "line_key", *R.KEY, F.col("year_text").alias("record_key"),
                      "occurrences")
    return E.assign_fold(rec).drop("record_key")


def fold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """r0 and r1 of every kept trigram."""
    return _counts(spark, folder)


def corpus_total(spark: SparkSession, folder: str) -> DataFrame:
    """N, the kept occurrences over both folds."""
    return E.corpus_total(_counts(spark, folder))


def count_of_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N0 and N1: trigrams per fold and count."""
    return E.count_of_counts(_counts(spark, folder))


def heldout_mass(spark: SparkSession, folder: str) -> DataFrame:
    """T01 and T10: other-fold occurrences per fold and count."""
    return E.heldout_mass(_counts(spark, folder))


def frequency_class_table(spark: SparkSession, folder: str) -> DataFrame:
    """r with Nr and Tr as the estimate uses them."""
    return E.frequency_class_table(_counts(spark, folder))


def _staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Materialised fold counts and the four class tables side by side."""
    scratch = scratch_folder(spark, "staged")
    counts = materialize(_counts(spark, folder), f"{scratch}/split")
    wide = materialize(E.wide_class_stats(counts), f"{scratch}/classes")
    return counts, wide


def _attached(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    counts, wide = _staged(spark, folder)
    return counts, E.attach_class_stat(counts, broadcast_if_small(wide), on="total")


def attach_class_stat(spark: SparkSession, folder: str) -> DataFrame:
    """Each trigram with N0, T01, N1 and T10 at its total count."""
    return _attached(spark, folder)[1]


def union_fold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per trigram, one per fold, with that fold's Nr and Tr values."""
    return E.union_fold_stats(_attached(spark, folder)[1])


def _summed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    counts, attached = _attached(spark, folder)
    return counts, E.sum_fold_stats(E.union_fold_stats(attached))


def sum_fold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Nr and Tr per trigram, the two folds added."""
    return _summed(spark, folder)[1]


def join_nr_tr(spark: SparkSession, folder: str) -> DataFrame:
    """The Nr table and the Tr table matched on the trigram."""
    _, summed = _summed(spark, folder)
    return E.join_nr_tr(summed.select(*R.KEY, "nr"), summed.select(*R.KEY, "tr"))


def _with_total(spark: SparkSession, folder: str) -> DataFrame:
    counts, summed = _summed(spark, folder)
    return E.attach_corpus_total(summed, E.corpus_total(counts))


def attach_corpus_total(spark: SparkSession, folder: str) -> DataFrame:
    """Nr and Tr of each trigram with N attached."""
    return _with_total(spark, folder)


def drop_unsupported(spark: SparkSession, folder: str) -> DataFrame:
    """Trigrams whose class occurs in some fold (Nr not 0)."""
    _, summed = _summed(spark, folder)
    return E.drop_unsupported(summed)


def deleted_probability(spark: SparkSession, folder: str) -> DataFrame:
    """(Tr / N) / Nr of each supported trigram, through the staged operators."""
    return E.deleted_probability(_with_total(spark, folder))


# ---- the model -------------------------------------------------------------


def sort_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model in its global order, with each row's 0-based position."""
    model = _model(spark, folder)
    return RK.with_position(E.sort_model(model), scratch_folder(spark, "sorted"))


def model_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted model as published text lines, with positions; the text is also written."""
    run = J.model_from_lines(spark, _lines(spark, folder))
    _, out = new_run_folder(spark, "model-text")
    write_model_text(run.sorted_once(), f"{out}/result")
    lines = run.sorted().select(model_line().alias("line"))
    return RK.with_position(lines, f"{out}/positions")


def top_k_next_words(spark: SparkSession, folder: str) -> DataFrame:
    """The five most probable next words of every context."""
    return RK.top_k_next_words(_model(spark, folder), 5)


def complete_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every context continued into its likeliest phrase of up to ten words."""
    return P.complete_phrases(_model(spark, folder))


def typed_word_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The five likeliest next words of every context for each beginning typed so far."""
    return P.typed_suggestions(_model(spark, folder))


def respelled_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of kept trigrams that differ by one character, the rarer one first."""
    return spelling.respelled_trigrams(_counts(spark, folder))


def interpolated_next_words(spark: SparkSession, folder: str) -> DataFrame:
    """The conditional probability of every kept trigram's next word, blended from triples, pairs and single words."""
    return interpolation.interpolated_next_words(_counts(spark, folder))


def words_used_alike(spark: SparkSession, folder: str) -> DataFrame:
    """For each word, the five words with the most similar next words."""
    return substitutes.words_used_alike(_counts(spark, folder))


def context_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per context: continuations, probability sum and maximum, zero rows."""
    return _model(spark, folder).groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("continuations"),
        F.sum("probability").alias("probability_sum"),
        F.max("probability").alias("max_probability"),
        F.count(F.when(F.col("probability") == 0.0, 1)).alias("zero_rows"))


def context_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each context's next word is under the model.

    The model's probabilities are not normalised per context, so each
    context's values are first scaled to sum to 1; the entropy in bits is then
    log2(S) - (1/S) * sum(p * log2 p) over the context's rows with p > 0,
    where S is their sum. One aggregation with partial sums per task, so a
    context with millions of continuations never gathers them in one place.
    Columns: w1, w2, continuations, probability_sum, entropy_bits (NULL when
    every probability of the context is 0).
    """
    model = _model(spark, folder)
    p = F.col("probability")
    g = model.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("continuations"),
        F.sum(p).alias("probability_sum"),
        F.sum(F.when(p > 0, p * F.log2(p))).alias("_plogp"))
    s = F.col("probability_sum")
    h = F.log2(s) - F.col("_plogp") / s
    return g.select("w1", "w2", "continuations", "probability_sum",
                    F.when(s > 0, F.greatest(h, F.lit(0.0))).alias("entropy_bits"))


def _counts_with_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fold counts with nr and tr of their total count (0 when the class is absent)."""
    counts = materialize(_counts(spark, folder), f"{scratch_folder(spark, 'counts')}/split")
    classes = materialize(E.frequency_class_table(counts),
                          f"{scratch_folder(spark, 'classes')}/classes")
    cl = broadcast_if_small(classes).select(F.col("r").alias("_r"), "nr", "tr")
    j = counts.join(cl, (counts["r0"] + counts["r1"]) == cl["_r"], "left")
    return j.select(*R.KEY, "r0", "r1", F.coalesce("nr", F.lit(0)).alias("nr"),
                    F.coalesce("tr", F.lit(0)).alias("tr"))


def zero_probability_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Supported trigrams whose held-out mass is 0, so their probability is 0."""
    c = _counts_with_classes(spark, folder)
    return c.where((F.col("nr") > 0) & (F.col("tr") == 0)).select(*R.KEY, "r0", "r1", "nr")


def unsupported_trigram_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trigrams the estimate drops: no trigram has their total count in either fold."""
    c = _counts_with_classes(spark, folder)
    return (c.where(F.col("nr") == 0)
             .select(*R.KEY, "r0", "r1", (F.col("r0") + F.col("r1")).alias("r")))


def total_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trigrams per total count r, and whether that count has an estimate."""
    c = _counts_with_classes(spark, folder)
    return (c.groupBy((F.col("r0") + F.col("r1")).alias("r"))
             .agg(F.count(F.lit(1)).alias("trigrams"), (F.max("nr") > 0).alias("supported")))


def case_variant_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Kept trigrams that differ only in letter case, grouped by their lower-case form.

    Groups are counted first; only the spellings of groups with two or more
    of them are gathered, so no single-spelling trigram is ever collected.
    Lower case is taken character by character: a capital sigma at the end of a
    word gives the same letter as elsewhere.
    """
    counts = _counts(spark, folder)
    spelled = counts.select(C.trigram_text("w1", "w2", "w3").alias("spelling"),
                            (F.col("r0") + F.col("r1")).alias("occ"))
    spelled = spelled.withColumn("folded", F.lower(F.translate("spelling", "Σİ", "σi")))
    shared = (spelled.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2))
    g = spelled.join(shared, "folded", "left_semi").groupBy("folded").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("occ").cast("bigint").alias("occurrences"))
    return g


# ---- line-level reports ----------------------------------------------------

FUNNEL_STEPS = ["lines", "leading_letter", "three_words", "min_length", "no_stopword",
                "valid_count"]


def filter_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct lines survive each filter step, cumulatively, in order.

    Each line gets the number of steps it survives; one shuffle dedups the
    lines on (shard, line_key) and a second, tiny one counts per depth.
    """
    lines = R.with_line_fields(_lines(spark, folder))
    parts = C.trigram_parts("ngram")
    words = [F.get(parts, i) for i in range(3)]
    depth = (F.when(~C.leading_script("ngram"), 1)
              .when(~C.has_three_parts(parts), 2)
              .when(~C.min_length_ok(words), 3)
              .when(~C.no_stopword(words), 4)
              .when(C.ascii_long("count_text").isNull(), 5)
              .otherwise(6))
    per_line = (lines.select("shard", "line_key", depth.alias("depth"))
                .dropDuplicates(R.LINE_ID))
    by_depth = per_line.groupBy("depth").agg(F.count(F.lit(1)).alias("n"))
    steps = spark.createDataFrame([(s, i + 1) for i, s in enumerate(FUNNEL_STEPS)],
                                  "step string, position int")
    j = steps.join(F.broadcast(by_depth), steps["position"] == by_depth["depth"], "left")
    # Lines remaining after step p are those that survive p steps or more.
    deeper = Window.orderBy(F.col("position").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return j.select("step", "position",
                    F.sum(F.coalesce("n", F.lit(0))).over(deeper).cast("bigint").alias("lines"))


def stopword_hit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Default stop words ranked by how many well-shaped candidate lines contain them."""
    lines = _lines(spark, folder).select("shard", "line_key",
                                         C.ngram_text("value").alias("ngram"))
    parts = C.trigram_parts("ngram")
    cand = (lines.where(C.leading_script("ngram") & C.has_three_parts(parts))
                 .select("shard", "line_key", F.array_distinct(parts).alias("parts"))
                 .dropDuplicates(R.LINE_ID))
    hits = cand.select(F.explode("parts").alias("word"))
    stops = spark.createDataFrame([(w,) for w in DEFAULT_STOPWORDS], "word string")
    return (hits.join(F.broadcast(stops), "word", "left_semi")
                .groupBy("word").agg(F.count(F.lit(1)).alias("lines")))


def fold_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records, occurrences and distinct trigrams in each fold (both folds always listed)."""
    recs = E.assign_fold(R.line_records(R.kept_lines(_lines(spark, folder))))
    per_fold = recs.groupBy("fold").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
        F.count_distinct("w1", "w2", "w3").alias("trigrams"))
    folds = spark.createDataFrame([(0,), (1,)], "fold int")
    j = folds.join(F.broadcast(per_fold), "fold", "left")
    return j.select("fold", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
                    F.coalesce("trigrams", F.lit(0)).cast("bigint").alias("trigrams"))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: rows, distinct line keys, repeated rows and the largest line key."""
    per_key = (_lines(spark, folder).groupBy("shard", "line_key")
               .agg(F.count(F.lit(1)).alias("copies")))
    g = per_key.groupBy("shard").agg(F.sum("copies").cast("bigint").alias("rows"),
                                     F.count(F.lit(1)).alias("distinct_lines"),
                                     F.max("line_key").alias("max_line_key"))
    return g.select("shard", "rows", "distinct_lines",
                    (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
                    "max_line_key")


# ---- approximate and experimental queries ----------------------------------


def approx_distinct_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct kept trigrams (relative error 0.5%)."""
    recs = R.line_records(R.kept_lines(_lines(spark, folder), dedup=False))
    est = F.approx_count_distinct(C.trigram_text("w1", "w2", "w3"), 0.005)
    return recs.agg(est.cast("double").alias("distinct_trigrams"))


def approx_top_contexts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k contexts with the most kept occurrences.

    The weight of a context is summed with map-side combining, so a dominant
    context sends one row per task; the top k are then taken with a
    per-task limit before the final, single-task merge of k rows per task.
    The weights are exact, which meets any stated error bound.
    """
    recs = R.line_records(R.kept_lines(_lines(spark, folder)))
    weights = recs.groupBy("w1", "w2").agg(F.sum("occurrences").cast("double").alias("weight"))
    return weights.orderBy(F.col("weight").desc(), "w1", "w2").limit(k)


def approx_probability_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50, 90, 99 and 99.9% quantiles of the model's probabilities."""
    qs = [0.5, 0.9, 0.99, 0.999]
    model = _model(spark, folder)
    arr = model.agg(F.percentile_approx("probability", qs, 100000).alias("p"))
    return arr.select(F.inline(F.arrays_zip(F.array(*(F.lit(q) for q in qs)).alias("q"),
                                            F.col("p").alias("probability"))))


def sampled_deleted_estimation(spark: SparkSession, folder: str, fraction: float = 0.1,
                               seed: int = 7) -> DataFrame:
    """A quick preview: the estimate over a reproducible sample of the raw lines.

    Lines are sampled by a hash of (shard, line_key), so copies of a line are
    in or out together and the sample does not depend on partitioning.
    """
    lines = _lines(spark, folder)
    h = F.xxhash64(F.lit(seed), "shard", "line_key")
    keep = (F.pmod(h, F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000)))
    return J.model_from_lines(spark, lines.where(keep)).sorted()


def seed_stability(spark: SparkSession, folder: str, seeds: int = 10) -> DataFrame:
    """How much each trigram's probability moves over fold seeds 0 to seeds - 1.

    All seeds run in one pass: each record is expanded once per seed, the
    counts and class tables are keyed by seed, and the class table (seeds
    times O(sqrt N) rows) is broadcast after a size check.
    """
    lines = _lines(spark, folder)
    kept = materialize(R.line_records(R.kept_lines(lines)), f"{scratch_folder(spark, 'seeds')}/records")
    seeded = kept.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    folded = seeded.withColumn("fold", C.fold_of("record_key", "w1", "w2", "w3",
                                                 F.col("seed").cast("string")))
    run = J.build_model(spark, E.fold_counts(folded, ["seed"]), by=["seed"])
    stats = run.model.groupBy(*R.KEY).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.avg("probability").alias("mean_probability"))
    trigrams = kept.select(*R.KEY).distinct()
    j = trigrams.join(stats, R.KEY, "left")
    return j.select(*R.KEY, F.coalesce("runs", F.lit(0)).cast("int").alias("runs"),
                    "min_probability", "max_probability", "mean_probability")


def next_word_hit_rate(spark: SparkSession, folder: str, split_year: int = 2000,
                       k: int = 5) -> DataFrame:
    """Train on books before ``split_year``; how often are later next words in the top k?

    Later trigrams are counted per context before contexts are matched, and
    hits are matched on the whole trigram, so a context with very many next
    words never gathers in one task.
    """
    kept = R.line_records(R.kept_lines(_lines(spark, folder)))
    kept = kept.withColumn("year", C.ascii_long("record_key")).where(F.col("year").isNotNull())
    train = E.fold_counts(E.assign_fold(kept.where(F.col("year") < split_year)))
    model = J.build_model(spark, train).model
    top = RK.top_k_next_words(model, k)
    test = materialize(kept.where(F.col("year") >= split_year).select(*R.KEY).distinct(),
                       f"{scratch_folder(spark, 'later')}/trigrams")
    hits = test.join(top.select(*R.KEY), R.KEY, "left_semi").agg(F.count(F.lit(1)).alias("hits"))
    tested = (test.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))
              .join(model.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tested")))
    return tested.withColumn("hits", hits.scalar()).select("tested", "hits",
                      F.when(F.col("tested") > 0,
                             F.col("hits").cast("double") / F.col("tested")).alias("hit_rate"))


def estimate_calibration(spark: SparkSession, folder: str, split_year: int = 2000) -> DataFrame:
    """Train on books before ``split_year`` and compare each class's estimate with later books.

    One row per total count r of the training trigrams: how many there are, the
    probability that the estimate gives them (NULL where it drops them), the
    plain relative frequency r / N, and the mean share of one such trigram in
    the later books. Training and later occurrences are summed per trigram in
    one shuffle; everything after works on classes. A zero divisor gives NULL.
    """
    kept = R.line_records(R.kept_lines(_lines(spark, folder))).withColumn("year", C.ascii_long("record_key"))
    folded = E.assign_fold(kept.where(F.col("year").isNotNull()))
    early, n = F.col("year") < split_year, F.col("occurrences")
    sums = folded.groupBy(*R.KEY).agg(
        F.sum(F.when(early & (F.col("fold") == 0), n).otherwise(0)).alias("r0"),
        F.sum(F.when(early & (F.col("fold") == 1), n).otherwise(0)).alias("r1"),
        F.sum(F.when(~early, n).otherwise(0)).alias("later"), F.max(early).alias("trained"))
    sums = materialize(sums, f"{scratch_folder(spark, 'calibration')}/sums")
    trained = sums.where("trained")
    by_count = trained.groupBy((F.col("r0") + F.col("r1")).alias("r")).agg(F.count("*").alias("trigrams"), F.sum("later").alias("later"))
    classes = E.class_probabilities(E.frequency_class_table(trained)).select("r", "probability")
    total, later = (F.col(c).cast("double") for c in ("n", "all_later"))
    return (by_count.join(classes, "r", "left")
            .withColumn("n", E.corpus_total(trained).scalar())
            .withColumn("all_later", sums.agg(F.sum("later")).scalar())
            .select("r", "trigrams", F.when(total != 0, F.col("probability")).alias("estimated"),
                    F.when(total != 0, F.col("r") / total).alias("relative_frequency"),
                    F.when(later != 0, F.col("later") / later / F.col("trigrams")).alias("later_frequency")))
