"""When the use of a trigram changed: one change point per corpus and trigram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.records import KEY
from heldout.plans.workspace import broadcast_if_small, materialize, scratch_folder

TIE = 1e-12


def change_years(records: DataFrame) -> DataFrame:
    """The year before which a trigram's share of occurrences is furthest from the corpus's own.

    ``records`` has corpus, w1, w2, w3, year and occurrences (above 0). Up to the
    next year in which a trigram occurs its own share stands still while the
    corpus's grows, so the gap is widest at the ends of such a stretch: at a
    year of the trigram or at the corpus's next year after one. Only these are
    tried. The earliest of equal gaps wins. ``shift`` is the corpus's share less
    the trigram's: above 0 its use rose. A trigram that follows the corpus
    exactly has no year and a shift of 0.
    """
    folder = scratch_folder(records.sparkSession, "trends")
    yearly = materialize(records.groupBy("corpus", *KEY, "year").agg(F.sum("occurrences").cast("bigint").alias("n")), f"{folder}/yearly")
    # One row per corpus and year: small enough for one task per corpus.
    by_year = Window.partitionBy("corpus").orderBy("year")
    corpus = yearly.groupBy("corpus", "year").agg(F.sum("n").alias("n"))
    until = F.sum("n").over(by_year)
    whole = F.sum("n").over(Window.partitionBy("corpus"))
    corpus = materialize(corpus.select("corpus", "year", ((until - F.col("n")) / whole).alias("before"), (until / whole).alias("through"),
                                       F.lead("year").over(by_year).alias("next")), f"{folder}/corpus")
    own = Window.partitionBy("corpus", *KEY)
    so_far = F.sum("n").over(own.orderBy("year"))
    shares = (yearly.withColumn("total", F.sum("n").over(own)).withColumn("until", so_far)
                    .join(broadcast_if_small(corpus), ["corpus", "year"]))
    tried = F.array(
        F.struct("year", (F.col("before") - (F.col("until") - F.col("n")) / F.col("total")).alias("shift")),
        F.struct(F.col("next").alias("year"), (F.col("through") - F.col("until") / F.col("total")).alias("shift")))
    # A trigram has at most two candidates per year, so this list is short.
    found = shares.groupBy("corpus", *KEY).agg(F.max("total").alias("occurrences"), F.flatten(F.collect_list(tried)).alias("tried"))
    found = found.withColumn("tried", F.filter("tried", lambda t: t.year.isNotNull()))
    found = found.withColumn("widest", F.array_max(F.transform("tried", lambda t: F.abs(t["shift"]))))
    best = F.array_min(F.filter("tried", lambda t: F.abs(t["shift"]) >= F.col("widest") - TIE))
    found = found.withColumn("best", F.when(F.col("widest") > 0, best))
    return found.select("corpus", *KEY, "occurrences", F.col("best.year").alias("change_year"), F.coalesce("best.shift", F.lit(0.0)).alias("shift"))
