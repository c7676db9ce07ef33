"""Jobs over the log of users' word-pair requests (``lookup_pairs``).

A request asks for the k most probable next words after a context
``(w1, w2)``. Retries repeat a request exactly, so a request is one
``request_id``. Words lose surrounding spaces and tabs but keep their case,
and matching against the model is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.operators import ranking as RK
from heldout.plans import estimation as J
from heldout.plans.workspace import materialize, new_run_folder
from heldout.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return RK.clean_requests(read_table(spark, folder, "lookup_pairs"))


def _model(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "ngram_lines", spark.sparkContext.defaultParallelism)
    return J.model_from_lines(spark, lines).model


def lookup_requests_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request with trimmed words, effective k and arrival lag, saved as a table.

    The table is keyed by request_id, which the dedup makes unique.
    """
    _, run = new_run_folder(spark, "requests")
    return materialize(_requests(spark, folder), f"{run}/requests")


def lookup_demand_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests per UTC day of asking and context (requests without w2 left out)."""
    req = _requests(spark, folder).where(F.col("w2").isNotNull())
    return (req.groupBy(C.utc_day("asked_at").alias("day"), "w1", "w2")
               .agg(F.count("request_id").alias("requests")))


def lookup_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Every model row whose context some request asked about."""
    contexts = RK.requested_contexts(_requests(spark, folder))
    return RK.lookup_contexts(_model(spark, folder), contexts)


def lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The k most probable next words for every valid request, from the model of the raw lines."""
    return RK.answer_requests(_model(spark, folder), _requests(spark, folder))


def unanswered(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Contexts asked about that the model cannot answer, with request count and first time.

    ``requests`` has one row for each request_id. They are summed per context
    before they meet the model, so a context that very many ask for is one row.
    """
    asked = requests.groupBy("w1", "w2").agg(F.count("request_id").alias("requests"), F.min("asked_at").alias("first_asked"))
    return asked.join(model.select("w1", "w2").distinct(), ["w1", "w2"], "left_anti")


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs users asked about that the model has no row for (or no w2), how often, since when."""
    return unanswered(_model(spark, folder), _requests(spark, folder))
