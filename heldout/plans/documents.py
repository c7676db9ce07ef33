"""Jobs over raw prose documents (``documents``).

Documents feed the estimate like n-gram files: every three consecutive
tokens of a document are one trigram occurrence, and the document id plays
the role of the year in the fold hash, so all repeats of a trigram within a
document share a fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heldout.operators import estimate as E
from heldout.operators import phrases as P
from heldout.operators import records as R
from heldout.plans import estimation as J
from heldout.sources.tables import read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ngram_records_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram count records of every document: doc_id, ngram, occurrences."""
    parallelism = spark.sparkContext.defaultParallelism
    return R.ngram_records_from_text(_docs(spark, folder), min_partitions=parallelism)


def deleted_estimation_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted deleted-estimation model of the documents' kept trigrams."""
    return J.run_documents_job(spark, _docs(spark, folder)).sorted()


def random_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """10,000 phrases drawn from the documents' model in proportion to its probabilities."""
    records = R.document_records(_docs(spark, folder), min_partitions=spark.sparkContext.defaultParallelism)
    return P.random_phrases(J.build_model(spark, E.fold_counts(E.assign_fold(records))).model)
