"""The lexical filters of the estimation job, one at a time, over raw lines.

Each function takes raw count lines and returns one row per distinct
``(shard, line_key)`` that passes that filter alone. The whole job applies
all four together (:func:`heldout.operators.records.kept_ngram`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.functions.stopwords import DEFAULT_STOPWORDS
from heldout.operators.records import KEY, LINE_ID, kept_ngram, with_words
from heldout.plans.workspace import broadcast_if_small



def _words() -> list:
    return [F.col("w1"), F.col("w2"), F.col("w3")]


def _ngrams(lines: DataFrame) -> DataFrame:
    return lines.select("shard", "line_key", C.ngram_text("value").alias("ngram"))


def filter_leading_script(lines: DataFrame, script: str = "latin") -> DataFrame:
    """Lines whose n-gram starts with a letter of ``script`` and has no line break."""
    return (_ngrams(lines).where(C.leading_script("ngram", script))
            .dropDuplicates(LINE_ID))


def filter_arity(lines: DataFrame, n: int = 3) -> DataFrame:
    """Lines whose n-gram, trailing spaces cut, has exactly ``n`` single-space parts."""
    parts = C.trigram_parts("ngram")
    return (_ngrams(lines).where(F.coalesce(F.size(parts) == n, F.lit(False)))
            .dropDuplicates(LINE_ID))


def split_words(lines: DataFrame) -> DataFrame:
    """Three-part n-grams as context ``w1, w2`` and next word ``w3``."""
    return (with_words(filter_arity(lines, 3)).select(*LINE_ID, *KEY))


def filter_min_length(lines: DataFrame, min_len: int = 2) -> DataFrame:
    """Three-part n-grams whose every part has ``min_len`` code points or more."""
    return split_words(lines).where(C.min_length_ok(_words(), min_len))


def filter_stopwords(lines: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Three-part n-grams in which no part is a stop word (exact, case-sensitive)."""
    return split_words(lines).where(C.no_stopword(_words(), stopwords))


def clean_stop_list(stop_lists: DataFrame) -> DataFrame:
    """Distinct extra stop words: every list's words, surrounding white space removed."""
    word = F.regexp_replace(F.col("word"), r"\A\s+|\s+\z", "")
    return stop_lists.select(word.alias("word")).where(F.col("word").isNotNull()).distinct()


def drop_extra_stopwords(words: DataFrame, stop_words: DataFrame,
                         max_broadcast_rows: int | None = None) -> DataFrame:
    """Drop rows where any of ``w1, w2, w3`` equals a word of ``stop_words``.

    Three anti joins on equality. The word table is broadcast only when its
    row count is under the limit; otherwise the joins shuffle.
    """
    stops = broadcast_if_small(stop_words.select("word"), max_broadcast_rows)
    out = words
    for w in KEY:
        out = out.join(stops.withColumnRenamed("word", w), on=w, how="left_anti")
    return out.select(*words.columns)


def filter_custom_stopwords(lines: DataFrame, stop_lists: DataFrame,
                            stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Lines passing the four filters whose words are in no extra stop list either."""
    kept = with_words(_ngrams(lines).where(kept_ngram("ngram", "latin", stopwords)))
    kept = kept.select(*LINE_ID, *KEY).dropDuplicates(LINE_ID)
    return drop_extra_stopwords(kept, clean_stop_list(stop_lists)).select(*LINE_ID, *KEY)
