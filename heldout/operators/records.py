"""From raw inputs to typed trigram records.

Three producers feed the estimate:

* raw count lines ``ngram TAB year TAB match_count TAB page_count TAB volume_count``
  (``ngram_lines``), deduplicated on ``(shard, line_key)``;
* typed count rows (``ngram_counts``), deduplicated on the whole row;
* prose documents, cut into trigram occurrences.

Every producer ends in the same *record* shape: ``w1, w2, w3`` (the kept
trigram), ``record_key`` (the text that, with the words, decides the fold)
and ``occurrences``. Filters run before any shuffle, so the dedup and count
shuffles only move lines that can enter the model.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.functions.stopwords import DEFAULT_STOPWORDS

KEY = ["w1", "w2", "w3"]
LINE_ID = ["shard", "line_key"]
#: Bytes of text whose trigrams one task counts in memory.
_TASK_TEXT = 8 << 20


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Add ``ngram``, ``year_text``, ``count_text`` and ``n_fields`` to raw lines."""
    fields = C.tab_fields("value")
    return (lines
            .withColumn("_fields", fields)
            .withColumn("ngram", C.ngram_text("value"))
            .withColumn("year_text", C.field(F.col("_fields"), 1))
            .withColumn("count_text", C.field(F.col("_fields"), 2))
            .withColumn("n_fields", F.size("_fields"))
            .drop("_fields"))


def with_words(df: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add the three parts of a three-part n-gram as ``w1, w2, w3`` (NULL otherwise)."""
    parts = C.trigram_parts(ngram)
    three = C.has_three_parts(parts)
    return (df.withColumn("_parts", parts)
              .withColumn("_three", three)
              .withColumn("w1", F.when(F.col("_three"), F.get("_parts", 0)))
              .withColumn("w2", F.when(F.col("_three"), F.get("_parts", 1)))
              .withColumn("w3", F.when(F.col("_three"), F.get("_parts", 2)))
              .drop("_parts", "_three"))


def kept_ngram(ngram: str | Column = "ngram", script: str = "latin",
               stopwords: Iterable[str] = DEFAULT_STOPWORDS, min_len: int = 2) -> Column:
    """The four lexical filters of the estimation job, as one predicate.

    The first character is a letter of ``script`` and no line break occurs;
    with trailing spaces cut, single spaces split it into exactly three parts;
    each part has ``min_len`` code points or more; none is a stop word. The
    stop-word hash lookups come right after the part count, since they reject
    most lines of a real corpus and the tests after them then never run.
    """
    ng = C.col(ngram)
    parts = C.trigram_parts(ng)
    words = [F.get(parts, i) for i in range(3)]
    return (C.has_three_parts(parts)
            & C.no_stopword(words, stopwords)
            & C.min_length_ok(words, min_len)
            & C.leading_script(ng, script))


def kept_words(w1: str | Column = "w1", w2: str | Column = "w2", w3: str | Column = "w3",
               script: str = "latin", stopwords: Iterable[str] = DEFAULT_STOPWORDS,
               min_len: int = 2) -> Column:
    """The same filters for a trigram that is already split into words.

    The stop-word test comes first: it is a hash lookup and rejects most
    trigrams of running text, so the later tests rarely run.
    """
    words = [C.col(w1), C.col(w2), C.col(w3)]
    return (C.no_stopword(words, stopwords)
            & C.min_length_ok(words, min_len)
            & C.leading_script(C.trigram_text(*words), script))


def count_problem(n_fields: Column, count_text: Column) -> Column:
    """Why a line's count cannot be read: ``missing_count``, ``bad_count`` or NULL."""
    return (F.when((n_fields < 3) | count_text.isNull() | (count_text == ""), F.lit("missing_count"))
             .when(C.ascii_long(count_text).isNull(), F.lit("bad_count")))


def kept_lines(lines: DataFrame, script: str = "latin",
               stopwords: Iterable[str] = DEFAULT_STOPWORDS, dedup: bool = True) -> DataFrame:
    """Distinct ``(shard, line_key)`` lines whose n-gram passes the filters.

    Columns: shard, line_key, value (the raw line, kept only when the count
    is unreadable), w1, w2, w3, year_text, occurrences (NULL when the count
    is unreadable) and reason (NULL for a readable count). The
    filter runs first and the dedup shuffle moves only kept lines; copies of a
    line are identical, so keeping any one of them is exact. ``dedup=False``
    is for input that already holds each line once (a stream deduplicated by
    its state store) and for results that repeats don't change.
    """
    parsed = with_line_fields(lines).where(kept_ngram("ngram", script, stopwords))
    parsed = with_words(parsed)
    reason = count_problem(F.col("n_fields"), F.col("count_text"))
    # Only a quarantined line needs its raw text; the dedup shuffle moves
    # NULL in its place for every other line.
    out = parsed.select(
        "shard", "line_key", F.when(reason.isNotNull(), F.col("value")).alias("value"),
        "w1", "w2", "w3", "year_text", C.ascii_long("count_text").alias("occurrences"),
        reason.alias("reason"))
    return out.dropDuplicates(LINE_ID) if dedup else out


def line_records(kept: DataFrame) -> DataFrame:
    """Records (kept lines with a readable count) as ``KEY, record_key, occurrences``."""
    return (kept.where(F.col("reason").isNull())
                .select(*KEY, F.col("year_text").alias("record_key"), "occurrences"))


def line_quarantine(kept: DataFrame) -> DataFrame:
    """Kept lines whose count is missing or unreadable, with the reason."""
    return kept.where(F.col("reason").isNotNull()).select("shard", "line_key", "value", "reason")


def parse_ngram_records(lines: DataFrame) -> DataFrame:
    """Typed records of every distinct line: shard, line_key, ngram, record_key, occurrences.

    No filter applies; an unreadable or missing count gives NULL occurrences
    and a missing year field a NULL record_key.
    """
    f = with_line_fields(lines)
    return (f.select("shard", "line_key", "ngram", F.col("year_text").alias("record_key"),
                     C.ascii_long("count_text").alias("occurrences"))
             .dropDuplicates(LINE_ID))


def ngram_lines_to_records(lines: DataFrame) -> DataFrame:
    """The typed form of every distinct raw line, all five fields parsed.

    Columns: shard, line_key, ngram, year, match_count, page_count,
    volume_count, n_fields, well_formed.
    """
    fields = C.tab_fields("value")
    out = lines.select(
        "shard", "line_key",
        F.get(fields, 0).alias("ngram"),
        C.ascii_int(F.get(fields, 1)).alias("year"),
        C.ascii_long(F.get(fields, 2)).alias("match_count"),
        C.ascii_long(F.get(fields, 3)).alias("page_count"),
        C.ascii_long(F.get(fields, 4)).alias("volume_count"),
        F.size(fields).alias("n_fields"))
    out = out.withColumn("well_formed",
                         (F.col("n_fields") == 5) & F.col("year").isNotNull()
                         & F.col("match_count").isNotNull() & F.col("page_count").isNotNull()
                         & F.col("volume_count").isNotNull())
    return out.dropDuplicates(LINE_ID)


def kept_count_rows(counts: DataFrame, script: str = "latin",
                    stopwords: Iterable[str] = DEFAULT_STOPWORDS, dedup: bool = True) -> DataFrame:
    """Distinct typed count rows whose n-gram passes the filters, split into words.

    Exact repeats of a whole row count once, unless ``dedup`` is off. Columns: corpus, w1, w2, w3,
    record_key (the year as text, empty when NULL), occurrences (match_count,
    possibly NULL) and year.
    """
    kept = counts.where(kept_ngram("ngram", script, stopwords))
    kept = with_words(kept.dropDuplicates() if dedup else kept)
    return kept.select("corpus", *KEY,
                       F.coalesce(F.col("year").cast("string"), F.lit("")).alias("record_key"),
                       F.col("match_count").alias("occurrences"), "year")


def count_records(kept: DataFrame) -> DataFrame:
    """Kept count rows with a non-NULL match_count, as records (corpus kept)."""
    return kept.where(F.col("occurrences").isNotNull()).drop("year")


def count_quarantine(kept: DataFrame) -> DataFrame:
    """Kept count rows whose match_count is NULL."""
    return kept.where(F.col("occurrences").isNull())


def tokens(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, CR and LF, in order.

    Splitting on runs of those characters leaves an empty first or last
    element only when the text starts or ends with one; those are removed.
    """
    return F.array_remove(F.split(text, "[ \t\r\n]+", -1), "")


def document_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_partitions: int | None = None) -> DataFrame:
    """Every trigram occurrence of prose documents: id, w1, w2, w3.

    Tokens are maximal runs of characters other than space, tab, CR and LF;
    three consecutive tokens of one document form an occurrence. NULL text
    or fewer than three tokens gives none. The occurrences are the token
    array zipped with itself shifted by one and two, all built-in array
    functions, so the whole step is generated code. When the input has fewer
    splits than ``min_partitions`` (one large row group, say), the documents
    are spread first so that tokenising runs in parallel.
    """
    if min_partitions and docs.rdd.getNumPartitions() < min_partitions:
        docs = docs.repartition(min_partitions)
    toks = docs.select(F.col(id_col).alias("_id"), tokens(F.col(text_col)).alias("t"))
    n = F.size("t")
    enough = n >= 3
    shifted = toks.select("_id", *(F.when(enough, F.slice("t", i + 1, n - 2)).alias(f"w{i + 1}")
                                   for i in range(3)))
    return shifted.select(F.col("_id").alias(id_col), F.inline(F.arrays_zip("w1", "w2", "w3")))


def ngram_records_from_text(docs: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", min_partitions: int | None = None) -> DataFrame:
    """Count records of prose: one row per document and distinct trigram.

    Columns: the id, ngram (``w1 w2 w3``) and occurrences in that document. The
    texts are shuffled by id before they are cut into trigrams, which take many
    times their space; each task then counts its own few megabytes of text.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    docs = docs.select(id_col, text_col).repartition(max(min_partitions or 1, size // _TASK_TEXT + 1), id_col)
    occ = document_occurrences(docs, id_col, text_col)
    return (occ.groupBy(id_col, C.trigram_text("w1", "w2", "w3").alias("ngram"))
               .agg(F.count(F.lit(1)).alias("occurrences")))


def document_records(docs: DataFrame, script: str = "latin",
                     stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                     min_partitions: int | None = None) -> DataFrame:
    """Kept trigram records of prose, one per occurrence, keyed by the document id.

    Repeats of a trigram within a document share the record key and hence the
    fold, so counting occurrences one by one equals counting them per document.
    """
    occ = document_occurrences(docs, "doc_id", "text", min_partitions)
    occ = occ.where(kept_words("w1", "w2", "w3", script, stopwords))
    return occ.select(*KEY, F.col("doc_id").cast("string").alias("record_key"),
                      F.lit(1).cast("bigint").alias("occurrences"))
