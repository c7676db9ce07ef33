"""Stage tables as headerless tab-separated text, and the published model text.

A stage folder holds ``part-*`` text files, one record per line, fields
joined by TAB, no quoting and no header. Trigrams are written as
``w1 w2 w3`` in the first field. The model's result file writes each line as
``w1 w2 w3 TAB probability TAB``, the probability printed as Java prints a
double (``9.528405329440662E-6``, ``0.0031``, ``0.0``); Spark's double to
string cast produces exactly that text.

The text writer is used instead of the CSV writer, which would quote and
trim fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from heldout.functions import columns as C

KEY_FIELD = "trigram"


def stage_line(df: DataFrame, trigram: bool = True) -> Column:
    """The TSV line of a row; ``w1, w2, w3`` become one space-joined first field."""
    names = df.columns
    parts: list[Column] = []
    rest = names
    if trigram and all(w in names for w in ("w1", "w2", "w3")):
        parts.append(C.trigram_text("w1", "w2", "w3"))
        rest = [n for n in names if n not in ("w1", "w2", "w3")]
    parts.extend(F.col(n).cast("string") for n in rest)
    return F.concat_ws(C.TAB, *parts)


def write_stage_tsv(df: DataFrame, path: str, trigram: bool = True) -> str:
    """Save ``df`` as headerless TSV text at ``path`` (replacing what was there)."""
    df.select(stage_line(df, trigram).alias("value")).write.mode("overwrite").text(path)
    return path


def read_stage_tsv(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
                   trigram: bool = True) -> DataFrame:
    """Read TSV stage text back under a declared schema; lines of the wrong width are skipped.

    With ``trigram`` set, the schema's leading ``w1, w2, w3`` are read from one
    space-joined first field. Numbers are parsed strictly: a field that is not
    a clean integer or double makes the line count as malformed and skipped.
    """
    names = [f.name for f in schema.fields]
    lead = 3 if trigram and names[:3] == ["w1", "w2", "w3"] else 0
    width = len(names) - lead + (1 if lead else 0)
    raw = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    fields = F.split("value", C.TAB, -1)
    cols: list[Column] = []
    # Some writers end every line in a TAB, as the published model does.
    ok = (F.size(fields) == width) | ((F.size(fields) == width + 1) & (F.get(fields, width) == ""))
    pos = 0
    if lead:
        words = F.split(F.get(fields, 0), " ", -1)
        ok = ok & (F.size(words) == 3)
        cols += [F.get(words, i).alias(names[i]) for i in range(3)]
        pos = 1
    for f in schema.fields[lead:]:
        text = F.get(fields, pos)
        pos += 1
        if isinstance(f.dataType, LongType):
            v = C.ascii_long(text)
        elif isinstance(f.dataType, DoubleType):
            v = F.when(text.rlike(DOUBLE_TEXT) | text.isin(*UNDEFINED), text.try_cast("double"))
        elif isinstance(f.dataType, StringType):
            v = text
        else:
            v = text.try_cast(f.dataType)
        ok = ok & v.isNotNull()
        cols.append(v.cast(f.dataType).alias(f.name))
    return raw.where(F.coalesce(ok, F.lit(False))).select(*cols)


# A decimal or E-notation double as Java writes it (no NaN or Infinity).
DOUBLE_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# How Java writes the estimates of a corpus whose counts add up to 0.
UNDEFINED = ["NaN", "Infinity", "-Infinity"]


def model_line(probability_col: str = "probability") -> Column:
    """``w1 w2 w3 TAB probability TAB``, the published result line."""
    return F.concat(C.trigram_text("w1", "w2", "w3"), F.lit(C.TAB),
                    F.col(probability_col).cast("string"), F.lit(C.TAB))


def write_model_text(sorted_model: DataFrame, path: str, compression: str = "none") -> str:
    """Write a sorted model as result lines. Part files follow the global order; Spark's and Hadoop's readers unpack them."""
    sorted_model.select(model_line().alias("value")).write.mode("overwrite").text(path, compression=compression)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line under ``path`` with its position, from 0 over all files in name order.

    Each split of a file is counted, and one row per split gives its offset.
    """
    split = ["file", "block"]
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    sizes = lines.groupBy(*split).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*split, (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"))
    return lines.join(offsets, split).select((F.col("id") + F.col("offset")).alias("position"), "line")


COUNTS_SCHEMA = StructType([StructField("w1", StringType()), StructField("w2", StringType()),
                            StructField("w3", StringType()), StructField("r0", LongType()),
                            StructField("r1", LongType())])
