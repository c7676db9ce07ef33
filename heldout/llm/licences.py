"""Find the licence of every file, from its own text or the nearest licence file above it.

The passages of a text that may be a licence's notice are compared with
templates by the cosine of their TF-IDF vectors. Files without a notice of
their own inherit from the nearest directory above them that holds a licence
file with one.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.llm.licence_texts import TEMPLATES
from heldout.llm.scratch import Scratch

LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
#: Texts are searched in pieces of so many words; each piece also sees as many words of the next as the longest template has.
_PIECE = 2048


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def first_words(vector: dict[str, float], mass: float, order: dict[str, float]) -> list[str]:
    """The words of a unit vector by falling ``order``, until those left have less than ``mass`` of its squared length."""
    left, out = 1.0, []
    for word in sorted(vector, key=lambda w: (-order[w], w)):
        if left < mass:
            break
        out.append(word)
        left -= vector[word] ** 2
    return out


def _texts(words: list[str]) -> Column:
    return F.array(*(F.lit(w) for w in words))


def _table(rows: list[dict[str, float]]) -> Column:
    """An array of maps."""
    return F.array(*(F.create_map(*(x for word, value in row.items() for x in (F.lit(word), F.lit(value)))) for row in rows))


def _passages(files: DataFrame, templates: list[list[str]], vectors: list[dict[str, float]], idf: dict[str, float]) -> DataFrame:
    """Passages that can reach ``LEAST_COSINE``: file_id, template, piece, start and words.

    A text is only searched for the templates whose words it shares can make up
    enough of their length. A passage that similar holds one of the template's
    rarest words. Wherever the text has one, the passage begins as many words
    earlier as the template does, and is as long. It also shares at least as many
    different words with the template as it takes of the heaviest ones to reach the cosine.
    """
    mass = 0.99 * LEAST_COSINE**2
    anchors = [first_words(v, mass, idf) for v in vectors]
    offsets = _table([{w: t.index(w) for w in rare} for t, rare in zip(templates, anchors, strict=True)])
    squares = _table([{w: x * x for w, x in v.items()} for v in vectors])
    vocabularies = F.array(*(_texts(sorted(v)) for v in vectors))
    least = F.array(*(F.lit(len(first_words(v, 1 - mass, v))) for v in vectors))
    sizes = F.array(*(F.lit(len(t)) for t in templates))

    def reachable(held: Column) -> Column:
        """The templates that a text with these of their words may hold."""
        def enough(t: Column) -> Column:
            common = F.array_intersect(held, F.get(vocabularies, t))
            shared = F.aggregate(common, F.lit(0.0), lambda total, w: total + F.element_at(F.get(squares, t), w))
            return F.when(F.size(common) >= F.get(least, t), shared >= mass).otherwise(False)
        return F.filter(F.array(*(F.lit(i) for i in range(len(templates)))), enough)

    # Exploding an array of one keeps Spark from splitting the text anew for every use of its words.
    texts = (files.select("file_id", F.explode(F.array(_words(F.col("text")))).alias("words"))
             .where(F.arrays_overlap("words", _texts(sorted({w for rare in anchors for w in rare})))))
    held = F.array_intersect("words", _texts(sorted({w for v in vectors for w in v})))
    searched = texts.select("file_id", "words", F.explode(F.flatten(F.transform(F.array(held), reachable))).alias("template"))
    numbers = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / _PIECE).cast("int"))
    seen = _PIECE + max(len(t) for t in templates)
    pieces = searched.select("file_id", "template", F.posexplode(F.transform(numbers, lambda i: F.slice("words", i * _PIECE + 1, F.lit(seen)))).alias("piece", "words"))

    def begun(word: Column, at: Column) -> Column:
        """Where the passage begins; one from before the piece belongs to the piece before, if there is one."""
        start = at - F.element_at(F.get(offsets, F.col("template")), word)
        start = F.when(F.col("piece") == 0, F.greatest(start, F.lit(0))).otherwise(start)
        return F.when((start >= 0) & (start < _PIECE), start)

    def cut_out(start: Column) -> Column:
        return F.struct(start.alias("start"), F.slice("words", start + 1, F.get(sizes, F.col("template"))).alias("words"))

    cut = F.transform(F.array_distinct(F.array_compact(F.transform("words", begun))), cut_out)
    likely = F.filter(cut, lambda p: F.size(F.array_intersect(p["words"], F.get(vocabularies, F.col("template")))) >= F.get(least, F.col("template")))
    return pieces.select("file_id", "template", "piece", F.explode(likely).alias("p")).select("file_id", "template", "piece", "p.*")


def stated_licences(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """file_id, licence and cosine of each file with a passage that resembles a template; the best passage counts.

    Of passages equally close the one of the longer template counts, so that a
    whole notice outweighs its first line. Document frequencies are those of
    ``files`` (file_id, text); words outside all templates weigh as if no file
    held them. Ids tell files apart: rows with the same id count as one file.
    """
    spark = files.sparkSession
    files = files.where("file_id is not null and text is not null").select("file_id", "text")
    words = [re.findall("[a-z0-9]+", text.lower()) for _, text in templates]
    total = files.count()
    vocabulary = sorted({w for t in words for w in t})
    # One row for each word of the templates.
    found = dict(files.select(F.explode(F.array_intersect(_words(F.col("text")), _texts(vocabulary))).alias("w")).groupBy("w").count().collect())
    rarest = math.log(total + 1) + 1
    idf = {w: math.log((total + 1) / (found.get(w, 0) + 1)) + 1 for w in vocabulary}
    vectors = []
    for t in words:
        weights = {w: n * idf[w] for w, n in Counter(t).items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        vectors.append({w: x / length for w, x in weights.items()})

    passage = ["file_id", "piece", "template", "start"]
    terms = (_passages(files, words, vectors, idf).select(*passage, F.explode("words").alias("word")).groupBy(*passage, "word").agg(F.count("*").alias("n")))
    # Both have a fixed number of rows: the words of the templates.
    weights = F.broadcast(spark.createDataFrame([(i, w, x) for i, v in enumerate(vectors) for w, x in v.items()], "template int, word string, weight double"))
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    weighed = terms.join(known, "word", "left").join(weights, ["template", "word"], "left").withColumn("x", F.col("n") * F.coalesce("idf", F.lit(rarest)))
    close = weighed.groupBy(*passage).agg((F.sum(F.col("x") * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(F.col("x") * F.col("x")))).alias("cosine"))
    names = F.array(*(F.struct(F.lit(len(t)).alias("size"), F.lit(name).alias("licence")) for (name, _), t in zip(templates, words, strict=True)))
    best = F.max(F.struct(F.round("cosine", 6).alias("cosine"), F.get(names, F.col("template")).alias("of")))
    return close.where(F.col("cosine") >= LEAST_COSINE).groupBy("file_id").agg(best.alias("b")).select("file_id", "b.of.licence", "b.cosine")


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files`` (file_id, path, text): file_id, path, licence, cosine and origin.

    ``origin`` is ``text`` or ``directory``, and null with the licence where
    neither tells. Of several licence files in a directory the closest match
    counts. Null texts state nothing; null paths inherit nothing.
    """
    scratch = Scratch(files.sparkSession)
    stated = scratch.keep(stated_licences(files), "stated")
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    placed = files.select("file_id", "path", folder.alias("folder"))
    named = placed.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).join(stated, "file_id")
    licensed = scratch.keep(named.groupBy("folder").agg(F.max(F.struct("cosine", "licence"))["licence"].alias("inherited")), "licensed")
    folders = placed.where("folder is not null").select("folder").distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth")).select(
        F.col("folder").alias("below"), "depth", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/").alias("folder"))
    nearest = scratch.keep(above.join(licensed, "folder").groupBy("below").agg(F.max_by("inherited", "depth").alias("inherited"))
                           .withColumnRenamed("below", "folder"), "nearest")
    return placed.join(nearest, "folder", "left").join(stated, "file_id", "left").select(
        "file_id", "path", F.coalesce("licence", "inherited").alias("licence"), "cosine",
        F.when(F.col("licence").isNotNull(), "text").when(F.col("inherited").isNotNull(), "directory").alias("origin"))
