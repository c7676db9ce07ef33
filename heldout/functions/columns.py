"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from heldout.functions.stopwords import DEFAULT_STOPWORDS

TAB = "\t"

# Characters Java's regular-expression dot refuses, so the n-gram pattern of
# the estimation job rejects them anywhere in an n-gram.
LINE_BREAK_CLASS = r"\r\n\x{85}\x{2028}\x{2029}"

# An ASCII integer with an optional sign, anchored at both ends of the text.
_ASCII_INTEGER = r"\A[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_fields(value: str | Column) -> Column:
    """The TAB-separated fields of a line, empty fields kept (trailing ones too)."""
    return F.split(col(value), TAB, -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a field array, NULL when the line is shorter."""
    return F.get(fields, i)


def ngram_text(value: str | Column) -> Column:
    """The text before the first TAB of a count line (the whole line if it has none)."""
    return F.substring_index(col(value), TAB, 1)


def ascii_long(text: str | Column) -> Column:
    """Parse an optional sign and ASCII digits into a 64-bit integer.

    Anything else (white space, decimals, words, a carriage return) and values
    beyond 64 bits give NULL. The pattern guard matters: a plain cast would
    accept padded text such as ``' 7'``.
    """
    t = col(text)
    return F.when(t.rlike(_ASCII_INTEGER), t.try_cast("bigint"))


def ascii_int(text: str | Column) -> Column:
    """As :func:`ascii_long`, within 32 bits."""
    t = col(text)
    return F.when(t.rlike(_ASCII_INTEGER), t.try_cast("int"))


# First character of a kept n-gram, per script, as an inclusive code point range
# (or two, for upper and lower case ASCII letters).
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A)],
    "hebrew": [(0x05D0, 0x05EA)],
}


def leading_script(ngram: str | Column, script: str = "latin") -> Column:
    """True when the first character is a letter of ``script`` and no line break occurs.

    The first character is compared by code point and the line breaks are
    found by a character-class search, both cheaper than matching a pattern
    over the whole n-gram.
    """
    if script not in SCRIPT_RANGES:
        raise ValueError(f"unknown script {script!r}; use one of {sorted(SCRIPT_RANGES)}")
    first = F.ascii(col(ngram))  # the code point of the first character, 0 when empty
    in_range = F.lit(False)
    for lo, hi in SCRIPT_RANGES[script]:
        in_range = in_range | first.between(lo, hi)
    no_break = ~col(ngram).rlike("[" + LINE_BREAK_CLASS + "]")
    return F.coalesce(in_range & no_break, F.lit(False))


def trigram_parts(ngram: str | Column) -> Column:
    """Split an n-gram on single spaces after cutting trailing spaces.

    Empty parts count, so ``'a  b'`` has three parts; trailing spaces never
    make a part, as with Java's ``String.split``.
    """
    return F.split(F.rtrim(col(ngram)), " ", -1)


def has_three_parts(parts: Column) -> Column:
    return F.coalesce(F.size(parts) == 3, F.lit(False))


def min_length_ok(words: Iterable[Column], min_len: int = 2) -> Column:
    """Every word has at least ``min_len`` code points."""
    cond = F.lit(True)
    for w in words:
        cond = cond & F.coalesce(F.length(w) >= min_len, F.lit(False))
    return cond


def no_stopword(words: Iterable[Column], stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> Column:
    """No word equals a stop word, exactly and case-sensitively."""
    stops = list(stopwords)
    cond = F.lit(True)
    for w in words:
        cond = cond & ~F.coalesce(w.isin(stops), F.lit(False))
    return cond


def trigram_text(w1: str | Column, w2: str | Column, w3: str | Column) -> Column:
    return F.concat_ws(" ", col(w1), col(w2), col(w3))


def fold_of(year_text: str | Column, w1: str | Column, w2: str | Column, w3: str | Column,
            seed: int | str | Column = 42) -> Column:
    """Reproducible fold, 0 or 1, of a record.

    MD5 of the UTF-8 text ``seed|year|w1 w2 w3``; the first eight hex digits
    read as an unsigned number, modulo 2. The parity of that number is the
    parity of its eighth digit, so only that digit is decoded. A NULL year
    counts as empty text. The fold depends only on the record's content, so it
    survives retries and any repartitioning.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat_ws("|", seed_col.cast("string"),
                               F.coalesce(col(year_text).cast("string"), F.lit("")),
                               trigram_text(w1, w2, w3)))
    return (F.conv(F.substring(digest, 8, 1), 16, 10).cast("int") % 2).cast("int")


def trim_blank(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs, nothing else."""
    return F.btrim(col(c), F.lit(" \t"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double, exact to the microsecond."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(1_000_000.0)
