"""Licence notices in headers and licence files, and their inheritance, against plain computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from heldout.llm import licences
from heldout.llm.licence_texts import TEMPLATES

FILES = "file_id int, path string, text string, word string, template int"
PROSE = "The harbour was quiet that morning and nobody had thought of the boats since the long winter ended".split()

GPL = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(PROSE, k=n))


def scanned(spark, rows: list[tuple]) -> dict:
    """The licence and origin of each file, among a hundred others without any."""
    others = [(-1 - i, f"other/{i}.txt", prose(i, 80), "w", 1) for i in range(100)]
    found = licences.file_licences(spark.createDataFrame([(*r, "w", 1) for r in rows] + others, FILES)).collect()
    assert len(found) == len(rows) + 100 and not [r for r in found if r.file_id < 0 and r.licence]
    return {r.file_id: (r.licence, r.origin) for r in found}


def test_every_template_is_found_inside_other_text(spark):
    """Also without line breaks, after prose on the same line, and across the pieces that long texts are searched in."""
    rows = [(i, f"{i}.txt", f"{prose(i, n)} {text} {prose(-i, 50)}") for n in (0, 7, 2030) for i, (_, text) in enumerate(TEMPLATES, n * 100)]
    got = scanned(spark, rows)
    expected = {i: name for n in (0, 7, 2030) for i, (name, _) in enumerate(TEMPLATES, n * 100)}
    assert {i: (x[0], expected[i]) for i, x in got.items() if i >= 0 and x[0] != expected[i]} == {}


def test_headers_changed_notices_and_odd_rows(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and "merge" in t)
    rows = [(1, "a/main.c", GPL), (2, "b/LICENSE", f"MIT License\n\nCopyright (c) 2020 Some One\n\n{mit.replace('Software', 'Product')}"), (3, "b/c/d.py", "print"),
            (4, "e/LICENSE", None), (5, None, ""), (6, "f/x", "license " * 30_000), (7, "b/c/COPYING", "Licensed under CC BY-NC 4.0"), (8, "b/c/d/e", None),
            (9, "g/x", "He asked for permission to use the software free of charge, and a copy of the license.")]
    got = scanned(spark, rows)
    assert got[1] == ("GPL-3.0-or-later", "text") and got[2] == ("MIT", "text") and got[3] == got[8] == ("CC-BY-NC-4.0", "directory")
    assert [got[i] for i in (4, 5, 6, 9)] == [(None, None)] * 4 and got[7] == ("CC-BY-NC-4.0", "text")


def test_no_files(spark):
    assert licences.file_licences(spark.createDataFrame([], FILES)).count() == 0


def test_cosines_equal_a_plain_computation(spark):
    """Each text is the notice itself with a few words changed, and is compared wherever one of its rarest words suggests that it begins."""
    template = re.findall("[a-z0-9]+", TEMPLATES[1][1].lower())
    texts = [prose(i, 60) for i in range(50)]
    changed = {}
    for i in range(5):
        words = template.copy()
        for at in random.Random(i).sample(range(10, len(words)), 2 * i):
            words[at] = "harbour"
        changed[i] = words
        texts[i] = " ".join(words)
    held = Counter(w for t in texts for w in set(re.findall("[a-z0-9]+", t.lower())))

    def vector(words: list[str]) -> dict:
        return {w: n * (math.log(51 / ((held[w] if w in template else 0) + 1)) + 1) for w, n in Counter(words).items()}

    def cosine(a: dict, b: dict) -> float:
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
    got = {r.file_id: r.cosine for r in licences.stated_licences(spark.createDataFrame(list(enumerate(texts)), "file_id int, text string"), TEMPLATES[1:2]).collect()}
    whole = vector(template)
    length = math.sqrt(sum(x * x for x in whole.values()))
    rarity = {w: x / template.count(w) for w, x in whole.items()}
    rare = licences.first_words({w: x / length for w, x in whole.items()}, 0.99 * licences.LEAST_COSINE**2, rarity)
    close = {}
    for i, words in changed.items():
        starts = {max(at - template.index(w), 0) for at, w in enumerate(words) if w in rare}
        assert 0 in starts
        close[i] = max(cosine(whole, vector(words[start : start + len(template)])) for start in starts)
    assert got == pytest.approx({i: x for i, x in close.items() if x >= licences.LEAST_COSINE}, abs=1e-6)
