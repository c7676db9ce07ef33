"""Filter URLs by glob rules that a bit-parallel automaton matches all at once.

Each rule is a glob over the canonical URL, ``.host/path``: ``*`` stands for
any characters but ``/``, ``**`` for any. Every rule's positions are bits of
one long mask (Shift-And over as many 64-bit words as needed), so a step over a
character advances all rules, and numpy takes that step for many URLs together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.words import column_function, slices


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
#: Blocked where no site rule fits: URLs without a host, and pages that hold no prose.
BLOCKED = (".", "./**", "**/login**", "**/wp-admin/**", "**/cart/**", "**.exe", "**.zip", "**.jpg", "**.png")


class GlobAutomaton:
    """All globs as one nondeterministic automaton; bit i of a state says that position i was reached."""

    def __init__(self, globs: list[str]):
        parts = [re.findall(r"\*\*|\*|[^*]", g) for g in globs]
        literals = [[x.encode() for x in p if x[0] != "*"] for p in parts]
        sizes = [sum(map(len, x)) + 1 for x in literals]
        bits = sum(sizes)
        step, stay, first, last = np.zeros((256, bits), bool), np.zeros((256, bits), bool), np.zeros(bits, bool), []
        at = 0
        for part in parts:
            first[at] = True
            for x in part:
                if x[0] == "*":
                    stay[:, at] = True
                    stay[ord("/"), at] = x == "**"
                else:
                    for byte in x.encode():
                        at += 1
                        step[byte, at] = True
            last.append(at)
            at += 1
        self.words = -(-bits // 64)
        self.step, self.stay, self.first = self._packed(step), self._packed(stay), self._packed(first[None])[0]
        self.last = np.array(last)

    def _packed(self, flags: np.ndarray) -> np.ndarray:
        whole = np.zeros((len(flags), self.words * 64), bool)
        whole[:, : flags.shape[1]] = flags
        return np.packbits(whole, axis=1, bitorder="little").view("<u8")

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which globs (columns) match which texts (rows) as a whole."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.first, (len(order), 1))
        starts, ending = offsets[order], lengths[order]
        live = len(order)
        for i in range(int(ending[0]) if len(ending) else 0):
            while ending[live - 1] <= i:
                live -= 1
            char, now = data[starts[:live] + i], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[char]) | (now & self.stay[char])
        out = np.zeros((len(order), len(self.last)), bool)
        out[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1)
        return out


def _judged(columns: Iterator[pa.Array], automaton: GlobAutomaton, rules: tuple[SiteRule, ...]) -> Iterator[pa.Array]:
    # Longer rules come first, so that the first match decides.
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].host + rules[i].path))
    names = np.array([rules[i].host + rules[i].path for i in order] + [None], object)
    verdicts = np.array([rules[i].verdict for i in order] + ["allow"], object)
    for column in columns:
        found = [np.zeros((0, len(automaton.last)), bool)] + [automaton.match(x.data, x.offsets) for x in slices(column)]
        hit = np.concatenate(found)
        own = np.column_stack([hit[:, order], np.ones(len(hit), bool)]).argmax(1)
        verdict = verdicts[own]
        verdict[(own == len(rules)) & hit[:, len(rules):].any(1)] = "block"
        yield pa.StructArray.from_arrays([pa.array(names[own], pa.string()), pa.array(verdict, pa.string())], ["rule", "verdict"])


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED) -> DataFrame:
    """Host, path, deciding rule and verdict (allow or block) for every row of ``pages`` (page_id, url).

    The longest site rule that fits decides; without one, ``rule`` is null and
    the URL is blocked if it matches a glob of ``blocked``. A null URL, or one
    without ``://``, has an empty host and path.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    automaton = GlobAutomaton([r.glob for r in rules] + list(blocked))
    judge = column_function(_judged, "struct<rule: string, verdict: string>", automaton=automaton, rules=rules)
    parts = pages.select("page_id", F.translate(_part("url", 1), upper, upper.lower()).alias("host"), _part("url", 2).alias("path"))
    return parts.select("*", judge(F.concat(F.lit("."), "host", "path")).alias("j")).select("page_id", "host", "path", "j.rule", "j.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The filter's verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
