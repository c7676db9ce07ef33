"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find the plain cases, and these always count. Wider patterns find
candidates in other spellings (``name [at] host [dot] org``, two cards in a row, a
phone number without its country). Three weak labelers vote on every span: its
form, a gazetteer (top-level domains, card issuers, calling codes) and the words
before it. Expectation-maximisation over the counts of their votes estimates how
reliable each is, and with that how likely each span is personal. A classifier
trained on those estimates decides on the candidates by the look of a span and
its context, also where labelers abstain or disagree.

All work on texts is built-in Spark expressions. The driver only sees counts of
votes and looks, whose number does not depend on the number of texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.scratch import Scratch

KINDS = ["email", "ip", "card", "phone"]
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_AT, _DOT = r"[\[({<] ?(?:at|@) ?[\])}>]", r"[\[({<] ?(?:dot|\.) ?[\])}>]"
# No pattern tries again inside a run of characters that it has failed on, so time grows with the text alone.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": rf"(?i)(?<!{_LOCAL}){_LOCAL}{{1,64}}+(?: ?(?:{_AT}|@) ?{_HOST}{{1,63}}+(?: ?(?:{_DOT}|\.) ?{_HOST}{{2,63}}+){{1,4}}+"
             rf"| at {_HOST}{{1,63}}+(?: dot {_HOST}{{2,63}}+){{1,4}}+)",
    "ip": rf"(?i)(?<![0-9.])[0-9]{{1,3}}(?:(?: ?{_DOT} ?| dot )[0-9]{{1,3}}){{3}}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ ._/-][0-9]{4}){3}|3[47][0-9]{2}[ ._/-][0-9]{6}[ ._/-][0-9]{5})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|(?<![0-9A-Za-z+]|[0-9][ ./-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[ ./-][0-9])",
}
# What a text must hold for the pattern to be worth a search.
_HINT = {("email", True): "@", ("phone", True): r"\+", ("email", False): rf"(?i)@|{_AT}| dot ", ("ip", False): rf"(?i){_DOT}| dot ", ("card", False): "[0-9]{4}"}
TOP_LEVEL = ("com org net edu gov mil int info biz io ai dev app eu uk de fr es it nl be ch at se no dk fi pl pt ie cz gr ro hu us ca mx br ar cl "
             "au nz jp cn kr in ru ua tr za example test invalid")
CARD_ISSUERS = r"\A(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
# Calling codes of one, two and three digits.
CALLING = r"\A(?:1|7|2[07]|3[0123469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[05-8][0-9]|9[679][0-9])"
CUES = {
    "email": "e-?mail|mail|contact|write to|reach|correo|courriel|kontakt|schreib",
    "ip": "ip|server|host|address|adresse|dirección|login|client",
    "card": "card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte|konto",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|sms|teléfono|móvil|téléphone|telefon|handy|ruf",
}
AGAINST = "isbn|issn|doi|order|invoice|version|page|pages|year|years|model|serial|part|section|build|release|no|nr|seite|página"
_SPAN = "struct<kind: int, start: int, end: int, form: int, list: int, cue: int, look: string>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether a text of digits ends in the check digit of a payment card."""
    digits = F.transform(F.split(F.reverse(number), "(?!^)(?!$)"), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, strict: bool, hit: Column) -> Column:
    n = F.length(_digits(hit))
    if kind == "email":
        return F.lit(True)
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(hit))).otherwise(False)
    if kind == "phone":
        return n.between(9 if strict else 7, 15)
    # A part of any length, leading zeros and all, is at most 255.
    return ~hit.rlike(r"(?<![0-9])0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?![0-9])")


def _vote(yes: Column, no: Column) -> Column:
    """1 for personal, -1 against it, 0 for no opinion."""
    return F.when(no, -1).when(yes, 1).otherwise(0)


def _described(kind: str, strict: bool, hit: Column, before: Column, start: Column) -> Column:
    """A span with the votes on it and its look: no text of it is kept."""
    never = F.lit(False)
    form = {
        "email": _vote(hit.rlike(rf"(?i){_AT}| at "), never),
        "ip": _vote(~never, never),
        "card": _vote(~never, never),
        "phone": _vote(hit.rlike(r"\A\+|\("), hit.rlike(r"\A(?:(?:(?:1[5-9]|20)[0-9]{2}\D*)+|[0-9]{1,3}(?:\.[0-9]{3})+)\z")),
    }[kind]
    ending = F.lower(F.regexp_extract(F.substring(hit, -64, 64), "([A-Za-z0-9-]+)[^A-Za-z0-9-]*$", 1))
    number = _digits(hit)
    listed = {
        "email": _vote(ending.isin(*TOP_LEVEL.split()), ~ending.isin(*TOP_LEVEL.split())),
        "ip": _vote(hit.rlike(r"\A(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])(?![0-9])"), hit.rlike(r"\A0")),
        "card": _vote(number.rlike(CARD_ISSUERS), ~number.rlike(CARD_ISSUERS)),
        "phone": _vote(hit.startswith("+") & number.rlike(CALLING), hit.startswith("+") & ~number.rlike(CALLING)),
    }[kind]
    near = F.substring(before, -40, 40)
    word = r"(?iu)(?<!\p{L})(?:%s)(?!\p{L})"
    cue = _vote(near.rlike(word % CUES[kind]), near.rlike(word % AGAINST + r"\W{0,3}\z"))
    marks = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(hit, "[A-Za-z0-9]", ""), "(?!^)(?!$)"))), "")
    look = F.concat(F.least(F.length(number), F.lit(20)).cast("string"), F.lit("|"), marks)
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.cast("int").alias("start"), (start + F.length(hit)).cast("int").alias("end"),
                    (F.lit(1) if strict else form).alias("form"), listed.alias("list"), cue.alias("cue"), look.alias("look")).cast(_SPAN)


def spans(text: str, kind: str, strict: bool = True) -> Column:
    """The matches of one pattern in a text column, in order, with places in code points."""
    pattern = F.lit((STRICT if strict else WIDE)[kind])
    # The text between matches and the matches themselves add up to the places.
    parts = F.zip_with(F.split(text, (STRICT if strict else WIDE)[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(so_far: Column, part: Column) -> Column:
        start = so_far.at + F.length(part.gap)
        found = F.concat(so_far.spans, F.array(_described(kind, strict, part.hit, part.gap, start)))
        return F.struct((start + F.coalesce(F.length(part.hit), F.lit(0))).alias("at"),
                        F.when(part.hit.isNotNull() & _valid(kind, strict, part.hit), found).otherwise(so_far.spans).alias("spans"))

    every = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x.spans)
    hint = _HINT.get((kind, strict), "[0-9]")
    return F.when(F.col(text).rlike(hint), every).otherwise(none)


@dataclass
class Classifier:
    """Log-odds that a span is personal: one weight for its kind, its look and the cue before it."""

    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        table = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        parts = [F.concat(F.lit(f"{name}|"), span.kind.cast("string"), F.lit("|"), value) for name, value in (
            ("kind", F.lit("")), ("look", span.look), ("list", span["list"].cast("string")), ("form", span.form.cast("string")), ("cue", span.cue.cast("string")))]
        total = F.lit(0.0)
        for part in parts:
            total = total + F.coalesce(F.try_element_at(table, part), F.lit(0.0))
        return total >= 0


def reliabilities(votes: dict[tuple[int, tuple[int, ...]], int], rounds: int = 50) -> tuple[list[float], dict]:
    """Expectation-maximisation over counts of (kind, votes).

    Returns how often each labeler is right when it votes, and the probability
    that a span of each (kind, votes) is personal. Every labeler starts at 0.8,
    with the weight of ten spans, so a few votes alone cannot turn one round.
    """
    labelers = len(next(iter(votes))[1]) if votes else 0
    right, share = [0.8] * labelers, defaultdict(lambda: 0.5)
    personal: dict = {}
    for _ in range(rounds):
        for kind, seen in votes:
            yes, no = share[kind], 1 - share[kind]
            for p, v in zip(right, seen, strict=True):
                yes, no = yes * (p if v > 0 else 1 - p if v < 0 else 1), no * (1 - p if v > 0 else p if v < 0 else 1)
            personal[kind, seen] = yes / (yes + no)
        for i in range(labelers):
            cast = [(n, personal[k], k[1][i]) for k, n in votes.items() if k[1][i]]
            right[i] = (8 + sum(n * (p if v > 0 else 1 - p) for n, p, v in cast)) / (10 + sum(n for n, _, _ in cast))
        for kind in {k for k, _ in votes}:
            own = [(n, personal[k]) for k, n in votes.items() if k[0] == kind]
            share[kind] = (1 + sum(n * p for n, p in own)) / (2 + sum(n for n, _ in own))
    return right, personal


def trained(found: DataFrame) -> Classifier:
    """Fit the span classifier on every span of ``found``, weighted by how likely the labelers make it."""
    seen = found.select(F.explode(F.concat("strict", "wide")).alias("s")).groupBy("s.kind", "s.form", "s.list", "s.cue", "s.look").count().collect()
    votes: Counter = Counter()
    for r in seen:
        votes[r["kind"], (r["form"], r["list"], r["cue"])] += r["count"]
    _, personal = reliabilities(votes)
    sums: dict[tuple[int, str], list[float]] = defaultdict(lambda: [0.0, 0.0])
    for r in seen:
        p = personal[r["kind"], (r["form"], r["list"], r["cue"])]
        for name, value in (("kind", ""), ("look", r["look"]), ("list", r["list"]), ("form", r["form"]), ("cue", r["cue"])):
            sums[r["kind"], f"{name}|{r['kind']}|{value}"][0] += r["count"] * p
            sums[r["kind"], f"{name}|{r['kind']}|{value}"][1] += r["count"] * (1 - p)
    weights = {}
    for (kind, key), (yes, no) in sums.items():
        all_yes, all_no = sums[kind, f"kind|{kind}|"]
        usual = (all_yes + 1) / (all_yes + all_no + 2)
        # A value says how much likelier than usual its spans are; one span more of the usual kind tempers rare values.
        share = (yes + usual) / (yes + no + 1)
        odds = math.log(usual / (1 - usual))
        weights[key] = odds if key == f"kind|{kind}|" else math.log(share / (1 - share)) - odds
    return Classifier(weights or {"": 0.0})


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` with its spans of personal data: ``strict`` ones, and ``all`` with those the classifier adds.

    Both are arrays of (kind, start, end, ...), by kind and start, in code points,
    the end exclusive. An added span never overlaps a strict one. Null and empty
    texts have none; repeated rows are searched each for themselves. The other
    columns are kept as they are, in ``row``.
    """
    scratch = Scratch(docs.sparkSession)
    own = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = own.select(F.col("row").dropFields(text).alias("row") if len(docs.columns) > 1 else F.lit(None).alias("row"),
                       F.concat(*(spans("text", k) for k in KINDS)).alias("strict"), F.concat(*(spans("text", k, False) for k in KINDS)).alias("wide"))
    found = scratch.keep(found, "spans")
    apart = found.withColumn("wide", F.filter("wide", lambda w: ~F.exists("strict", lambda s: (s.start < w.end) & (w.start < s.end))))
    apart = scratch.keep(apart, "candidates")
    model = trained(apart)
    added = F.filter("wide", model.accepts)
    return apart.select("row", "strict", F.array_sort(F.concat("strict", added)).alias("all"))


def _text(found: str) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many plain addresses, cards and numbers, a digest of their places, and all spans found."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return found.select("row.doc_id", *map(count, range(len(KINDS))), F.sha2(_text("strict"), 256).alias("base_sha256"), _text("all").alias("spans"))
