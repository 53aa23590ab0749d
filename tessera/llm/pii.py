"""Personal data in texts: strict patterns, and weak labelers that vote on looser candidates.

E-mail addresses, IP addresses, card numbers and international phone numbers with a strict
form are always spans. Looser candidates (numbers without a country code, written-out
addresses, long IP addresses) are judged by three labelers: a pattern of well-formed values, a gazetteer
of known endings and codes, and the words before the candidate. How far each labeler can be trusted for each
kind of data is estimated without labelled data, by expectation maximisation over the counts of their
vote patterns; the same step's posteriors then train a logistic classifier of spans.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep the search linear in long runs; \G lets a match start right
# after the one before it. Numbers too short for a card are left out here already, since texts can be full of them.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[a-z0-9-]{1,63}){1,4}",
    # All eight groups, or fewer around a double colon.
    "ip": r"(?i)(?<![0-9a-z:])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?!(?:[0-9a-f]*+:){9})"
          r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6}+::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5}+)?|::[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6}+))(?![0-9a-z:])",
    # Three groups, four or five pairs, or an area code and one long group.
    "phone": r"(?<![0-9A-Za-z+.-])(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z]|[.-][0-9])"
             r"|(?<![0-9] )(?:[0-9]{2}(?:[ .-][0-9]{2}){3,4}|(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{5,8})(?![0-9A-Za-z]|[ ./-][0-9]))",
}
WELL_FORMED = {
    "email": r"(?i)(?:\.|dot ?[\])]) ?[a-z]{2,12}$",
    "ip": r"(?i)[a-f]|::|:0+:",
    "phone": r"^(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}|(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ ./-])[0-9]{5,8})$",
}
# Generic domain endings; those of countries are their ISO codes, and a few more.
GENERIC_ENDINGS = ("com org net edu gov mil int info biz name pro aero asia cat coop jobs mobi museum post tel travel app blog cloud club dev "
                   "online page shop site store tech xyz eu uk su ac").split()
# International calling codes of one and two digits; all others have three.
CALLING_CODES = ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98 "
                 "2[1-69][0-9] 3[578][0-9] 42[0-9] 50[0-9] 59[0-9] 6[789][0-9] 8[0578][0-9] 9[679][0-9]").split()
# First digits of routed addresses; calling codes, and area codes with or without a trunk zero.
KNOWN = {
    "ip": r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
    "phone": rf"^\(?(?:00(?:{'|'.join(CALLING_CODES)})|[2-9]|0[1-9])",
}
# Words that come before such data, and words that come before other numbers.
BEFORE = {
    "email": (r"(?i)\b(?:e-?mail|mail|contact|write|reach|courriel|correo)\b", r"(?i)\b(?:example|syntax)\b"),
    "ip": (r"(?i)\b(?:ip|ipv6|host|server|address|client|adresse)\b", r"(?i)\b(?:mac|hash|key)\b"),
    "phone": (r"(?i)\b(?:tel|telephone|phone|call|fax|mobile|cell|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
              r"(?i)\b(?:order|isbn|version|serial|invoice|part|pages?|years?)\b"),
}
LABELERS = ("form", "known", "before")
CONTEXT_CHARS = 40
AT_ONCE = 128


def known_patterns(spark: SparkSession) -> dict[str, str]:
    """The gazetteer: a pattern of known values for each kind of candidate."""
    countries = [str(code).lower() for code in spark.sparkContext._jvm.java.util.Locale.getISOCountries()]
    return KNOWN | {"email": rf"(?i)(?:^|[^a-z0-9])(?:{'|'.join(sorted({*GENERIC_ENDINGS, *countries}))})$"}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array from left to right with a state, and return what ``step(state, item)`` gives besides the next state.

    An appended array is copied, so results are gathered in blocks first; the time then grows with the items alone."""
    none = F.array().cast(f"array<{kind}>")

    def one(held: Column, item: Column) -> Column:
        state, result = step(held["state"], item)
        return F.struct(state.alias("state"), F.array_append(held["out"], result).alias("out"))

    def whole(items: Column) -> Column:
        def block(held: Column, number: Column) -> Column:
            part = F.slice(items, number * AT_ONCE + 1, F.lit(AT_ONCE))
            return _bind(F.aggregate(part, F.struct(held["state"].alias("state"), none.alias("out")), one),
                         lambda done: F.struct(done["state"].alias("state"), F.array_append(held["out"], done["out"]).alias("out")))

        blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / AT_ONCE).cast("int"))
        found = F.aggregate(blocks, F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out")), block)["out"]
        return F.when(F.size(items) > 0, F.flatten(found)).otherwise(none)

    return _bind(items, whole)


@dataclass(frozen=True)
class SpanModel:
    """Logistic classifier of candidate spans: a bias and a weight for each labeler's vote."""

    bias: float
    weights: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        score = functools.reduce(lambda total, vote: total + span[vote[0]] * F.lit(float(vote[1])),
                                 zip(LABELERS, self.weights), F.lit(float(self.bias)))
        return score > 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


def _luhn(value: Column) -> Column:
    figures = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")

    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(figures, worth), F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """What a strict match must hold besides its pattern."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.substring(F.ltrim(part, F.lit("0")), 1, 4).try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


SPAN = "struct<start:int,end:int,value:string,context:string>"


def _matches(docs: DataFrame, name: str, pattern: str, possible: Column) -> DataFrame:
    """Add column ``name``: the pattern's matches with start, end, value and the text before.

    Matches and the texts between them come in the same order, so their lengths give the
    places. Both are columns before the fold reads them, so that they are found once."""
    found, between = f"{name}_found", f"{name}_between"
    docs = docs.withColumn(found, F.when(possible, F.regexp_extract_all("pii_text", F.lit(pattern), F.lit(0))))
    docs = docs.withColumn(between, F.when(F.size(found) > 0, F.split("pii_text", pattern, -1)))
    docs = docs.withColumn(name, F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>")))

    def place(at: Column, i: Column) -> tuple[Column, Column]:
        start = at + F.length(F.get(between, i))
        end = start + F.length(F.get(found, i))
        return end, F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"),
                             F.right(F.get(between, i), F.lit(CONTEXT_CHARS)).alias("context"))

    return docs.withColumn(name, running(F.col(name), F.lit(0), place, SPAN)).drop(found, between)


def _apart(loose: Column, strict: Column) -> Column:
    """The spans of ``loose`` that overlap none of ``strict``, by one pass from each side over both in order."""
    fields = lambda s, rank, *more: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), *more)
    words = lambda s: (s["value"].alias("value"), s["context"].alias("context"))
    blank = (F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("context"))
    both = F.array_sort(F.concat(F.transform(strict, lambda s: fields(s, 0, *blank)), F.transform(loose, lambda s: fields(s, 1, *words(s)))))
    marked = "struct<start:int,rank:int,end:int,value:string,context:string,hit:boolean>"
    mark = lambda s, hit: F.struct(*[s[name].alias(name) for name in ("start", "rank", "end", "value", "context")], hit.alias("hit"))
    after = running(both, F.lit(0), lambda last, s: (F.when(s["rank"] == 0, F.greatest(last, s["end"])).otherwise(last), mark(s, s["start"] < last)), marked)
    whole = _bind(after, lambda spans: running(F.reverse(spans), F.lit(2 ** 31 - 1), lambda following, s: (
        F.when(s["rank"] == 0, s["start"]).otherwise(following), mark(s, s["hit"] | (s["end"] > following))), marked))
    return F.when(F.size(loose) > 0, F.filter(whole, lambda s: (s["rank"] == 1) & ~s["hit"])).otherwise(F.array().cast(f"array<{marked}>"))


def _vote(yes: Column, no: Column | None = None) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0) if no is not None else F.when(yes, 1).otherwise(-1)


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``pii_strict`` and ``pii_loose``, arrays of spans; the loose ones carry votes and do
    not overlap a strict one."""
    known = known_patterns(docs.sparkSession)
    digit = F.col("pii_text").rlike("[0-9]")
    needs = {"email": F.col("pii_text").contains("@"), "ip": digit & F.col("pii_text").contains("."), "card": digit,
             "phone": digit & F.col("pii_text").contains("+")}
    docs = docs.withColumn("pii_text", F.coalesce(F.col(text), F.lit("")))
    for kind in KINDS:
        docs = _matches(docs, f"pii_{kind}", STRICT[kind], needs[kind])

    def strict(kind: str) -> Column:
        return F.transform(F.filter(f"pii_{kind}", lambda s: _valid(kind, s["value"])),
                           lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    docs = docs.withColumn("pii_strict", F.concat(*[strict(kind) for kind in KINDS])).drop(*[f"pii_{kind}" for kind in KINDS])
    at = F.col("pii_text").rlike(r"(?i)[\[(] ?at ?[\])]")
    needs = {"email": at, "ip": F.col("pii_text").contains("::") | (digit & F.col("pii_text").contains(":")), "phone": digit}
    for kind in LOOSE:
        docs = _matches(docs, f"pii_{kind}", LOOSE[kind], needs[kind])

    def judged(kind: str) -> Column:
        return F.transform(_apart(F.col(f"pii_{kind}"), F.col("pii_strict")), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            _vote(s["value"].rlike(WELL_FORMED[kind])).alias("form"), _vote(s["value"].rlike(known[kind])).alias("known"),
            _vote(s["context"].rlike(BEFORE[kind][0]), s["context"].rlike(BEFORE[kind][1])).alias("before")))

    return docs.withColumn("pii_loose", F.concat(*[judged(kind) for kind in LOOSE])).drop("pii_text", *[f"pii_{kind}" for kind in LOOSE])


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def estimate(votes: dict[tuple[int, ...], int], rounds: int = 50) -> SpanModel:
    """Fit the classifier to counts of vote patterns; a vote is 1, -1 or 0 (none).

    Each labeler has a rate of yes and of no votes for personal data and for other spans. All
    start from the belief that labelers are right four times in five, held as firmly as
    ``prior`` spans, so that a few candidates do not overturn it."""
    prior, start = 20.0, {True: {1: 0.6, -1: 0.15, 0: 0.25}, False: {1: 0.15, -1: 0.6, 0: 0.25}}
    rates = [{real: dict(start[real]) for real in start} for _ in LABELERS]
    share = 0.5
    patterns = {p: float(n) for p, n in votes.items()}

    def posterior(pattern: tuple[int, ...]) -> float:
        yes = share * math.prod(rates[i][True][v] for i, v in enumerate(pattern))
        no = (1 - share) * math.prod(rates[i][False][v] for i, v in enumerate(pattern))
        return yes / (yes + no)

    for _ in range(rounds):
        belief = {p: posterior(p) for p in patterns}
        total = sum(patterns.values())
        share = (prior / 2 + sum(belief[p] * n for p, n in patterns.items())) / (prior + total)
        for i, real, vote in itertools.product(range(len(LABELERS)), (True, False), (1, -1, 0)):
            part = {p: n * (belief[p] if real else 1 - belief[p]) for p, n in patterns.items()}
            rates[i][real][vote] = (prior * start[real][vote] + sum(n for p, n in part.items() if p[i] == vote)) / (prior + sum(part.values()))
    # Every pattern counts once besides its spans, so that unseen ones are judged as well.
    targets = [((1, *p), posterior(p), 1.0 + math.log1p(patterns.get(p, 0.0))) for p in itertools.product((1, -1, 0), repeat=len(LABELERS))]
    weights = [0.0] * (len(LABELERS) + 1)
    for _ in range(2000):
        slope = [0.01 * w for w in weights]
        for x, wanted, n in targets:
            off = n * (1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - wanted)
            slope = [s + off * v for s, v in zip(slope, x)]
        weights = [w - 0.02 * s for w, s in zip(weights, slope)]
    return SpanModel(weights[0], tuple(weights[1:]))


def train_span_models(docs: DataFrame, text: str = "text") -> dict[str, SpanModel]:
    """Estimate the labelers for each kind on the candidates of all documents. Only counts of vote patterns,
    27 a kind at most, reach the driver."""
    loose = _with_spans(docs.select(text), text).select(F.explode_outer("pii_loose").alias("s")).where("s IS NOT NULL")
    counted = loose.groupBy(*[F.col(f"s.{name}").alias(name) for name in ("kind", *LABELERS)]).count().collect()
    return {kind: estimate({tuple(row[name] for name in LABELERS): row["count"] for row in counted if row["kind"] == kind}) for kind in LOOSE}


def with_personal_data(docs: DataFrame, models: dict[str, SpanModel], text: str = "text") -> DataFrame:
    """Add ``pii_strict`` and ``pii_spans``: arrays of (kind, start, end) with code point offsets, end
    exclusive. ``pii_strict`` holds the strict matches; ``pii_spans`` also the accepted candidates,
    by kind as in ``KINDS`` and then by start."""
    found = _with_spans(docs, text)
    accepted = F.filter("pii_loose", lambda s: functools.reduce(or_, [(s["kind"] == kind) & model.accepts(s) for kind, model in models.items()]))
    plain = F.transform(accepted, lambda s: F.struct(s["kind"], s["start"], s["end"]))
    found = found.withColumn("pii_all", F.concat("pii_strict", plain))
    in_order = F.concat(*[F.array_sort(_of_kind("pii_all", kind)) for kind in KINDS])
    return found.withColumn("pii_spans", in_order).drop("pii_loose", "pii_all")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Personal data of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` for the strict matches,
    and ``spans``, all spans as ``kind:start:end``. A null text counts as empty, a null doc_id stays
    null, repeated rows each get their result, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", text)
    found = with_personal_data(rows, train_span_models(rows, text), text)
    counts = [F.size(_of_kind("pii_strict", kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("pii_strict"), 256).alias("base_sha256"), _listed("pii_spans").alias("spans"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by the name of its kind, such as ``[EMAIL]``. All rows and
    columns stay; spans that overlap are replaced together, and a null text stays null."""
    # The row travels as one column, so that its names cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = with_personal_data(rows, train_span_models(rows))
    by_start = found.withColumn("pii_spans", F.array_sort(F.transform("pii_spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))))

    def cut(at: Column, span: Column) -> tuple[Column, Column]:
        # An overlapping span has no text before it and no mark of its own.
        mark = F.when(span["start"] >= at, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.greatest(at, span["end"]), F.struct(at.alias("at"), F.greatest(at, span["start"]).alias("to"), mark.alias("mark"))

    by_start = by_start.withColumn("pii_cuts", running(F.col("pii_spans"), F.lit(0), cut, "struct<at:int,to:int,mark:string>"))

    def replaced(number: Column) -> Column:
        """Text of a block of cuts. A place in a text is found by counting from its start, so the block is cut out first."""
        cuts = F.slice("pii_cuts", number * AT_ONCE + 1, F.lit(AT_ONCE))
        return _bind(cuts, lambda own: _bind(
            F.substring("text", own[0]["at"] + 1, F.element_at(own, -1)["to"] - own[0]["at"]),
            lambda part: F.array_join(F.transform(own, lambda c: F.concat(F.substring(part, c["at"] - own[0]["at"] + 1, c["to"] - c["at"]), c["mark"])), "")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("pii_cuts") - 1) / AT_ONCE).cast("int")), replaced)
    rest = F.substring("text", F.array_max(F.transform("pii_spans", lambda s: s["end"])) + 1, F.length("text"))
    hidden = F.when(F.size("pii_spans") > 0, F.concat(F.array_join(blocks, ""), rest)).otherwise(F.col("text"))
    return by_start.select(*[(hidden if name == text else F.col("row")[name]).alias(name) for name in docs.columns])
