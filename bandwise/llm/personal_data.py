"""Personal data in texts: fixed patterns, and more spans by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. They miss some, for example a phone number followed by a card number,
which read as one run of digits. Narrower patterns propose further spans.
Labelers vote on each of these: its format, lists of known prefixes and
endings, the words before it and the characters around it.
Expectation-maximisation estimates how reliable each labeler is from the
votes alone, and the resulting probabilities train the logistic classifier
that decides.

Everything runs on built-in column functions. The driver sees only the counts
of vote patterns, of which there are at most ``len(KINDS) * 2 ** len(LABELERS)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, read_table, saved

KINDS = ["email", "ip", "card", "phone"]
LABELERS = ["format", "gazetteer", "context", "border"]

_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Fixed patterns. Each match takes the longest run from its first character on.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=[0-9](?:[ -]?[0-9]){13})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A cheap test that any text with a match passes.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
#: Narrower patterns that propose spans inside what the fixed ones reject.
PROPOSALS = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9.])(?:{_BYTE}\.){{3}}{_BYTE}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
}
PROPOSAL_HINTS = HINTS | {"email": r"[\[(]at[\])]"}
#: Usual endings of addresses, first digits of cards and country codes of phones.
GAZETTEER = {
    "email": r"(?i)(?:com|net|org|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words and signs that come before personal data.
CONTEXT = r"(?i)(?:mail|phone|tel|call|fax|mobile|card|visa|contact|address|[0-9@)]\S*)\W*$"


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of counts, all before it combined (0 for the first).

    Sums of 64 elements, and of 64 such sums, keep the work in proportion to the array.
    """
    def over(part: Column, start: Column, end: Column) -> Column:
        return F.aggregate(F.slice(part, start + 1, end - start), F.lit(0), lambda a, b: combine(a, b))

    def by_64(part: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(part), 6)), lambda i: over(part, i * 64, i * 64 + 64))

    def before(one: Column, many: Column, most: Column) -> Column:
        def of(_: Column, i: Column) -> Column:
            block, group = F.shiftright(i, 6), F.shiftright(i, 12)
            return combine(combine(over(most, F.lit(0), group), over(many, group * 64, block)),
                           over(one, block * 64, i))
        return F.transform(one, of)

    return named(values, lambda one: named(by_64(one), lambda many: named(
        by_64(many), lambda most: before(one, many, most))))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Array of all matches in order: ``start``, ``end`` (characters, end exclusive), ``found`` and what is around.

    ``before`` holds up to 24 characters, no further back than the match before; ``after`` holds one.
    """
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    nothing = F.lit("")

    def spans(parts: Column) -> Column:
        between, found = parts["between"], parts["found"]
        sizes = F.transform(between, lambda b, i: F.length(b) + F.length(F.coalesce(F.get(found, i), nothing)))

        def span(begin: Column, match: Column, i: Column) -> Column:
            start = F.get(begin, i) + F.length(F.get(between, i))
            before = F.concat(F.coalesce(F.get(found, i - 1), nothing), F.get(between, i))
            after = F.concat(F.get(between, i + 1), F.coalesce(F.get(found, i + 1), nothing))
            return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found"),
                            F.right(before, F.lit(24)).alias("before"), F.left(after, F.lit(1)).alias("after"))

        return named(running(sizes, lambda a, b: a + b), lambda begin: F.transform(found, lambda m, i: span(begin, m, i)))

    parts = F.struct(F.split(text, pattern, -1).alias("between"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(hint), named(parts, spans)).otherwise(empty)


def overlaps(spans: Column, span: Column) -> Column:
    """Whether a span overlaps one of an array of disjoint spans in order, found by halving."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(30))])
    begun = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(spans, n + step - 1)["start"] < span["end"], n + step).otherwise(n))
    return F.coalesce(F.get(spans, begun - 1)["end"] > span["start"], F.lit(False))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    """Whether a match of a fixed pattern counts."""
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits(found)).between(14, 19) & passes_luhn(digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(10, 15)
    return F.lit(True)


def _votes(kind: str, span: Column) -> list[Column]:
    cast = [valid(kind, span["found"]), span["found"].rlike(GAZETTEER[kind]), span["before"].rlike(CONTEXT),
            ~span["before"].rlike(r"[\p{L}\p{N}_=\"]$") & ~span["after"].rlike(r"^[\p{L}\p{N}_=\"]")]
    return [F.coalesce(vote, F.lit(False)).cast("int").alias(name) for vote, name in zip(cast, LABELERS, strict=True)]


def scan(documents: DataFrame) -> DataFrame:
    """``id``, ``base`` (valid matches) and ``proposed`` (further spans with the labelers' votes), in one pass."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("id", text.alias("text")).select(
        "id", *[matches(F.col("text"), PATTERNS[k], HINTS[k]).alias(k) for k in KINDS],
        *[matches(F.col("text"), PROPOSALS[k], PROPOSAL_HINTS[k]).alias(f"{k}_more") for k in KINDS])

    def kept(number: int, kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: valid(kind, s["found"])), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    def voted(number: int, kind: str) -> Column:
        return F.transform(f"{kind}_more", lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), *_votes(kind, s)))

    rows = rows.select("id", F.array(*[kept(i, k) for i, k in enumerate(KINDS)]).alias("kinds"),
                       F.concat(*[voted(i, k) for i, k in enumerate(KINDS)]).alias("proposed"))
    new = named(F.col("kinds"), lambda kinds: F.filter(
        "proposed", lambda p: ~F.exists(kinds, lambda spans: overlaps(spans, p))))
    return rows.select("id", F.sort_array(F.flatten("kinds")).alias("base"), "proposed", new.alias("new"))


def labeler_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Log odds of a real span: a constant, then for each labeler what a yes and what a no adds.

    Expectation-maximisation over vote patterns and their counts: a labeler is
    described by how often it says yes to real spans and to others. It starts
    from labelers that are right four times in five.
    """
    size = len(LABELERS)
    prior, hit, alarm = 0.5, [0.8] * size, [0.2] * size
    for _ in range(rounds):
        real = other = 1.0
        yes_real, yes_other = [0.8] * size, [0.2] * size
        for votes, count in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(h / a) if v else math.log((1 - h) / (1 - a)) for v, h, a in zip(votes, hit, alarm, strict=True))
            share = 1 / (1 + math.exp(-odds))
            real, other = real + count * share, other + count * (1 - share)
            for i, vote in enumerate(votes):
                yes_real[i] += vote * count * share
                yes_other[i] += vote * count * (1 - share)
        prior = real / (real + other)
        hit = [min(0.99, max(0.01, y / real)) for y in yes_real]
        alarm = [min(0.99, max(0.01, y / other)) for y in yes_other]
    out = [math.log(prior / (1 - prior))]
    for h, a in zip(hit, alarm, strict=True):
        out += [math.log(h / a), math.log((1 - h) / (1 - a))]
    return out


def train_classifier(scanned: DataFrame) -> tuple[float, list[float]]:
    """Intercept and coefficients (labelers, then kinds) of the span classifier."""
    votes = scanned.select(F.explode("proposed").alias("s")).groupBy("s.kind", *[f"s.{v}" for v in LABELERS]) \
        .agg(F.count("*").alias("n"))
    votes = saved(votes)
    patterns = [(tuple(r[v] for v in LABELERS), r["n"]) for r in votes.collect()]
    if not patterns:
        return 0.0, [0.0] * (len(LABELERS) + len(KINDS))
    weights = labeler_weights(sorted(patterns))
    odds = F.lit(weights[0])
    for i, name in enumerate(LABELERS):
        odds += F.when(F.col(name) == 1, weights[2 * i + 1]).otherwise(weights[2 * i + 2])
    real = 1 / (1 + F.exp(-odds))
    kinds = [(F.col("kind") == i).cast("int").alias(k) for i, k in enumerate(KINDS)]
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (real * F.col("n")).alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), ((1 - real) * F.col("n")).alias("weight"))))
    rows = VectorAssembler(inputCols=LABELERS + KINDS, outputCol="features").transform(
        votes.select(*LABELERS, *kinds, both.alias("b")).select(*LABELERS, *KINDS, "b.label", "b.weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(rows)
    return float(model.intercept), [float(x) for x in model.coefficients]


def personal_spans(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every row: ``doc_id``, ``base`` and ``spans``, arrays of ``start``, ``kind``, ``end``.

    ``kind`` is a position in ``KINDS``; positions count characters, the end is
    exclusive. ``base`` holds the valid matches of the fixed patterns, ``spans``
    these and what the classifier adds. Null and empty texts have none.
    """
    scanned = saved(scan(column_names(documents, {"id": id_column, "text": text_column})))
    intercept, coefficients = train_classifier(scanned)

    def real(span: Column) -> Column:
        odds = F.lit(intercept)
        for name, weight in zip(LABELERS, coefficients, strict=False):
            odds += span[name] * F.lit(weight)
        for i, weight in enumerate(coefficients[len(LABELERS):]):
            odds += F.when(span["kind"] == i, weight).otherwise(0.0)
        return (odds > 0) & (span["format"] == 1)

    added = F.transform(F.filter("new", real), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return scanned.select(F.col("id").alias("doc_id"), "base", F.sort_array(F.concat("base", added)).alias("spans"))


def _written(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping ones as one, by the kind of the first."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(wide: Column, start: Column, end: Column) -> Column:  # four bytes a character: no search for its place
        return F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")

    def replaced(state: Column) -> Column:
        wide, own, reach = state["wide"], state["spans"], state["reach"]
        pieces = F.transform(own, lambda s, i: F.when(s["start"] < F.get(reach, i), "").otherwise(
            F.concat(cut(wide, F.get(reach, i), s["start"]), names[s["kind"]])))
        end = F.array_max(F.transform(own, lambda s: s["end"]))
        rest = cut(wide, end, F.shiftright(F.octet_length(wide), 2))
        return F.concat(F.array_join(pieces, ""), rest)

    state = F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans"),
                     running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("reach"))
    return F.when(F.size(spans) > 0, named(state, replaced)).otherwise(text)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the fixed patterns' spans, and all spans."""
    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    counts = [count(i, k) for i, k in enumerate(KINDS)]
    return personal_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
