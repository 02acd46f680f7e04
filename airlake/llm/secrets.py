"""Finding credentials in documents, by known forms and by tests of randomness.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal
strings. Any other long run of token characters is tested for randomness: the encoding is inferred
from its characters, and three tests measure how far the run is from written text towards a random
string of that encoding: chi-squared uniformity over the alphabet, runs of one character class and
serial correlation. Their joint p-values pass a false-discovery control of their own for each range
of lengths, since short strings give weaker evidence.

Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import whole_text, written

#: Patterns after ``\G(.*?)``, which reads the text before each match: group 2 is the match itself.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
TOKEN = r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,})"
LEAST_VALUE = 6
#: Without its padding, a shorter run is too short to test.
LEAST_CHARS = 12
KINDS = ["assign", "access", "hex", "random"]

#: Encodings: the characters that infer it, its alphabet, and for written text in it the chance that
#: two characters are equal and that the next one is of another class (capital, small letter, digit).
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef", 0.2, 0.1),
    ("^[0-9A-F]+$", "0123456789ABCDEF", 0.2, 0.1),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.07, 0.1),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.07, 0.2),
]
#: Correlation of neighbouring characters' places in the alphabet, for written text.
TEXT_CORRELATION = 0.4
FALSE_DISCOVERIES = 0.001
#: p-values are counted in steps of a hundredth of a power of ten.
STEPS = 100

SPANS = "array<struct<start:int,end:int>>"


def _matches(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?s)\G(.*?)" + pattern), F.lit(group))


def _spans(text: Column, pattern: str) -> Column:
    """Start and end of each leftmost match, in code points, the end exclusive."""
    lengths = F.zip_with(_matches(text, pattern, 1), _matches(text, pattern, 2),
                         lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))

    def reach(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["size"]
        return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end"))).alias("spans"))

    spans = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), reach, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _with_evidence(found: DataFrame) -> DataFrame:
    """Add to each of ``tokens`` (start, end, token) its evidence against being written text.

    Evidence is -log10 of the p-value, in steps; ``band`` is the range of lengths. Each step below
    is a column of its own, so that Spark computes it once.
    """
    def encoding(plain: Column) -> Column:
        kinds = [F.struct(F.lit(chars).alias("chars"), F.lit(float(len(chars))).alias("letters"), F.lit(equal).alias("equal"),
                          F.lit(change).alias("change")) for _, chars, equal, change in ENCODINGS]
        return F.coalesce(*(F.when(plain.rlike(e[0]), k) for e, k in zip(ENCODINGS, kinds)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def neighbours(values: Column, combined) -> Column:
        return total(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), combined))

    def step(**columns):
        def extended(t: Column) -> Column:
            return F.struct(t["start"].alias("start"), t["end"].alias("end"), *(c(t).alias(name) for name, c in columns.items()))
        return F.transform("tokens", extended)

    def kept(name: str):
        return lambda t: t[name]

    def uniform(t: Column) -> Column:
        letters, excess = t["kind"]["letters"], t["n"] * (t["kind"]["letters"] * t["kind"]["equal"] - 1)
        chi_squared = letters / t["n"] * t["squares"] - t["n"]
        return (letters - 1 + excess - chi_squared) / F.sqrt(2 * (letters - 1) + 4 * excess)

    def runs(t: Column) -> Column:
        rate = t["kind"]["change"]
        return (t["changes"] - (t["n"] - 1) * rate) / F.sqrt((t["n"] - 1) * rate * (1 - rate))

    def serial(t: Column) -> Column:
        # A run of one character correlates fully.
        correlation = F.greatest(F.lit(-0.99), F.least(F.lit(0.99), F.coalesce(F.try_divide(t["pairs"], t["spread"]), F.lit(1.0))))
        return (F.atanh(F.lit(TEXT_CORRELATION)) - F.atanh(correlation)) * F.sqrt(t["n"] - 3)

    steps = [
        step(plain=lambda t: F.translate(t["token"], "-_=", "+/")),
        F.filter("tokens", lambda t: F.length(t["plain"]) >= LEAST_CHARS),
        step(plain=kept("plain"), kind=lambda t: encoding(t["plain"])),
        step(kind=kept("kind"), places=lambda t: F.transform(F.split(t["plain"], ""), lambda c: F.instr(t["kind"]["chars"], c).cast("double")),
             classes=lambda t: F.split(F.regexp_replace(F.regexp_replace(F.regexp_replace(
                 F.translate(t["plain"], "+/", ""), "[A-Z]", "A"), "[a-z]", "a"), "[0-9]", "0"), "")),
        step(kind=kept("kind"), places=kept("places"), n=lambda t: F.size(t["places"]).cast("double"),
             mean=lambda t: total(t["places"]) / F.size(t["places"]),
             changes=lambda t: neighbours(t["classes"], lambda a, b: F.when(a != b, 1.0).otherwise(0.0)),
             squares=lambda t: total(F.transform(F.array_distinct(t["places"]), lambda p: F.pow(
                 F.size(F.filter(t["places"], lambda q: q == p)).cast("double"), F.lit(2.0))))),
        step(kind=kept("kind"), n=kept("n"), changes=kept("changes"), squares=kept("squares"),
             spread=lambda t: total(F.transform(t["places"], lambda p: (p - t["mean"]) * (p - t["mean"]))),
             pairs=lambda t: neighbours(t["places"], lambda a, b: (a - t["mean"]) * (b - t["mean"]))),
        step(z=lambda t: (uniform(t) + runs(t) + serial(t)) / F.sqrt(F.lit(3.0))),
        step(p=lambda t: F.greatest(_upper_tail(t["z"]), F.lit(1e-300))),
        step(evidence=lambda t: F.floor(-F.log10(t["p"]) * STEPS).cast("int"), band=lambda t: F.floor(F.log2(t["end"] - t["start"])).cast("int")),
    ]
    for tokens in steps:
        found = found.withColumn("tokens", tokens)
    return found


def _thresholds(found: DataFrame) -> dict[int, int]:
    """By range of lengths, the least evidence that keeps false discoveries in bounds.

    The Benjamini-Hochberg rule on counted p-values: one row for each range and step.
    """
    return {r.band: r.least for r in
            found.select(F.explode("tokens").alias("t")).groupBy("t.band", "t.evidence").count()
            .selectExpr("band", "evidence", "sum(count) over (partition by band order by evidence desc) as passed",
                        "sum(count) over (partition by band) as all")
            .filter(F.pow(F.lit(10.0), -F.col("evidence") / STEPS) <= F.col("passed") * FALSE_DISCOVERIES / F.col("all"))
            .groupBy("band").agg(F.min("evidence").alias("least")).collect()}


def find_secrets(documents: DataFrame) -> DataFrame:
    """Where each text holds secrets.

    Returns doc_id and ``found``, an array of kind, start and end by start, with positions in code
    points and the end exclusive. Kinds: assign, access, hex, and random for runs that only the
    tests of randomness find; these never overlap the others. Null and empty texts hold nothing;
    rows that repeat a doc_id are searched each.
    """
    text = F.col("text")
    texts = documents.select("doc_id", whole_text().alias("text"))
    values = F.when(text.rlike(ASSIGN), _matches(text, ASSIGN, 3)).otherwise(F.array().cast("array<string>"))
    long_enough = F.zip_with(_spans(text, ASSIGN), values, lambda s, v: F.when(F.length(v) >= LEAST_VALUE, s))

    def with_token(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.substring(text, span["start"] + 1, span["end"] - span["start"]).alias("token"))

    found = written(texts.select(
        "doc_id", F.filter(long_enough, lambda s: s.isNotNull()).alias("assign"), _spans(text, ACCESS).alias("access"),
        _spans(text, HEX).alias("hex"), F.transform(_spans(text, TOKEN), with_token).alias("tokens")))
    found = written(_with_evidence(found))
    thresholds = _thresholds(found)
    least = F.array([F.lit(thresholds.get(band, 2**31 - 1)) for band in range(32)])

    def of_kind(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end")))

    known = F.concat(*(of_kind(k, F.col(k)) for k in KINDS[:3]))
    random = F.filter("tokens", lambda t: (t["evidence"] >= F.get(least, t["band"])) & ~F.exists(
        known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.select("doc_id", F.transform(
        F.array_sort(F.concat(known, of_kind("random", random))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))
