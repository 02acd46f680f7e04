"""A quality classifier trained without labels.

Simple labellers look at a document's symbols, capitals, repetition and words. Each votes good or
poor, or abstains. Expectation-maximisation over the votes of all documents estimates how often
each labeller is right, and from that how likely each pattern of votes is to mean a good document.
These posteriors train a linear scorer over hashed byte trigrams and the labellers' measurements,
which then judges every document, also where the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import whole_text, written

#: Labellers: a document is good up to the first bound of a measurement, and poor from the second.
LABELLERS = {
    "symbols": (0.12, 0.18),  # symbols, among all bytes
    "lone_symbols": (0.1, 0.2),  # single symbols, among words
    "capitals": (0.15, 0.35),  # capitals, among ASCII letters
    "repeated_neighbours": (0.05, 0.2),  # words that equal the one before
    "repeated_words": (0.8, 0.93),  # words that occurred before, among the first thousand and each next
    "repeated_lines": (0.3, 0.5),  # lines that occurred before
    "word_bytes": (14.0, 25.0),  # bytes in a word on average; open for scripts that set no blanks between words
}
UNKNOWN_WORD_BYTES = 19.5
GOOD, POOR, ABSTAIN = 1, 0, 2
WORD_BLOCK = 1000

TRIGRAMS = 1 << 14
#: Steps into which each measurement is cut to become a feature.
GRADES = 16
FEATURES = TRIGRAMS + len(LABELLERS) * GRADES
PIECE = 1 << 20


def _others(chars: bytes) -> bytes:
    """All other bytes: deleting them leaves ``chars``."""
    return bytes(set(range(256)) - set(chars))


LONE_SYMBOLS = {bytes([c]) for c in range(33, 127) if not chr(c).isalnum()}
SYMBOLS = _others(b"".join(LONE_SYMBOLS))
CAPITALS = _others(bytes(range(65, 91)))
LETTERS = _others(bytes([*range(65, 91), *range(97, 123)]))
#: First bytes of all characters, and of those of three bytes or more, such as Chinese, Japanese and Thai ones.
FIRST_BYTES = _others(bytes([*range(128), *range(0xC0, 256)]))
WIDE = _others(bytes(range(0xE0, 256)))


def word_bytes(text: bytes, words: list[bytes]) -> float:
    """Average length of the words, or a length that tells nothing where most characters are wide."""
    average = sum(map(len, words)) / len(words)
    if average > LABELLERS["word_bytes"][0] and 2 * len(text.translate(None, WIDE)) > len(text.translate(None, FIRST_BYTES)):
        return UNKNOWN_WORD_BYTES
    return average


def measurements(text: bytes) -> list[float]:
    """One number for each labeller; all are 0 for a text without words."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * len(LABELLERS)
    blocks = [words[i:i + WORD_BLOCK] for i in range(0, len(words), WORD_BLOCK)]
    return [
        len(text.translate(None, SYMBOLS)) / len(text),
        sum(map(LONE_SYMBOLS.__contains__, words)) / len(words),
        len(text.translate(None, CAPITALS)) / max(len(text.translate(None, LETTERS)), 1),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        1 - sum(len(set(b)) for b in blocks) / len(words),
        1 - len(set(lines)) / len(lines),
        word_bytes(text, words),
    ]


def votes(measured: list[float]) -> list[int]:
    return [GOOD if m <= good else POOR if m >= poor else ABSTAIN for m, (good, poor) in zip(measured, LABELLERS.values())]


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each pattern of votes means a good document, by expectation-maximisation.

    Labellers are taken to err independently among good documents, and among the poor ones of each
    kind: a poor document rarely shows every fault, so there is one kind for each labeller's fault.
    """
    voted = patterns[:, :, None] == np.arange(3)
    faults = (patterns == POOR).astype(float)
    kinds = np.column_stack([~faults.any(axis=1), faults]) + 0.001  # good documents come first
    kinds /= kinds.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weights = kinds * counts[:, None]
        seen = np.einsum("pk,plv->klv", weights, voted) + 0.01
        rates = np.log(seen / seen.sum(axis=2, keepdims=True))
        logs = np.log(weights.sum(axis=0) + 0.01) + np.einsum("plv,klv->pk", voted, rates)
        kinds = np.exp(logs - logs.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0]


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams with their shares of the text, and one grade of each measurement."""
    counts = np.zeros(TRIGRAMS)
    for start in range(0, len(text), PIECE):
        counts += np.bincount(_trigrams(text[start:start + PIECE + 2]), minlength=TRIGRAMS)
    used = np.flatnonzero(counts)
    return np.concatenate([used, _grades(measurements(text))]), np.concatenate(
        [counts[used] / max(len(text), 1) * 10, np.ones(len(LABELLERS))])


def _trigrams(text: bytes) -> np.ndarray:
    b = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, dtype=np.int64)
    packed = b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]
    return (packed * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def _grades(measured: list[float]) -> np.ndarray:
    """Grades grow with a measurement, with the middle of the labeller's bounds halfway."""
    grade = [min(int(m / (good + poor) * GRADES), GRADES - 1) for m, (good, poor) in zip(measured, LABELLERS.values())]
    return TRIGRAMS + np.arange(len(LABELLERS)) * GRADES + grade


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a logistic model, by gradient descent with adapted steps; the last is the constant."""
    index = np.concatenate([r[0] for r in rows])
    value = np.concatenate([r[1] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    weights, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for i in range(1, rounds + 1):
        logit = np.bincount(row, weights=value * weights[index], minlength=len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-logit)) - target
        slope = np.append(np.bincount(index, weights=value * error[row], minlength=FEATURES), error.sum()) / len(rows) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return weights


class QualityScorer:
    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, text: str | None) -> float:
        """Chance that a text is good."""
        raw = (text or "").encode()
        total = sum(self.weights.take(_trigrams(raw[i:i + PIECE + 2])).sum() for i in range(0, len(raw), PIECE))
        logit = total / max(len(raw), 1) * 10 + self.weights[_grades(measurements(raw))].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def fit_quality(documents: DataFrame, sample_rows: int = 3000) -> QualityScorer:
    """Estimate the labellers on all documents and train the scorer.

    The scorer learns from at most ``sample_rows`` documents likely to be good and as many likely
    to be poor, chosen by a hash of their texts. An empty table gives a scorer of even chances.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [votes(measurements(t.encode())) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([bytes(v) for v in cast], pa.binary())], ["key", "votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.encode()) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array([i.astype("<i4").tobytes() for i, _ in rows], pa.binary()),
                                              pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary())], ["good", "index", "value"])

    texts = documents.select(F.xxhash64(whole_text()).alias("key"), whole_text().alias("text"))
    voted = written(texts.mapInArrow(vote, "key bigint, votes binary"))
    patterns = voted.groupBy("votes").count().collect()  # at most 3 ** len(LABELLERS)
    if not patterns:
        return QualityScorer(np.zeros(FEATURES + 1))
    posteriors = estimate_posteriors(np.array([list(p.votes) for p in patterns]), np.array([p["count"] for p in patterns], dtype=float))
    table = documents.sparkSession.createDataFrame(
        [(p.votes, float(c)) for p, c in zip(patterns, posteriors)], "votes binary, good double")
    distinct = voted.dropDuplicates(["key"]).join(F.broadcast(table), "votes").select("key", "good")
    chosen = [distinct.filter(side).orderBy("key").limit(sample_rows) for side in ("good >= 0.5", "good < 0.5")]
    ids = written(chosen[0].unionByName(chosen[1]))  # at most 2 * sample_rows
    sample = (texts.join(F.broadcast(ids), "key").dropDuplicates(["key"]).select("good", "text")
              .mapInArrow(describe, "good double, index binary, value binary").collect())
    return QualityScorer(fit_scorer([(np.frombuffer(r["index"], "<i4"), np.frombuffer(r["value"], "<f4")) for r in sample],
                                    np.array([r.good for r in sample])))


def score_quality(documents: DataFrame, sample_rows: int = 3000) -> DataFrame:
    """Chance that each text is good, as (doc_id, score, kept).

    Null and empty texts are scored like any other, by measurements of 0. Rows that repeat a doc_id
    are scored each.
    """
    scorer = fit_quality(documents, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([scorer.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")
            .withColumn("kept", F.col("score") >= 0.5))


def keep_good(documents: DataFrame, sample_rows: int = 3000) -> DataFrame:
    """The documents, all columns kept, that are more likely good than poor."""
    scorer = fit_quality(documents, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t) >= 0.5 for t in batch["text"].to_pylist()], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
