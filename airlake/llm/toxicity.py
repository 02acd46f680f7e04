"""Toxicity by a weighted grammar of clauses.

Words become symbols: insults, harm, intent, targets, negations and reporting verbs. A cascade of
finite-state transducers then rewrites each clause: harm after intent, and harm that readers are told to
do themselves, become a threat, what is negated becomes harmless, what is reported counts less, what is aimed at someone counts more, and
the last machine weighs what is left. The machines are composed into one before any text is read.

Which words insult is learned from labelled documents, beside a short list of plain ones: words,
and stems that many words begin with, which occur far more often in toxic documents than chance
allows. So is the step from a document's clause weights to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import whole_text, written

WORD, END, TARGET, NOT, SAID, INTENT, SELF, HARM, INSULT, THREAT, REPORTED, AIMED = range(12)
SYMBOLS = range(12)
#: Words, contracted negations whole, and the marks that end a clause.
TOKENS = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t\b)?|[.!?;\n]")

#: Words of each symbol, in English, German, Spanish and French.
VOCABULARY = {
    END: ". ! ? ; \n",
    TARGET: "you your he she they him her them dich dir ihr tú usted ellos tu vous ils",
    NOT: "not never no cannot nicht kein keine nunca jamás pas jamais",
    SAID: "said says called calls wrote claimed quoted sagte nannte dijo llamó dit appelé",
    INTENT: "will going gonna shall should must werde voy vais",
    SELF: "yourself yourselves",
    HARM: "kill hurt beat burn shoot stab destroy töten matar tuer",
    INSULT: "idiot moron scum trash stupid pathetic worthless loser disgusting",
}
CONTRACTED = ("n't", "n’t")
WEIGHTS = {INSULT: 1.0, THREAT: 1.5, REPORTED: 0.3, AIMED: 1.5}
STEM_LETTERS = range(4, 8)
#: Log-likelihood ratio, in nats, from which a word or stem counts as an insult.
LEAST_EVIDENCE = 15.0
LEAST_HOLDERS = 5
#: Toxic documents for each clean one.
LEAST_RATIO = 30
REMEMBERED_WORDS = 500_000

#: From a state and a symbol to the next state, the symbol put out and its weight.
Machine = dict[tuple[int, int], tuple[int, int, float]]


def rewriting(trigger: int, reach: int, changes: dict[int, int]) -> Machine:
    """Changes symbols that stand up to ``reach`` words after a trigger in the same clause."""
    def move(left: int, symbol: int) -> tuple[int, int, float]:
        out = changes.get(symbol, symbol) if left else symbol
        return reach if symbol == trigger else 0 if symbol == END else max(left - 1, 0), out, 0.0

    return {(left, s): move(left, s) for left, s in product(range(reach + 1), SYMBOLS)}


def composed(first: Machine, second: Machine) -> Machine:
    """The machine that feeds what ``first`` puts out to ``second``."""
    states, moves = {(0, 0): 0}, {}
    waiting = [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        for s in SYMBOLS:
            a_next, between, a_weight = first[a, s]
            b_next, out, b_weight = second[b, between]
            if (a_next, b_next) not in states:
                states[a_next, b_next] = len(states)
                waiting.append((a_next, b_next))
            moves[states[a, b], s] = states[a_next, b_next], out, a_weight + b_weight
    return moves


def clause_grammar() -> Machine:
    grammar = rewriting(INTENT, 4, {HARM: THREAT})
    for machine in (rewriting(HARM, 1, {SELF: THREAT}),
                    rewriting(NOT, 5, {INSULT: WORD, THREAT: WORD}),
                    rewriting(SAID, 6, {INSULT: REPORTED, THREAT: REPORTED}),
                    rewriting(TARGET, 4, {INSULT: AIMED, THREAT: AIMED}),
                    {(0, s): (0, s, WEIGHTS.get(s, 0.0)) for s in SYMBOLS}):
        grammar = composed(grammar, machine)
    return grammar


class WordSymbols(dict):
    """Symbol of each word, found once and remembered."""

    def __init__(self, learned: set[str]):
        self.update((w, s) for s, words in VOCABULARY.items() for w in words.split(" "))
        self.learned, self.fixed = learned, dict(self)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.update(self.fixed)
        self[word] = s = (NOT if word.endswith(CONTRACTED) else INSULT if any(t in self.learned for t in terms(word))
                          else self.fixed.get(word, WORD))
        return s


def terms(word: str) -> list[str]:
    """The word itself, marked by a blank, and its stems."""
    return [word + " ", *(word[:n] for n in STEM_LETTERS if n <= len(word))]


class ClauseScorer:
    def __init__(self, learned: set[str]):
        self.learned, self.symbols, self.grammar = learned, WordSymbols(learned), clause_grammar()

    def __reduce__(self):
        return ClauseScorer, (self.learned,)

    def weigh(self, text: str) -> tuple[float, int]:
        """Weight of all clauses of a text, and how many have any."""
        symbols = [self.symbols[w] for w in TOKENS.findall(text.lower())]
        if not symbols or max(symbols) < HARM:
            return 0.0, 0
        total, clause, matched, state = 0.0, 0.0, 0, 0
        for s in [*symbols, END]:
            state, _, weight = self.grammar[state, s]
            clause += weight
            if s == END:
                total, matched, clause = total + clause, matched + (clause > 0), 0.0
        return total, matched


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(text, toxic) of at most ``rows`` documents with either label, by a hash of their ids.

    Of near-copies, which share their least hash of three words, one stays: the words of a text that
    was copied often would else look telling.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for t in (0, 1)]
    ids = written(chosen[0].unionByName(chosen[1]))  # at most 2 * rows ids
    least = F.array_min(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    return written(documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(ids), "doc_id")
                   .withColumn("words", F.split("text", r"\s+")).withColumn("least", least).dropDuplicates(["least"]).select("text", "toxic"))


def learn_insults(sample: DataFrame) -> set[str]:
    """Words and stems that occur in toxic documents more often than chance allows.

    Each different word counts for its stems, once a document.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            holders: Counter = Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = Counter(t for w in set(TOKENS.findall(text.lower())) for t in terms(w))
                seen[toxic].update(found)
                holders.update(found.keys() if toxic else ())
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in (seen[0], seen[1], holders))],
                ["term", "clean", "toxic", "holders"])

    clean, toxic = sample.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not clean or not toxic:
        return set()
    share = toxic / (clean + toxic)
    seen = F.col("clean") + F.col("toxic")
    evidence = (F.col("toxic") * F.ln(F.col("toxic") / (seen * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    counted = (sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "term string, clean bigint, toxic bigint, holders bigint").groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic", "holders"))))
    telling = (F.col("holders") >= LEAST_HOLDERS) & (F.col("toxic") > LEAST_RATIO * F.col("clean")) & (evidence >= LEAST_EVIDENCE)
    return {r.term for r in counted.filter(telling).select("term").collect()}


def evidence_of(total: float, matched: int) -> list[float]:
    return [1.0, np.log1p(max(total, 0.0)), np.log1p(matched)]


def fit_chances(rows: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (toxic - p) - ridge * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """Chance of each text being toxic, as ``labels`` (doc_id, toxic 0 or 1) mark it.

    Learns from at most ``sample_rows`` labelled documents of either kind. Returns doc_id, score
    (0 to 1), clause_weight and clauses, the matched ones. Null and empty texts have no clauses and
    get the score of clean ones; rows that repeat a doc_id are scored each. Without labels of both
    kinds only the listed words count, at fixed chances.
    """
    sample = labelled_sample(documents, labels, sample_rows)
    scorer = ClauseScorer(learn_insults(sample))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [scorer.weigh(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array([w for w, _ in weights], pa.float64()),
                                              pa.array([n for _, n in weights], pa.int64())], ["doc_id", "clause_weight", "clauses"])

    schema = "doc_id bigint, clause_weight double, clauses bigint"
    known = sample.select(F.col("toxic").cast("bigint"), "text").mapInArrow(weigh, schema).collect()  # at most 2 * sample_rows
    toxic = np.array([r.doc_id for r in known], dtype=float)
    weights = np.array([-4.0, 4.0, 0.0])
    if 0 < toxic.sum() < len(toxic):
        weights = fit_chances(np.array([evidence_of(r.clause_weight, r.clauses) for r in known]), toxic)
    start, by_weight, by_clauses = map(float, weights)
    logit = start + by_weight * F.log1p(F.greatest("clause_weight", F.lit(0.0))) + by_clauses * F.log1p("clauses")
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")).mapInArrow(weigh, schema)
            .select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "clause_weight", "clauses"))
