import functools
import math
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airlake.llm import suffix_tree
from airlake.llm.suffix_tree import DEPTH, LEAST_DIVERGENCE, fit_suffix_tree, plain_bytes, score_documents


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.fixture(scope="module")
def rows(prose):
    return [(i, prose(20 + 13 * i, i)) for i in range(60)] + [(100, None), (101, ""), (102, "É É ka\x0blo"), (103, "ka " * 40_000)]


def test_counts_and_base_scores(documents, rows):
    learned = Counter(t for i, text in rows if i % 3 for t in tokens(text))
    n, distinct = sum(learned.values()), len(learned)
    for r in score_documents(documents(rows), F.col("doc_id") % 3 != 0).collect():
        words = tokens(dict(rows)[r.doc_id])
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 3 != 0, len(words), sum(w in learned for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((learned[w] + 1) / (n + distinct + 1)) for w in words), rel_tol=1e-9)


def test_held_out_text_is_likelier_than_scrambled_text(documents, prose):
    held_out = {i: prose(200, i) for i in range(500, 520)}
    scrambled = {i + 100: t[::-1] for i, t in held_out.items()}
    train = {i: prose(300, i) for i in range(100)}
    found = {r.doc_id: r.score / r.n_tokens for r in score_documents(
        documents([*train.items(), *held_out.items(), *scrambled.items()]), F.col("doc_id") < 500).collect()}
    assert all(found[i] > found[i + 100] + 0.5 for i in held_out)


def test_tree_reads_the_longest_known_suffix_and_its_chances_sum_to_one(documents, rows):
    tree = fit_suffix_tree(documents(rows).select(F.coalesce("text", F.lit("")).alias("text")))
    states = np.arange(len(tree.moves) // tree.letters)
    shares = np.column_stack([10.0 ** tree.move(states, np.full(len(states), i))[1] for i in range(tree.letters)])
    unseen = 256 - (tree.letters - 1)
    assert np.allclose(shares[:, 1:].sum(axis=1) + unseen * shares[:, 0], 1, atol=1e-4)
    text, _ = plain_bytes(pa.array([rows[5][1], rows[40][1]]))
    slow, state = [], np.zeros(1, dtype=np.int64)
    for at, byte in enumerate(text):
        state, log = tree.move(state, tree.letter[[byte]])
        slow.append(log[0] if at >= DEPTH else 0.0)
    assert np.allclose(tree.reached(text)[1:len(text) + 1], np.cumsum(slow), atol=1e-2)


@pytest.mark.parametrize("together", [1 << 20, 7])  # with 7, most contexts are spread over several buckets
def test_scores_equal_those_of_a_plain_model(documents, prose, together):
    texts = {i: prose(150, i) + " the cat sat on the mat" for i in range(30)} | {30: "", 31: "the", 32: "the cat sat on a mat"}
    runs = Counter()
    for i, text in texts.items():
        words = tokens(text) if i % 5 else []
        runs.update(tuple(words[at:at + n]) for n in (1, 2, 3) for at in range(len(words) - n + 1))
    plain = {run[0] or "": n for run, n in runs.items() if len(run) == 1}
    total, distinct = sum(plain.values()), len(plain)
    every = sorted({w or "" for text in texts.values() for w in tokens(text)})
    tree = fit_suffix_tree(documents([(0, "")]).sparkSession.createDataFrame(list(plain.items()), "text string, n bigint"))
    spelled = dict(zip(every, 10 ** tree.spelled(pa.array(every))))
    followers = {}
    for run, n in runs.items():
        if len(run) > 1 and n > 1:
            followers.setdefault(run[:-1], {})[run[-1]] = n

    @functools.cache
    def rest(context):
        n, seen = runs[context], followers.get(context, {})
        left = (n - sum(seen.values()) + 0.5 * len(seen)) / n
        gain = sum(k * math.log((k - 1.5) / (n - 1) / 2 ** (round(8 * math.log2(chance(context[1:], w))) / 8)) for w, k in seen.items())
        return left if seen and gain + (n - sum(seen.values())) * math.log(left) >= LEAST_DIVERGENCE * n else None

    @functools.cache
    def chance(context, word):
        if not context:
            return (plain.get(word or "", 0) + distinct * spelled[word or ""]) / (total + distinct)
        shorter = chance(context[1:], word)
        if runs[context] < 2 or rest(context) is None:
            return shorter
        return max(followers[context].get(word, 0) - 0.5, 0) / runs[context] + rest(context) * shorter

    assert any(len(c) == 2 and rest(c) for c in followers)
    for r in score_documents(documents(list(texts.items())), F.col("doc_id") % 5 != 0, together=together).collect():
        words = tokens(texts[r.doc_id])
        expected = sum(math.log10(chance(tuple(words[max(at - 2, 0):at]), w)) for at, w in enumerate(words))
        assert math.isclose(r.score, expected, rel_tol=1e-4)


def test_the_word_before_carries_the_score(documents):
    r = random.Random(4)
    follower = {f"first{i}": f"second{(i * 7) % 40}" for i in range(40)}

    def text(pairs):
        return " ".join(f"{a} {b}" for a, b in pairs)

    train = [(i, text((a, follower[a]) for a in r.choices(list(follower), k=50))) for i in range(100)]
    drawn = r.choices(list(follower), k=50)
    usual, swapped = text((a, follower[a]) for a in drawn), text((a, follower[b]) for a, b in zip(drawn, drawn[1:] + drawn[:1]))
    found = {d.doc_id: d.score for d in score_documents(documents([*train, (500, usual), (501, swapped)]), F.col("doc_id") < 500).collect()}
    assert found[500] > found[501] + 50  # the same words in another order
    assert found[500] / 50 > -2.2  # 40 pairs, each nearly as likely as it occurs


def test_chances_after_a_word_sum_to_one_at_most(documents):
    train = [(i, "a b a c a b d") for i in range(20)]
    held_out = {100 + i: f"a {w}" for i, w in enumerate("abcd")} | {200: "a"}
    found = {d.doc_id: d.score for d in score_documents(documents([*train, *held_out.items()]), F.col("doc_id") < 100).collect()}
    # By the end after each word: "b" is followed by the end never, "d" always; all texts together can't exceed one.
    assert sum(10 ** found[i] for i in held_out) <= 1


def test_odd_tables(documents):
    assert score_documents(documents([]), F.lit(True)).count() == 0
    untrained = score_documents(documents([(None, "a b"), (None, "a b"), (2, "")]), F.lit(None).cast("boolean")).collect()
    assert [(r.n_known, r.train_tokens, r.training) for r in untrained] == [(0, 0, False)] * 3 and all(r.score < 0 for r in untrained)


def test_very_long_unknown_words_have_a_chance(documents):
    found = score_documents(documents([(1, "a b"), (2, "a b"), (3, "xy" * 5000)]), F.col("doc_id") < 3).collect()
    assert all(math.isfinite(r.score) for r in found) and min(r.score for r in found) < -5000


def test_scoring_takes_little_memory_for_each_word(monkeypatch, spark):
    monkeypatch.setattr(suffix_tree, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    r = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in r.zipf(1.3, 1000) % 50_000) for _ in range(500)]
    rows = pa.record_batch([pa.array(range(500)), pa.array(texts), pa.array(np.ones(500, np.int32))], ["doc_id", "text", "training"])
    shard = pa.Table.from_batches(suffix_tree._store(1)([rows]))
    words = shard.filter(pa.compute.equal(shard["kind"], suffix_tree.WORDS))
    tree = fit_suffix_tree(spark.createDataFrame([(t,) for t in texts[:5]], "text string"))
    spelled = pa.Table.from_batches(suffix_tree._spell(SimpleNamespace(value=tree))(words.to_batches()))
    counted = suffix_tree._count_words(1)(words)
    known = pa.concat_tables([shard.filter(pa.compute.equal(shard["kind"], suffix_tree.TEXTS)), spelled,
                              counted.filter(pa.compute.is_valid(counted["shard"]))])
    model = suffix_tree.Model(500_500, 50_000, 3, 1, 1 << 20)
    answers = suffix_tree._count_runs(2, 1, False)(suffix_tree._Shard(known, model).questions(0, 2))
    known = pa.concat_tables([known, answers])
    tracemalloc.start()
    suffix_tree._Shard(known, model).questions(0, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 500_500  # bytes, for texts of 500,500 words and ends
