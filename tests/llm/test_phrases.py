"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airlake.llm import phrases


def brute_force(rows, least, top):
    words_of, grams = defaultdict(int), defaultdict(Counter)
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in (1, 2, 3):
                grams[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in grams.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), " ".join(p), a, f[p[:k]], f[p[k:]], score))
        for rank, (_, _, _, phrase, a, left, right, score) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase, a, left, right, words_of[lang], score))
    return sorted(out)


def corpus(seed, documents):
    r = random.Random(seed)
    words = ["Air", "quality", "é", "station", "the", "of", "ozone", "rain", "x1", "\x00", "ñu", "NOISE"]
    fixed = ["particulate matter", "air quality index", "of the"]
    rows = []
    for i in range(documents):
        parts = [r.choice(words if r.random() < 0.8 else fixed) + r.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"])
                 for _ in range(r.choice((0, 1, 5, 60)))]
        rows.append((i, "".join(parts), r.choice(["en", "es", None, "und"])))
    return rows + [(documents, None, "en"), (documents, "", None), (documents, "air quality " * 3000, "en")]


@pytest.mark.parametrize("shard_bytes", [1, 12 << 20])
def test_equals_counting_every_phrase(spark, monkeypatch, shard_bytes):
    rows = corpus(3, 400)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    got = phrases.find_phrases(docs, top=15)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 15)


def test_no_documents_give_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string, n bigint, word string")).count() == 0


@pytest.mark.parametrize("longest", [2, 3, 4, 5])
def test_index_counts_phrases_of_every_length(longest):
    tokens = np.random.default_rng(longest).integers(0, 6, 4000).astype(np.int32)
    expected = Counter()
    for size in range(2, longest + 1):
        expected.update(tuple(w) for w in np.lib.stride_tricks.sliding_window_view(tokens, size).tolist() if 0 not in w)
    found = {}
    for grams, counts in phrases.WordIndex(tokens, longest).phrases():
        found |= dict(zip(map(tuple, grams.tolist()), counts.tolist()))
    assert found == expected
