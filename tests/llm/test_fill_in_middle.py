"""Fill-in-the-middle outputs against cuts found token by token, and back to the original texts."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from airlake.llm.fill_in_middle import TokenBounds, WaveletMatrix, fill_in_middle, original_text

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cutting_token_by_token(documents, prose):
    odd = ["", None, "a", "é", " ", "word", "a1b", "<", "<<S", "P><", "x<P>y", "<M>", "ñandú 😀 zwölf\n\n\tfin.", "\x00\r\n", "日本語のテキスト", "a" * 5000, "!?" * 4000]
    rows = [(i, t) for i, t in enumerate(odd * 12)] + [(7, "same id, other text"), (7, "same id, other text"), (None, "no id at all")]
    rows += [(1000 + i, prose(words, i)) for i, words in enumerate([3, 50, 400] * 30 + [60_000])]
    got = fill_in_middle(documents(rows))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr(expected(*r)) for r in rows)
    assert {r.form for r in got.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    restored = got.select("doc_id", original_text().alias("text"))
    texts = documents(rows).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert restored.exceptAll(texts).isEmpty() and texts.exceptAll(restored).isEmpty()


def test_no_documents(documents):
    assert fill_in_middle(documents([])).count() == 0


def test_ranks_equal_counting():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    for length in (0, 1, 63, 64, 65, 1000):
        matrix, places = WaveletMatrix(values[:length], 3), np.arange(length + 1)
        for value in range(8):
            assert matrix.rank(value, places).tolist() == [int((values[:p] == value).sum()) for p in places]


def test_tokens_do_not_cross_texts():
    bounds = TokenBounds(["ab", "cd e", "", "f"])
    assert bounds.counts.tolist() == [1, 3, 0, 1]
    assert bounds.cut_after(np.array([0, 2, 0, 1])).tolist() == [0, 3, 0, 1]
