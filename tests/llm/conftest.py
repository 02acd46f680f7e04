import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented prose of a number of words, with lines and sentences."""
    syllables = "ka lo mi ren tu sho var el ip dor um fen gra sil bo".split()

    def write(words: int, seed: int) -> str:
        r = random.Random(seed)
        out = ["".join(r.choices(syllables, k=r.choice((1, 1, 2, 3)))) for _ in range(words)]
        return " ".join(w + r.choice(["", "", "", "", ",", ".", ".\n"]) for w in out).replace("\n ", "\n")
    return write
