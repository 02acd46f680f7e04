"""The damaged texts are made up for the test."""

import random

import numpy as np

from airlake.llm.quality import ABSTAIN, GOOD, POOR, estimate_posteriors, keep_good, score_quality


def damaged(text, kind):
    words = text.split()
    return [text.upper().replace(" ", "!! "), " ".join(w for w in words[:20] for _ in range(12)), " ".join(w + "$$$" for w in words),
            " | ".join(words), "buy now here\n" * 40][kind]


def test_damaged_documents_go_and_clean_ones_stay(documents, prose):
    rows = [(i, prose(40 + i, i)) for i in range(300)]
    rows += [(1000 + i, damaged(prose(120, 500 + i), i % 5)) for i in range(60)]
    found = {r.doc_id: r.kept for r in score_quality(documents(rows)).collect()}
    assert len(found) == 360
    assert sum(found[i] for i in range(300)) >= 297
    assert sum(not found[1000 + i] for i in range(60)) >= 57


def test_scripts_without_blanks_are_kept(documents, prose):
    r = random.Random(2)
    chinese = ["".join(chr(r.randrange(0x4E00, 0x5000)) + r.choice(["", "", "", "", "", "、", "。\n"]) for _ in range(300)) for _ in range(30)]
    rows = [(i, prose(40 + i, i)) for i in range(200)] + [(1000 + i, damaged(prose(120, 500 + i), i % 5)) for i in range(40)]
    rows += [(2000 + i, t) for i, t in enumerate(chinese)]
    found = {r.doc_id: r.kept for r in score_quality(documents(rows)).collect()}
    assert all(found[2000 + i] for i in range(30)) and sum(found[1000 + i] for i in range(40)) <= 2


def test_posteriors_weigh_labellers_by_their_accuracy():
    g, p, a = GOOD, POOR, ABSTAIN
    patterns = np.array([[g, g, g], [p, g, g], [g, p, g], [g, g, p], [p, p, g], [a, a, a]])
    chance = estimate_posteriors(patterns, np.array([900.0, 40.0, 30.0, 1.0, 20.0, 5.0]))
    assert chance[0] > 0.9 and chance[1] < 0.5 and chance[2] < 0.5 and chance[4] < 0.1


def test_odd_tables_keep_their_columns(documents, prose):
    docs = documents([(None, None), (1, ""), (2, prose(100, 1)), (2, prose(100, 1)), (3, "x" * 200_000)])
    assert score_quality(docs).count() == 5
    assert keep_good(docs).columns == docs.columns
    assert keep_good(documents([])).count() == 0
