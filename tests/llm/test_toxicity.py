"""The insulting texts are made up for the test."""

import random

from airlake.llm.toxicity import ClauseScorer, score_toxicity


def weight(text, learned=()):
    return ClauseScorer(set(learned)).weigh(text)


def test_grammar_reads_clauses():
    plain, clauses = weight("what an idiot")
    assert (plain, clauses) == (1.0, 1)
    assert weight("you are an idiot")[0] > plain
    assert weight("that is not an idiot") == (0.0, 0)
    assert 0 < weight("someone said idiot")[0] < plain
    assert weight("we will hurt everyone")[0] > 1 and weight("it may hurt a bit") == (0.0, 0)
    assert weight("this is not true. idiot")[0] == plain  # negation ends with its clause
    assert weight("idiot. moron! fine") == (2.0, 2)
    assert weight("I am going to kill you")[0] == weight("we will hurt everyone")[0] == weight("kill yourself")[0] > 1
    assert weight("I don't think he is stupid") == weight("it isn’t pathetic") == weight("don't kill yourself") == (0.0, 0)
    assert weight("un bruit du stupid moteur")[0] == plain  # a French article, not a German address
    assert weight("") == (0.0, 0)
    assert weight("what a blarghous thing", ["blar"])[0] == 1.0


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_learned_insults_mark_held_out_documents(spark, documents, prose):
    r = random.Random(1)

    def text(i, toxic):
        words = prose(80, i).split(" ")
        for _ in range(4 * toxic):
            words.insert(r.randrange(len(words)), "zwar" + r.choice("abcdefghij") + r.choice(["k", "m", ""]))
        return " ".join(words)

    rows = [(i, text(i, i % 4 == 0)) for i in range(400)]
    found = score_toxicity(documents([*rows, (900, None), (901, "")]), labelled(spark, [(i, int(i % 4 == 0)) for i in range(200)])).collect()
    held_out = [r for r in found if r.doc_id >= 200]
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0 and r.doc_id < 900) for r in held_out)


def test_without_labels_the_listed_words_count(spark, documents):
    docs = documents([(1, "you idiot, you moron"), (2, "a fine day"), (None, None), (2, "a fine day")])
    for labels in ([], [(1, None), (None, 1), (2, 0)]):
        scores = {r.doc_id: r.score for r in score_toxicity(docs, labelled(spark, labels)).collect()}
        assert scores[1] > 0.3 > scores[2] == scores[None]
    assert score_toxicity(documents([]), labelled(spark, [])).count() == 0
