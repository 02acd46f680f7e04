"""The damaged texts are made up for the test."""

import numpy as np

import corpus_pipeline


def test_stages_decide_in_turn(spark, documents, prose, tmp_path):
    item = prose(40, 77)
    rows = [(i, prose(150, i), f"source {i % 3}") for i in range(60)]
    rows += [(100 + i, f"{prose(150, i)} " if i % 2 else prose(150, i).replace(".", ". "), "copies") for i in range(10)]
    rows += [(200 + i, prose(90, 300 + i).replace(" ", "$$$ "), "poor") for i in range(12)] + [(300, f"{prose(60, 5)} {item}", "leak")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60))
    assert kept[0] == clean | set(range(100, 110)) | {300}
    assert kept[1] == clean | {300} and kept[2] == clean and kept[3] <= clean
    result = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.start for r in result] == [0, *np.cumsum([r.n_tokens for r in result])[:-1].tolist()]
    assert {r.doc_id for r in result} == kept[3]


def test_near_duplicates_go_by_row(spark, documents, prose):
    a, b, c = prose(80, 1), prose(80, 2), prose(80, 3)
    rows = [(1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (5, c), (7, prose(80, 4)), (7, prose(80, 4)), (8, None), (9, "")]
    found = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted([(1, a), (2, b), (5, c), (7, prose(80, 4)), (8, None)])
    unnamed = corpus_pipeline.drop_near_duplicates(spark, documents([(None, a), (None, a), (None, b)]), "")
    assert sorted(r.text for r in unnamed.collect()) == sorted([a, b])
    assert corpus_pipeline.drop_near_duplicates(spark, documents([]), "").count() == 0
