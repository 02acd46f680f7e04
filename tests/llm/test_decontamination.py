import random

import numpy as np

from airlake.llm import decontamination
from airlake.llm.decontamination import drop_contaminated, edit_distance_within, find_passages


def slow_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def edited(text, share, r):
    out = list(text)
    for _ in range(int(share * len(text))):
        at = r.randrange(len(out))
        out[at:at + r.choice((0, 1, 1))] = r.choice(("", "z", "q"))
    return "".join(out)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_edit_distance_equals_the_full_table():
    r = random.Random(1)
    for _ in range(200):
        item, text = (bytes(r.choices(b"abc", k=r.randrange(1, 80))) for _ in range(2))
        assert edit_distance_within(item, text) == slow_distance(item, text)


def test_distances_of_pieces_equal_the_full_table():
    r = np.random.default_rng(5)
    items, text = (r.integers(97, 100, n).astype(np.uint8) for n in (400, 900))
    place, start, width = r.integers(0, 330, 50), r.integers(0, 700, 50), r.integers(1, 65, 50)
    found = decontamination.piece_distances(items, place, width, text, start, 150)
    assert found.tolist() == [slow_distance(bytes(items[p:p + w]), bytes(text[s:s + 150])) for p, s, w in zip(place, start, width)]


def test_passages_are_found_and_clean_documents_left_alone(spark, documents, prose):
    r = random.Random(2)
    items = [(i, prose(r.randrange(20, 60), 1000 + i)) for i in range(60)]
    rows = [(i, prose(r.randrange(0, 300), i) + " " + t.upper().replace(" ", "  " if i % 9 == 0 else "\n") + " " + prose(50, 500 + i)) for i, t in items]
    rows += [(100 + i, prose(300, 2000 + i)) for i in range(200)] + [(400, None), (401, ""), (402, items[3][1] + " " + items[4][1])]
    found = {(p.doc_id, p.item_id) for p in find_passages(documents(rows), benchmark(spark, items)).collect()}
    assert {(i, i) for i, _ in items if i % 9} | {(402, 3), (402, 4)} <= found
    assert all(d == i or d == 402 for d, i in found)


def test_recall_of_edited_passages(spark, documents, prose):
    r = random.Random(3)
    items = [(i, prose(40, 3000 + i)) for i in range(100)]
    rows = [(i, prose(100, i) + " " + edited(t, 0.05, r) + " " + prose(30, 700 + i)) for i, t in items]
    found = {p.doc_id for p in find_passages(documents(rows), benchmark(spark, items)).collect() if p.doc_id == p.item_id}
    assert len(found) >= 90


def test_recall_at_the_limit_of_edits_by_length(spark, documents, prose):
    r = random.Random(6)
    items = [(i, prose(20 if i < 100 else 60, 4000 + i)) for i in range(200)]
    rows = [(i, prose(100, i) + " " + edited(t, 0.19, r) + " " + prose(30, 900 + i)) for i, t in items]
    found = {p.doc_id for p in find_passages(documents(rows), benchmark(spark, items)).collect() if p.doc_id == p.item_id}
    assert len([i for i in found if i < 100]) >= 90 and len([i for i in found if i >= 100]) >= 95


def test_odd_rows_and_other_columns_survive(spark, documents, prose):
    item = prose(40, 9)
    items = benchmark(spark, [(1, item), (None, item), (3, None), (4, "too short")])
    docs = documents([(1, f"x {item} y"), (1, "clean"), (None, item), (5, None), (6, "too short")])
    assert sorted((p.doc_id or 0, p.item_id or 0) for p in find_passages(docs, items).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "clean"), (5, None), (6, "too short")]
    assert find_passages(documents([]), items).count() == 0 and drop_contaminated(docs, benchmark(spark, [])).count() == 5


def test_pairs_equal_a_search_of_all_pairs(spark, documents, prose):
    r = random.Random(8)
    items = [(i, prose(r.randrange(12, 50), 5000 + i)) for i in range(30)]
    rows = [(i, " ".join([prose(40, 6000 + i), *(edited(items[n][1], r.choice((0, 0.05, 0.3)), r) for n in r.sample(range(30), 2)), prose(20, i)])) for i in range(40)]

    def plain(text):
        return " ".join(text.lower().split()).encode()

    # Texts have single blanks here, so that both searches see the same bytes.
    items, rows = ([(i, plain(t).decode()) for i, t in table] for table in (items, rows))
    slow = {(d, i): edit_distance_within(item.encode(), text.encode()) for d, text in rows for i, item in items}
    allowed = {pair: n for pair, n in slow.items() if n <= int(0.2 * len(items[pair[1]][1]))}
    found = {(p.doc_id, p.item_id): p.edits for p in find_passages(documents(rows), benchmark(spark, items)).collect()}
    assert found.items() <= allowed.items() and len(found) >= 0.98 * len(allowed)


def test_short_items_are_found_where_their_words_stand_unchanged(spark, documents, prose):
    items = benchmark(spark, [(1, "Who built the tower?"), (2, "who built the tower?"), (3, "the old stone bridge")])
    docs = documents([(1, "Q: who built\nthe tower? Nobody."), (2, "who built the towers"), (3, "the old stone bridges"), (4, "The old stone bridge"),
                      (5, "the old"), (6, " stone bridge"), (7, prose(2000, 1) + " the old stone bridge, " + prose(90_000, 2))])
    found = {(p.doc_id, p.item_id, p.edits) for p in find_passages(docs, items).collect()}
    assert found == {(1, 1, 0), (1, 2, 0), (4, 3, 0), (7, 3, 0)}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {2, 3, 5, 6}


def test_blocks_of_the_benchmark_find_the_same_passages(spark, documents, prose, monkeypatch):
    items = benchmark(spark, [(i, prose(40, 7000 + i)) for i in range(8)])
    docs = documents([(i, prose(50, i) + " " + prose(40, 7000 + i)) for i in range(12)])
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    assert sorted((p.doc_id, p.item_id) for p in find_passages(docs, items).collect()) == [(i, i) for i in range(8)]
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {8, 9, 10, 11}
