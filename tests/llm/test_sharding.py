"""Shards against their promises: equal sizes, gapless slots, whole documents."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airlake.llm.common import shared_folder
from airlake.llm.sharding import read_shards, shard_documents, write_shards


def check(rows, shards, texts):
    assert sorted((r.doc_id is None, r.doc_id, r.text or "") for r in rows) == sorted((i is None, i, t or "") for i, t in texts)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(shards))
    largest = max((r.size for r in rows), default=0)
    mean = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - mean) <= largest for s in range(shards))


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_are_even_with_a_hot_text(documents, prose, shards):
    rows = [(i, prose(i % 90, i)) for i in range(1500)] + [(5000 + i, "one text, many copies") for i in range(900)]
    rows += [(1, None), (2, ""), (3, "é" * 3000), (7, "repeated row"), (7, "repeated row"), (None, "no id"), (9000, prose(9000, 1))]
    check(shard_documents(documents(rows), shards).collect(), shards, rows)


def test_copies_lie_together(documents, prose):
    rows = [(i, prose(40, i // 4)) for i in range(2000)]
    found = shard_documents(documents(rows), 8)
    parted = found.groupBy("text").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count()
    assert parted <= 7  # at the ends of shards only


def test_a_key_gives_the_order(documents, prose):
    rows = [(i, prose(20, i), f"src{i % 9}") for i in range(3000)]
    spans = shard_documents(documents(rows), 4, F.col("source")).groupBy("shard").agg(F.min("source").alias("a"), F.max("source").alias("b"))
    spans = sorted(map(tuple, spans.collect()))
    assert all(before[2] <= after[1] for before, after in zip(spans, spans[1:]))


def test_few_and_no_documents(documents):
    assert shard_documents(documents([]), 24).count() == 0
    check(shard_documents(documents([(1, "a")]), 24).collect(), 24, [(1, "a")])


def test_written_shards_read_back_whole(spark, documents, prose):
    rows = [(i, prose(30, i)) for i in range(300)] + [(300, None)]
    docs = documents(rows).withColumn("size", F.lit("another size")).withColumn("slot", F.lit(0.5))
    folder = shared_folder(spark)
    write_shards(docs, folder, 6)
    back = read_shards(docs, folder)
    check(back.collect(), 6, rows)
    assert set(back.columns) == {"doc_id", "text", "lang", "source", "n_chars", "size", "shard", "slot"}
