"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``MAX_BITS`` bits agree in at least five of their eight bytes.
An inverted index on byte positions brings such pairs together; within a posting list the bytes
that each pair shares are counted, pairs below the guaranteed minimum are passed over, and the
differing bits of the others are checked. Links then grow into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import connected_components, shard_count, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SHARED_BYTES = 8 - MAX_BITS
#: Of any five byte positions, three lie in the same half of the fingerprint.
POSTING_BYTES = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    A text with fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in spans), dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row, the fingerprint as a signed 64-bit integer."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), dtype="<u8",
                             count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fp.view("<i8"))], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
        hashed, "doc_id bigint, fp bigint")


def links_within(unit: np.ndarray, fp: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to one that close pairs within its unit lead to."""
    order = np.argsort(unit, kind="stable")
    unit, fp = unit[order], fp[order]
    root, left, shift = np.arange(len(fp)), np.arange(len(fp)), 0
    while left.size:
        shift += 1
        left = left[left < len(fp) - shift]
        left = left[unit[left] == unit[left + shift]]
        differing = fp[left] ^ fp[left + shift]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = left[(shared >= 8 - max_bits) & (np.bitwise_count(differing.view("<u8")) <= max_bits)]
        a, b = root[near], root[near + shift]
        while (apart := a != b).any():
            near, a, b = near[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root]).tolist() != root.tolist():
                root = up
            a, b = root[near], root[near + shift]
    child = np.flatnonzero(root != np.arange(len(fp)))
    return fp[child], fp[root[child]]


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect whatever distinct fingerprints chains of close pairs connect.

    A long posting list is cut into blocks, and every two blocks meet in a unit of their own, so
    that no task holds the whole list. The number of blocks grows with the root of its length.
    """
    masks = [sum(0xFF << 8 * i for i in c) for c in POSTING_BYTES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = written(distinct.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("position", "bytes")))
    lists = (postings.groupBy("position", "bytes").agg(F.count("*").alias("length")).filter("length > 1")
             .withColumn("blocks", F.ceil(F.sqrt("length") / 8)))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    units = postings.join(lists, ["position", "bytes"]).select(
        "fp", "position", "bytes", block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "fp", F.xxhash64("position", "bytes", F.least("block", "other"), F.greatest("block", "other")).alias("unit"))
    shards = shard_count(distinct.sparkSession, postings.count(), 100_000)

    def linked(table: pa.Table) -> pa.Table:
        a, b = links_within(table["unit"].to_numpy(), table["fp"].to_numpy())
        return pa.table({"a": a, "b": b})

    return units.groupBy(F.pmod("unit", F.lit(shards)).alias("shard")).applyInArrow(linked, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that links
    of at most three differing bits reach. Null and empty texts have fingerprint zero and link like
    any other. A component whose doc_ids are all null has a null component_id; rows that repeat a
    doc_id are fingerprinted each by its own text.
    """
    docs = written(fingerprints(documents, shingle_words))
    distinct = docs.groupBy("fp").agg(F.min("doc_id").alias("least"))
    components = connected_components(close_pairs(distinct.select("fp"))).withColumnRenamed("node", "fp")
    member = distinct.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = member.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = member.join(smallest, "component").select("fp", "component_id")
    return docs.join(ids, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
