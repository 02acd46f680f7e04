"""Exact deduplication against an index of digests seen before.

Texts are equal when they agree after ASCII white space is deleted. The digests of the historical
documents are split into shards; each shard builds a minimal perfect hash, whose slots hold the
full digest and the best document found for it. New documents are looked up by slot and compared
byte by byte; those with unknown digests form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import shard_count, whole_text, written

WHITE_SPACE = " \t\n\x0b\f\r"
#: Stands for a null doc_id while winners are compared.
NO_ID = 2**63 - 1


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, digest, n_chars) of every row; a null text counts as empty."""
    squeezed = whole_text()
    for c in WHITE_SPACE:
        squeezed = F.replace(squeezed, F.lit(c), F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.unhex(F.sha2(squeezed, 256)).alias("digest"),
                            F.length(whole_text()).cast("bigint").alias("n_chars"))


class PerfectHash:
    """Minimal perfect hash of distinct 32-byte digests.

    Each level hashes the keys that are left into twice as many places. A key alone in its place
    gets the next free slot; the others go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = digests, 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            left = left[~alone[place]]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        words = digests.view("<u8").reshape(-1, 4)
        mixed = (words[:, 0] + np.uint64(level) * (words[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest. A digest outside the hash gets any slot, or -1."""
        slot = np.full(len(digests), -1, dtype=np.int64)
        left = np.arange(len(digests))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._places(digests[left], level, len(alone))
            found = alone[place]
            slot[left[found]] = slots[place[found]]
            left = left[~found]
        return slot


def _look_up(shard: pd.DataFrame) -> pd.DataFrame:
    """Merge one shard's new groups into the index slots that hold their digests."""
    def digests(groups: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(groups["digest"]), dtype=np.uint8).reshape(-1, 32)

    history, incoming = shard[shard["known"]], shard[~shard["known"]]
    known, new = digests(history), digests(incoming)
    index = PerfectHash(known)
    row_in_slot = np.empty(len(known), dtype=np.int64)
    row_in_slot[index.slots(known)] = np.arange(len(known))
    slot = index.slots(new)
    member = np.flatnonzero(slot >= 0)
    member = member[(known[row_in_slot[slot[member]]] == new[member]).all(axis=1)]
    slots = history.iloc[row_in_slot[slot[member]]]
    found = incoming.iloc[member]
    better = pd.concat([slots, found]).sort_values(["n_chars", "keep_id"], ascending=[False, True]).drop_duplicates("digest")
    copies = pd.Series(slots["copies"].to_numpy() + found["copies"].to_numpy(), index=found["digest"])
    merged = better.assign(copies=better["digest"].map(copies))
    return pd.concat([merged, history.drop(slots.index), incoming.drop(found.index)])[["digest", "keep_id", "copies"]]


def deduplicate(history: DataFrame, incoming: DataFrame, digests_per_shard: int = 50_000) -> DataFrame:
    """Group the equal texts of two deliveries; one row per document of either.

    Returns doc_id, keep_id (the group's longest original text, then the smallest doc_id),
    group_size, kept and text_sha256 (of the text without white space). Null texts are empty
    texts. Rows that repeat a doc_id count as documents of their own and are kept or dropped
    together; a null doc_id wins only where its text is longer than all others. An empty history
    makes every group a new one.
    """
    spark = history.sparkSession
    rows = written(text_digests(history).withColumn("known", F.lit(True)).unionByName(
        text_digests(incoming).withColumn("known", F.lit(False))))
    shards = shard_count(spark, rows.count(), digests_per_shard)
    # The longest text wins, then the smallest doc_id; a null doc_id comes last.
    best = F.min(F.struct(-F.col("n_chars"), F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"), "n_chars"))
    groups = (rows.groupBy("known", "digest").agg(best.alias("best"), F.count("*").alias("copies"))
              .select("known", "digest", "copies", "best.n_chars", "best.keep_id",
                      F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")))
    merged = groups.groupBy("shard").applyInPandas(_look_up, "digest binary, keep_id bigint, copies bigint")
    merged = merged.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))
    return rows.join(merged, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
