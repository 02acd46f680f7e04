"""The document operators as jobs over a lake folder.

Each function takes a ``SparkSession`` and the folder that holds ``documents`` (and, where needed,
``labels`` or ``benchmark``) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import (decontamination, exact_dedup, fill_in_middle, line_dedup, mixing, phrases, quality,
                         secrets, sharding, simhash, suffix_tree, token_files, toxicity)
from airlake.llm.common import shared_folder
from airlake.sources.lake import read_table


def _documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "documents")


def _held_out(folds: int) -> Column:
    """One of ``folds`` parts of the documents, by a checksum of the id; never a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Chance of each document being toxic, learned from the labelled ones that are not held out."""
    labels = read_table(spark, lake_dir, "labels").filter(~_held_out(4))
    return toxicity.score_toxicity(_documents(spark, lake_dir), labels).select(
        "doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "clause_weight", "clauses")


def quality_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Chance of each document being of good quality, learned without labels."""
    return quality.score_quality(_documents(spark, lake_dir))


def repeated_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Documents without later copies of passages that repeat across them."""
    return line_dedup.remove_repeated_lines(_documents(spark, lake_dir))


def exact_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of equal texts. Half of the documents, by a hash of their id, form the index that
    the other half is looked up in; the groups are the same for any such split."""
    documents = _documents(spark, lake_dir)
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return exact_dedup.deduplicate(documents.filter(first), documents.filter(~first))


def near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_documents(spark, lake_dir))


def secret_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Secrets in each text: counts of the known forms, a hash of their places, and all places."""
    found = secrets.find_secrets(_documents(spark, lake_dir))
    known = F.filter("found", lambda s: s["kind"] != "random")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def source_mixture(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Documents drawn so that small sources gain weight, with as many tokens as there are."""
    return mixing.mix_sources(_documents(spark, lake_dir))


def text_probabilities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """log10 probability of each text, by models of the documents that are not held out."""
    scored = suffix_tree.score_documents(_documents(spark, lake_dir), ~_held_out(7))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def tokenised_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Place, length and checksum of each document, read back from token files written for them."""
    folder = shared_folder(spark)
    token_files.write_token_files(_documents(spark, lake_dir), folder,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or with a few edits."""
    return decontamination.find_passages(_documents(spark, lake_dir), read_table(spark, lake_dir, "benchmark"))


def collocations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.find_phrases(_documents(spark, lake_dir))


def filled_in_middles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each text with its middle moved to the end: where it was cut, and checksums of the output and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(_documents(spark, lake_dir))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))


def sharded_documents(spark: SparkSession, lake_dir: str, shards: int = 24) -> DataFrame:
    """Place and checksum of each document, read back from shards of equal size written for them."""
    documents, folder = _documents(spark, lake_dir), shared_folder(spark)
    sharding.write_shards(documents, folder, shards)
    return sharding.read_shards(documents, folder).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
