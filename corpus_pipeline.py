"""From raw documents to training tokens, stage by stage.

Each stage is a function of (spark, docs, lake_dir). Its result is written to shared storage and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import decontamination, mixing, quality, simhash, token_files
from airlake.llm.common import shared_folder, written
from airlake.sources.lake import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the row with the smallest doc_id; null ids come last, and of equal ids one row stays.

    Rows are told apart by a number of their own, so that texts which share a doc_id are judged each.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    members = written(groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row"))
    first = members.groupBy("component_id").agg(F.min(place).alias("first"), F.count("*").alias("size")).filter("size > 1")
    others = written(members.join(first, "component_id").filter("_row != first._row").select("_row"))
    return numbered.join(others, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, lake_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """The documents drawn for the mixture; one drawn in several epochs appears in each."""
    return mixing.mix_sources(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Token files of the mixture, and where each document lies in them."""
    folder = shared_folder(spark)
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.lit(folder).alias("folder"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All stages over the documents of a lake folder."""
    docs = read_table(spark, lake_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, lake_dir))
    return docs
