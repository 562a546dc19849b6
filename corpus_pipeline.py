"""A training corpus from raw documents: five stages, each stored before the next begins.

Every stage is a function of the session, the documents left by the stage before, and the folder with the other
tables.  All but the last return the columns of the documents.

1. quality        drops documents that the certified quality rules reject
2. deduplicate    keeps one document of each group of near duplicates
3. decontaminate  drops documents that contain a benchmark item
4. mix            puts documents into an order in which sources alternate in proportion to their sizes
5. shard          cuts that order into shards of nearly equal size
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insight_engine.llm import decontamination, near_duplicates, quality_rules, sharding, source_mixing
from insight_engine.llm.stored_tables import stored
from insight_engine.sources.tables import read_table

SHARDS = 16


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality_rules.judge(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.  Rows that repeat its id stay with it."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    leaks = decontamination.find_contained(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in mixed order: part files and their rows follow the mix.

    Weights are row counts, so that all sources last to the end and every shard is mixed."""
    weights = source_mixing.smoothed_weights(docs, "source", exponent=1.0)
    mixed = source_mixing.interleave(docs, "source", weights, [F.xxhash64("doc_id"), F.col("doc_id")])
    return mixed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot, in the order in which the stage before wrote them."""
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1
    return sharding.shard_by_size(docs, [F.col("_metadata.file_name"), F.col("_metadata.row_index")], size, SHARDS)


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("decontaminate", decontaminate), ("mix", mix), ("shard", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
