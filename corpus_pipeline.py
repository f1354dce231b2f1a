"""Cleaning of a document corpus for language-model training, in stages.

Each stage takes ``(spark, docs, tables_dir)``, works on everything that the stage
before it kept, and returns documents with the same columns; the last one returns
token ids. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import bpe, decontaminate, quality_rules, simhash, suffix_dedup
from fleetlake.llm.numbering import stored
from fleetlake.session import scratch_path, shared_dir
from fleetlake.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return simhash.keep_one_each(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that repeat; those left empty go. A character
    that a cut splits goes too, and lengths are counted anew."""
    cut = suffix_dedup.remove_repeats(docs)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(suffix_dedup.whole_characters("kept"))
    left = cut.withColumn("text", text).filter((F.size("removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(F.size("removed") == 0, F.col("n_chars"))
                           .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    marked = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.filter(~F.col("contaminated")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as token ids, and whether the ids decode to the text. The ids are
    written in between; else the planner has every text encoded again to decode it."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = stored(docs.select("doc_id", "text", bpe.encode(F.col("text"), ranks).alias("ids")), "ids")
    return coded.withColumn("decoded", bpe.decode(F.col("ids"), ranks)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("benchmark passages", drop_benchmarks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
