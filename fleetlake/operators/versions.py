"""Tables made of parts, where a run replaces parts in many tables in one step.

A run writes each part that it changes into a new folder. Nothing refers to these
folders until the run's commit, one row appended to a log, names them. So a job that
is killed leaves the tables as they were, readers never see half a run, and a
repeated run finds its name in the log. Folders of parts that were replaced stay on
disk until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.upsert import last_write_wins

COMMIT = "run string, number long, changes array<struct<table string, part string, path string>>"
PART = "_part"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run; none before the first."""
    try:
        return spark.read.schema(COMMIT).parquet(f"{root}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT)


def commit(spark: SparkSession, root: str, run: str, changes: list[tuple[str, str, str]]) -> None:
    """Make a run's parts, given as (table, part, path), the current ones. Only one
    run may be under way at a time."""
    number = commits(spark, root).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(run, number, changes)], COMMIT).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def current_parts(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The folder of each part of a table, as the last run that changed it left it."""
    changes = commits(spark, root).select("number", F.explode("changes").alias("c")).where(F.col("c.table") == table)
    rows = changes.groupBy("c.part").agg(F.max_by("c.path", "number").alias("path")).collect()
    return {r.part: r.path for r in rows}


def read_parts(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_part(df: DataFrame, root: str, table: str, part: str, by: tuple[str, ...] = ()) -> tuple[str, str, str]:
    """Write a whole part, such as a run's own log, and return its change. ``by`` names
    columns that get folders of their own."""
    path = f"{root}/{table}/{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path)
    return table, part, path


def write_parts(df: DataFrame, root: str, table: str, part: Column, names: list[str]) -> list[tuple[str, str, str]]:
    """Write rows into the parts ``names``, which ``part`` (safe in a path) gives.
    Rows are spread so that a large part gets several files and a small one gets one."""
    path = f"{root}/{table}/{uuid.uuid4().hex}"
    df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    return [(table, name, f"{path}/{PART}={name}") for name in names]


def upsert_parts(root: str, table: str, new: DataFrame, part: Column, key: list[str], schema: StructType,
                 order: list[str]) -> list[tuple[str, str, str]]:
    """Merge new rows into a table, the last write winning. Only parts that new rows
    fall into are read and written again; their number is bounded by the parts of the
    table, whose list every reader holds anyway."""
    spark = new.sparkSession
    names = [r[0] for r in new.select(part.alias(PART)).distinct().collect()]
    if not names:
        return []
    folders = current_parts(spark, root, table)
    stored = read_parts(spark, schema, [folders[n] for n in names if n in folders])
    return write_parts(last_write_wins(stored, new, key, schema.names, order), root, table, part, names)
