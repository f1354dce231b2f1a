"""Row numbers within groups of any size, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder once and read from there, so that later
    steps see the same rows even if executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(rows: DataFrame, group: str, order: list[str], page: int) -> DataFrame:
    """Add long columns that number the rows, all from 0:

    * ``place``: within the row's group, by ``order``; ``size``: rows in the group
    * ``group_place``: of the group among all groups; ``groups``: number of groups
    * ``page``: the same for at most ``page`` neighbours in (group, order)

    Nulls come first and form a group of their own. Rows equal in ``order`` get
    different places. Sorting is by ranges, so a large group spans many tasks;
    totals are kept for each group and range only. Columns of ``rows`` with these
    names are not allowed.
    """
    keys = [group, *order]
    sorted_rows = stored(rows, "unsorted").repartitionByRange(*keys).sortWithinPartitions(*keys)
    inside = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    laid = stored(sorted_rows.select("*", F.spark_partition_id().alias("__part"), inside.alias("__at")), "sorted")

    def running(of: Column, by: list[str], along: str) -> Column:
        earlier = Window.partitionBy(*by).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(of).over(earlier), F.lit(0))

    spans = laid.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__in")).agg(
        F.count("*").alias("n"), F.min("__at").alias("first"))
    spans = spans.withColumn("shift", running(F.col("n"), ["__group"], "__in") - F.col("first"))
    groups = spans.groupBy("__group").agg(F.min(F.struct("__in", "first")).alias("at"), F.sum("n").alias("size"))
    starts = groups.groupBy("at.__in").agg(F.count("*").alias("n"))
    starts = starts.select("__in", running(F.col("n"), [], "__in").alias("before"),
                           F.sum("n").over(Window.partitionBy()).alias("groups"))
    among = F.row_number().over(Window.partitionBy("at.__in").orderBy("at.first")) - 1
    groups = groups.select(F.col("__group").alias("__of"), "size", F.col("at.__in").alias("__in"), among.alias("among"))
    groups = groups.join(starts, "__in").select(
        "__of", "size", (F.col("before") + F.col("among")).alias("group_place"), "groups")
    spans = spans.join(groups, F.col("__group").eqNullSafe(F.col("__of"))).select(
        "__group", "__in", "shift", "size", "group_place", "groups")
    joined = laid.join(spans, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__in")))
    number = F.shiftleft(F.col("__part").cast("long"), 33) + F.floor(F.col("__at") / page)
    return joined.select(*rows.columns, (F.col("__at") + F.col("shift")).alias("place"), "size", "group_place",
                         "groups", number.alias("page"))
