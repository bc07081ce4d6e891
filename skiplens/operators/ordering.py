"""Row numbers within large groups without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiplens.session import materialize


def numbered_within(df: DataFrame, group_col: str, order_cols: list[str], name: str = "seq") -> DataFrame:
    """Add ``name``, the 1-based row number of each row within its ``group_col``
    in ``order_cols`` order.

    A window partitioned by the group would put a whole group (a whole shard,
    say) into one task. Instead the rows are range-partitioned and sorted on
    (group, order), so a big group spreads over many tasks; each task's rows
    get a local position, the per-(group, task) counts (a table of at most
    tasks x groups rows) give each task its offset, and one join adds it. The
    sorted rows are checkpointed so both passes see the same partitioning.
    """
    ordered = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(group_col, *order_cols)
    local = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    local = materialize(local)
    counts = local.groupBy(group_col, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group_col, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = local.join(offsets, [group_col, "_part"])
    seq = F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1
    return numbered.withColumn(name, seq.cast("long")).drop("_part", "_mono", "_first", "_offset")
