"""Global row positions without moving all rows into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialhouse.sources.storage import materialize


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the given order.

    Rows are range-partitioned on the order (plus a scan-order tiebreak, so a
    value shared by a third of all rows still spreads over many partitions),
    sorted within partitions and numbered locally.  A reliable checkpoint pins
    that partitioning, whose range bounds come from sampling, before the rows
    per partition are counted.  The per-partition offsets -- one row per
    partition -- are broadcast back.  Equal keys get consecutive positions in
    an unspecified order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(parts, *order, F.col("_tie")).sortWithinPartitions(*order, F.col("_tie"))
    numbered = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    )
    pinned = materialize(numbered)
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # one row per partition: a running sum over them is tiny
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    located = pinned.join(F.broadcast(offsets), "_part")
    position = F.coalesce("_before", F.lit(0)) + (F.col("_mono") - F.col("_first")) + 1
    out = located.select(position.cast("bigint").alias(name), *df.columns)
    return out.sortWithinPartitions(name)
