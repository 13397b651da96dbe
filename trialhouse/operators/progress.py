"""What the registry's updates show over time: delays and recruitment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialhouse.functions.dates import parse_registry_date


def completion_date_shifts(clean: DataFrame) -> DataFrame:
    """One row per trial with a completion date: its first and last one, and how often it changed.

    Versions without a completion date are left out. The rest are ordered by update stamp
    (NULL first), landing time and delivery, so records that landed late take their place
    among the older ones. ``shift_days`` is negative if the trial now ends earlier.
    """
    version = ["updated_at", "landed_at", "file_id", "completed_at"]
    rows = clean.where(F.col("nct_number").isNotNull()).select(
        "nct_number",
        parse_registry_date("last_update_posted").alias("updated_at"),
        "landed_at",
        "file_id",
        parse_registry_date("completion_date").alias("completed_at"),
    )
    history = Window.partitionBy("nct_number").orderBy(*version)
    moved = F.col("completed_at") != F.lag("completed_at").over(history)
    dated = rows.where(F.col("completed_at").isNotNull()).withColumn("moved", F.coalesce(moved, F.lit(False)))
    ends = dated.groupBy("nct_number").agg(
        F.min(F.struct(*version))["completed_at"].alias("first_completed_at"),
        F.max(F.struct(*version))["completed_at"].alias("last_completed_at"),
        F.count_if("moved").cast("int").alias("changes"),
    )
    shift = F.datediff("last_completed_at", "first_completed_at").alias("shift_days")
    return ends.select("nct_number", "first_completed_at", "last_completed_at", shift, "changes")


def trial_status_history(clean: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Number of trials per status after each of the ``deliveries`` (file_id, batch_no from 1).

    A trial counts with the status of its newest version so far, also after deliveries
    that leave it out; a late delivery never replaces a newer version. Only changes of
    status are counted from the records, so the work grows with them and not with trials
    times deliveries; the counts are then carried on from delivery to delivery.
    """
    newest = F.max(F.struct(parse_registry_date("last_update_posted").alias("updated_at"), "landed_at", "file_id", "status"))
    known = clean.where(F.col("nct_number").isNotNull()).join(deliveries, "file_id")
    by_trial = Window.partitionBy("nct_number").orderBy("batch_no")
    so_far = known.groupBy("nct_number", "batch_no").agg(newest.alias("version")).select(
        "nct_number", "batch_no", F.max("version").over(by_trial.rowsBetween(Window.unboundedPreceding, 0)).alias("now")
    )
    both = so_far.select("batch_no", "now", F.lag("now").over(by_trial).alias("before"))
    steps = both.select("batch_no", F.inline(F.array(
        F.struct(F.col("now.status").alias("status"), F.lit(1).alias("step")),
        F.struct(F.col("before.status").alias("status"), F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("step")),
    )))
    changes = steps.where("step <> 0").groupBy("status", "batch_no").agg(F.sum("step").alias("step"))
    by_status = Window.partitionBy("status").orderBy("batch_no")
    last = deliveries.agg(F.max("batch_no")).scalar()
    counts = changes.select(
        "status", "batch_no",
        F.sum("step").over(by_status).alias("trials"),
        (F.lead("batch_no").over(by_status) - 1).alias("until"),
    ).where("trials > 0")
    carried = counts.select("status", "trials", F.explode(F.sequence("batch_no", F.coalesce("until", last))).alias("batch_no"))
    return carried.join(deliveries, "batch_no").select("file_id", "batch_no", "status", "trials")
