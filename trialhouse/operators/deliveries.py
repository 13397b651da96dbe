"""What deliveries bring: changes, conflicts, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialhouse.functions.dates import parse_registry_date
from trialhouse.functions.lists import item_country, list_items
from trialhouse.operators.cleaning import content_hash
from trialhouse.operators.joins import broadcast_if_small
from trialhouse.operators.versions import newest_first

DELIVERY_COLUMNS = ("file_id", "landed_at")


def content_columns(df: DataFrame) -> list[str]:
    """Every column except the delivery's file_id and landed_at."""
    return [c for c in df.columns if c not in DELIVERY_COLUMNS]


def delivery_order(spark, deliveries: list) -> DataFrame:
    """(file_id, batch_no) of a delivery list; one row per delivered file."""
    return spark.createDataFrame([(d.file_id, d.batch_no) for d in deliveries], "file_id bigint, batch_no int")


def delivery_change_summary(clean: DataFrame, order: DataFrame) -> DataFrame:
    """New, changed and unchanged trials and repeated rows of each delivery.

    ``order`` gives each file_id its batch number.  A trial is new in the
    first delivery holding it; later it is unchanged when each of its
    contents in the delivery already occurred in an earlier delivery, and
    changed otherwise.  Contents are compared by digest, so only digests and
    registry numbers are shuffled.
    """
    rows = clean.join(F.broadcast(order), "file_id")
    keyed = rows.where(F.col("nct_number").isNotNull()).select(
        "batch_no", "nct_number", content_hash(content_columns(clean)).alias("_content")
    ).distinct()
    by_trial = Window.partitionBy("nct_number")
    by_content = Window.partitionBy("nct_number", "_content")
    seen = keyed.select(
        "batch_no",
        "nct_number",
        (F.min("batch_no").over(by_trial) == F.col("batch_no")).alias("_new"),
        (F.min("batch_no").over(by_content) < F.col("batch_no")).alias("_old_content"),
    )
    per_trial = seen.groupBy("batch_no", "nct_number").agg(
        F.bool_or("_new").alias("_new"), F.bool_and("_old_content").alias("_all_old")
    )
    trials = per_trial.groupBy("batch_no").agg(
        F.count_if("_new").alias("new_trials"),
        F.count_if(~F.col("_new") & ~F.col("_all_old")).alias("changed_trials"),
        F.count_if(~F.col("_new") & F.col("_all_old")).alias("unchanged_trials"),
    )
    repeats = rows.groupBy("batch_no", content_hash(clean.columns).alias("_row")).agg(
        F.count(F.lit(1)).alias("_n")
    ).groupBy("batch_no").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    out = order.join(trials, "batch_no", "left").join(repeats, "batch_no", "left")
    return out.select(
        "file_id",
        "batch_no",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("new_trials", "changed_trials", "unchanged_trials", "repeated_rows")],
    )


def conflicting_trial_versions(clean: DataFrame) -> DataFrame:
    """Trials with two or more different contents under one update stamp."""
    rows = clean.where(F.col("nct_number").isNotNull())
    per_content = rows.groupBy(
        "nct_number", "last_update_posted", content_hash(content_columns(clean)).alias("_content")
    ).agg(F.count(F.lit(1)).alias("_n"))
    groups = per_content.groupBy("nct_number", "last_update_posted").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows")
    )
    return groups.where(F.col("versions") >= 2).select(
        "nct_number", "last_update_posted", "versions", F.col("rows").cast("bigint")
    )


def dedupe_trial_country_phase(clean: DataFrame) -> DataFrame:
    """Newest record per (trial, country, phase) combination.

    A record yields one combination per distinct country of its sites, or a
    single one with a NULL country when it has none.
    """
    countries = F.array_distinct(F.filter(F.transform(list_items("locations"), item_country), lambda c: c.isNotNull()))
    countries = F.when(F.size(countries) > 0, countries).otherwise(F.array(F.lit(None).cast("string")))
    rows = clean.where(F.col("nct_number").isNotNull()).select(
        "nct_number",
        F.explode(countries).alias("country_name"),
        F.col("phases").alias("phase_name"),
        "file_id",
        "landed_at",
        parse_registry_date("last_update_posted").alias("last_update_posted_at"),
    )
    w = Window.partitionBy("nct_number", "country_name", "phase_name").orderBy(*newest_first())
    best = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select("nct_number", "country_name", "phase_name", "file_id", "last_update_posted_at")


def reconcile_delivery_counts(clean: DataFrame, file_log: DataFrame) -> DataFrame:
    """Declared record count of each delivered file against the rows that landed."""
    loaded = clean.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_records"))
    joined = file_log.join(loaded, "file_id", "left")
    loaded_records = F.coalesce("loaded_records", F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        "file_name",
        "declared_records",
        loaded_records.alias("loaded_records"),
        F.when(F.col("declared_records").isNotNull(), F.col("declared_records") == loaded_records).alias("matches"),
    )


def late_delivery_report(clean: DataFrame, file_log: DataFrame) -> DataFrame:
    """Deliveries that landed after deliveries with a later snapshot.

    ``newer_before`` counts such earlier-landed, newer deliveries; the file
    log holds one row per delivered file.  ``stale_records`` counts the
    delivery's records for which an earlier-landed delivery already held a
    later update of the same trial: a running maximum over each trial's rows
    in landing order, excluding rows that landed at the same time.
    """
    log = file_log.where(F.col("snapshot_date").isNotNull()).select(
        "file_id", "file_name", "snapshot_date", "landed_at"
    )
    other = log.select(
        F.col("file_id").alias("_other"), F.col("snapshot_date").alias("_snap"), F.col("landed_at").alias("_landed")
    )
    # an inequality join; the file log holds one row per delivered file and
    # is shipped whole only when a count proves it small
    newer = (
        log.join(broadcast_if_small(other), (other["_snap"] > log["snapshot_date"]) & (other["_landed"] < log["landed_at"]))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("newer_before"))
    )
    late = log.join(newer, "file_id")

    stamp = parse_registry_date("last_update_posted")
    # identical (delivery, trial, stamp) rows collapse first, keeping their
    # count, so a trial repeated in a third of all rows still forms a small
    # window partition
    rows = (
        clean.where(F.col("nct_number").isNotNull())
        .groupBy(
            "file_id",
            "nct_number",
            F.unix_micros(F.col("landed_at").cast("timestamp")).alias("_landed"),
            F.unix_date(stamp).alias("_stamp"),
        )
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    earlier = Window.partitionBy("nct_number").orderBy("_landed").rangeBetween(Window.unboundedPreceding, -1)
    flagged = rows.select("file_id", "_rows", "_stamp", F.max("_stamp").over(earlier).alias("_best_before"))
    stale = flagged.where(
        F.col("_best_before").isNotNull() & (F.col("_stamp").isNull() | (F.col("_best_before") > F.col("_stamp")))
    ).groupBy("file_id").agg(F.sum("_rows").alias("stale_records"))
    out = late.join(stale, "file_id", "left")
    return out.select(
        "file_id",
        "file_name",
        "snapshot_date",
        "landed_at",
        F.col("newer_before").cast("bigint"),
        F.coalesce("stale_records", F.lit(0)).cast("bigint").alias("stale_records"),
    )
