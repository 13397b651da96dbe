"""Jobs over trial versions and deliveries.

Current versions, merges of deliveries into a current-trials table, version
history, what each delivery changes, conflicts, lateness, raw appends and
exports.  Jobs that keep a table write it to a fresh folder under the shared
checkpoint root.  They take all deliveries in one pass, with their place in
landing order as a column, so the work grows with the records and not with the
number of deliveries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.functions.identifiers import safe_identifier_col
from trialhouse.functions.keys import text_key
from trialhouse.operators import cleaning, deliveries, model, progress, versions
from trialhouse.operators.ordering import with_global_position
from trialhouse.plans.common import load_clean_export
from trialhouse.plans.warehouse import PRODUCTION_SCHEMAS, deliveries_in_landing_order
from trialhouse.sources.storage import is_missing_path, new_work_dir
from trialhouse.sources.tables import read_export, read_file_log


def latest_trial_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per trial: its most recently updated version."""
    return versions.latest_versions(load_clean_export(spark, source_dir))


def completion_date_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each trial's completion date moved while the registry updated it."""
    return progress.completion_date_shifts(load_clean_export(spark, source_dir))


def trial_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many trials had each status after each delivery."""
    clean = load_clean_export(spark, source_dir)
    order = [(d.file_id, d.batch_no) for d in deliveries_in_landing_order(clean)]
    return progress.trial_status_history(clean, spark.createDataFrame(order, "file_id bigint, batch_no int"))


def with_batch_numbers(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """The records with ``batch_no``, the place of their delivery in landing order."""
    order = deliveries.delivery_order(spark, deliveries_in_landing_order(clean))
    return clean.join(F.broadcast(order), "file_id").select(*clean.columns, "batch_no")


def upsert_trial_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge deliveries, in landing order, into a current-trials table."""
    clean = with_batch_numbers(spark, load_clean_export(spark, source_dir))
    table = f"{new_work_dir(spark, 'current_trials')}/merged"
    versions.merge_deliveries(versions.trial_versions(clean, extra=("batch_no",))).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table).where("is_current").select(*versions.VERSION_COLUMNS)


def trial_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history with validity intervals over all deliveries."""
    incoming = versions.delivery_versions(load_clean_export(spark, source_dir))
    history = versions.number_versions(incoming.limit(0))
    table = f"{new_work_dir(spark, 'trial_history')}/versions"
    versions.apply_deliveries_to_history(history, incoming).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table).select("nct_number", "file_id", "version_no", "valid_from", "valid_to", "is_current")


def delivery_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed and unchanged trials and repeated rows per delivery."""
    clean = load_clean_export(spark, source_dir)
    order = deliveries.delivery_order(spark, deliveries_in_landing_order(clean))
    return deliveries.delivery_change_summary(clean, order)


def conflicting_trial_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trials with different contents under one update stamp."""
    return deliveries.conflicting_trial_versions(load_clean_export(spark, source_dir))


def dedupe_trial_country_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest record per trial, country and phase."""
    return deliveries.dedupe_trial_country_phase(load_clean_export(spark, source_dir))


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that landed after newer ones, with their outdated records."""
    return deliveries.late_delivery_report(load_clean_export(spark, source_dir), read_file_log(spark, source_dir))


def reconcile_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against landed record counts per delivered file."""
    return deliveries.reconcile_delivery_counts(read_export(spark, source_dir), read_file_log(spark, source_dir))


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table name each delivered file gets."""
    log = read_file_log(spark, source_dir)
    return log.select("file_id", "file_name", safe_identifier_col("file_name").alias("table_name"))


def append_raw_batches(spark: SparkSession, clean: DataFrame, raw_dir: str) -> DataFrame:
    """Append each delivery as a batch, numbered in landing order, to one raw table; read it back.

    The first append creates the table; later appends are laid out by the
    existing table's columns, so its schema never changes.
    """
    batches = with_batch_numbers(spark, clean)
    try:
        columns = spark.read.parquet(raw_dir).columns
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        columns = batches.columns
    batches.select(*columns).write.mode("append").parquet(raw_dir)
    return spark.read.parquet(raw_dir)


def append_raw_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table after appending every delivery once, with its batch number."""
    return append_raw_batches(spark, load_clean_export(spark, source_dir), new_work_dir(spark, "raw"))


class DuplicateTrialError(RuntimeError):
    """One delivery holds two different rows for a new trial id."""


def append_new_trial_rows(spark: SparkSession, batches: DataFrame, table_dir: str) -> int:
    """Append the trials of numbered deliveries that are not in the table yet; rows appended.

    Each trial comes from the first delivery that holds it. Keys are compared
    first, so deliveries without a new trial cost a look at their registry
    numbers only. New rows are compared by digest before anything is written.
    """
    cols = [c.strip().split(" ")[0] for c in PRODUCTION_SCHEMAS["trial"].split(",")]
    try:
        existing = spark.read.schema(PRODUCTION_SCHEMAS["trial"]).parquet(table_dir)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        existing = spark.createDataFrame([], PRODUCTION_SCHEMAS["trial"])
    delivered = batches.where(F.col("nct_number").isNotNull()).groupBy(text_key("nct_number").alias("trial_id")).agg(
        F.min("nct_number").alias("_low"), F.max("nct_number").alias("_high")
    )
    kept = existing.select("trial_id", F.col("nct_number").alias("_kept"))
    numbers = F.array_distinct(F.array_compact(F.array("_kept", "_low", "_high")))
    compared = delivered.join(kept, "trial_id", "left").select("trial_id", numbers.alias("numbers"), F.col("_kept").isNull().alias("new"))
    shared = F.max(F.when(F.size("numbers") > 1, F.struct("trial_id", "numbers"))).alias("shared")
    found = compared.agg(F.count_if("new").alias("new"), shared).first()
    if found.shared is not None:
        raise DuplicateTrialError(f"trial key {found.shared.trial_id} holds {found.shared.numbers}")
    if not found.new:
        return 0
    staged = model.fact_trial(batches, by=("batch_no",)).where(F.col("trial_id").isNotNull()).select("batch_no", *cols)
    digests = staged.select("trial_id", "batch_no", cleaning.content_hash(cols).alias("_row")).join(kept, "trial_id", "left_anti")
    per_delivery = digests.groupBy("trial_id", "batch_no").agg((F.min("_row") != F.max("_row")).alias("_differ"))
    twice = per_delivery.groupBy("trial_id").agg(F.min_by("_differ", "batch_no").alias("_differ")).where("_differ").first()
    if twice is not None:
        raise DuplicateTrialError(f"trial key {twice.trial_id} is new with different rows in one delivery")
    first = F.row_number().over(Window.partitionBy("trial_id").orderBy("batch_no"))
    new = staged.join(existing.select("trial_id"), "trial_id", "left_anti").withColumn("_rn", first).where(F.col("_rn") == 1)
    appended = Observation("appended")
    new.select(*cols).observe(appended, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table_dir)
    return appended.get["rows"]


def append_new_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trial table after publishing every delivery twice over: reruns add nothing."""
    batches = with_batch_numbers(spark, load_clean_export(spark, source_dir))
    table_dir = new_work_dir(spark, "trial_table")
    for _ in range(2):
        append_new_trial_rows(spark, batches, table_dir)
    return spark.read.schema(PRODUCTION_SCHEMAS["trial"]).parquet(table_dir)


def write_by_start_year(spark: SparkSession, current: DataFrame, table_dir: str) -> DataFrame:
    """Write current trials partitioned by start year; read the table back."""
    current.withColumn("start_year", F.year("started_at")).write.mode("errorifexists").partitionBy(
        "start_year"
    ).parquet(table_dir)
    return spark.read.parquet(table_dir)


def partitioned_trial_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per start-year partition of the written current-trials table."""
    current = versions.latest_versions(load_clean_export(spark, source_dir))
    table = write_by_start_year(spark, current, new_work_dir(spark, "trials_by_year"))
    return table.groupBy(F.col("start_year").cast("int").alias("start_year")).agg(
        F.count(F.lit(1)).alias("trials")
    )


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write fit rows and quarantined rows apart; return the quarantine."""
    work = new_work_dir(spark, "quarantine")
    fit, bad = cleaning.split_quarantine(load_clean_export(spark, source_dir))
    fit.write.mode("errorifexists").parquet(f"{work}/clean")
    bad.write.mode("errorifexists").parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def sorted_trial_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged trial fact in registry-number order, with positions."""
    fact = model.fact_trial(load_clean_export(spark, source_dir)).select("trial_id", "nct_number")
    return with_global_position(fact, [F.col("nct_number").asc_nulls_last()]).select(
        "position", "trial_id", "nct_number"
    )
