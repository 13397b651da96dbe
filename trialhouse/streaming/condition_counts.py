"""Streaming count of distinct trials per canonical condition.

Deliveries arrive as files in a landing folder.  The running state is the set
of distinct (condition, trial) pairs seen so far -- a streaming
deduplication, kept in the state store and checkpointed -- followed by a
count per condition.  Late deliveries are counted like any other: nothing is
dropped for lateness.  Each micro-batch writes the complete count table to a
folder of its own and then notes it as finished (a replayed batch writes a second
attempt and deletes nothing); the newest finished one is the current answer, so
one that a stop left half written is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialhouse.functions.conditions import canonical_condition
from trialhouse.functions.missing import normalize_nulls
from trialhouse.operators.model import explode_list
from trialhouse.sources.storage import is_missing_path


FINISHED_SCHEMA = "batch bigint, attempt string"


def snapshot_path(output_dir: str, batch: int, attempt: str) -> str:
    return f"{output_dir}/counts/batch={batch}/attempt={attempt}"


def condition_pairs(clean: DataFrame) -> DataFrame:
    """(condition_name, nct_number) for every condition item of a registry record."""
    items = explode_list(clean.where(F.col("nct_number").isNotNull()), "conditions")
    return items.select(canonical_condition("item").alias("condition_name"), "nct_number")


def start_condition_counts(
    spark: SparkSession,
    landing_dir: str,
    schema,
    checkpoint_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``landing_dir``; snapshots go to ``output_dir/counts/batch=<id>/attempt=<a>``.

    Each micro-batch takes all files that wait, or at most ``files_per_batch``: a snapshot
    holds every condition, so its cost does not depend on how much a micro-batch brings.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    deliveries = reader.parquet(landing_dir)
    pairs = condition_pairs(normalize_nulls(deliveries)).dropDuplicates(["condition_name", "nct_number"])
    counts = pairs.groupBy("condition_name").agg(F.count(F.lit(1)).alias("trial_count"))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(snapshot_path(output_dir, batch_id, attempt))
        spark.createDataFrame([(batch_id, attempt)], FINISHED_SCHEMA).write.mode("append").parquet(f"{output_dir}/finished")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_snapshot)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The count table written by the newest finished micro-batch."""
    schema = "condition_name string, trial_count bigint"
    try:
        newest = spark.read.schema(FINISHED_SCHEMA).parquet(f"{output_dir}/finished").orderBy(F.col("batch").desc(), "attempt").first()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        newest = None
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(output_dir, newest.batch, newest.attempt))
