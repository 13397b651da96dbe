"""Streaming publish: every arriving delivery goes through the warehouse checks.

A delivery may arrive as any number of files, so the stream does not read those. It
reads manifests: once all files of a delivery are in place, its sender adds a row
that names their folder and the number of records. Each delivery is then read from its
folder whole, without records of others that lie there, compared with that number, and staged, checked and published whole or
not at all, oldest landing first. Deliveries that wait together are published as one load.

Which micro-batch brought a delivery is written down before it is published. The same
batch again is a replay after a stop, and what it already recorded is skipped; a
manifest for a delivery of an earlier batch is an error, as its rows would be lost.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialhouse.plans.warehouse import Delivery, Warehouse
from trialhouse.sources.storage import as_written

MANIFEST_SCHEMA = "file_id bigint, landed_at timestamp_ntz, folder string, records bigint"


class IncompleteDeliveryError(ValueError):
    """A delivery holds another number of records than its manifest says."""


class RepeatedDeliveryError(ValueError):
    """A second manifest arrived for a delivery."""


def _folder_path(path: Column) -> Column:
    """A folder without scheme and host, ending in one slash."""
    return F.concat(F.regexp_replace(F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), "/+$", ""), F.lit("/"))


def read_deliveries(spark: SparkSession, manifests: list, schema) -> DataFrame:
    """The rows of all deliveries that the manifests name, each only from its own folder."""
    named = spark.createDataFrame([(m.file_id, m.folder) for m in manifests], "file_id bigint, _folder string")
    files = spark.read.schema(schema).parquet(*sorted({m.folder for m in manifests}))
    rows = files.withColumn("_file", _folder_path(as_written("_metadata.file_path"))).join(F.broadcast(named), "file_id")
    return rows.where(F.startswith("_file", _folder_path(F.col("_folder")))).select(files.columns)


def publish_batch(warehouse: Warehouse, manifests: DataFrame, batch_id: int, schema) -> list[dict]:
    """Publish the deliveries that the manifests of one micro-batch name, in landing order."""
    spark = warehouse.spark
    arrived = manifests.orderBy("landed_at", "file_id").collect()
    times = Counter(m.file_id for m in arrived)
    seen = {r.file_id: r.batch_id for r in warehouse.arrivals().where(F.col("file_id").isin(list(times))).collect()}
    repeated = {i for i, n in times.items() if n > 1 or seen.get(i, batch_id) != batch_id}
    if repeated:
        raise RepeatedDeliveryError(f"more than one manifest for deliveries {sorted(repeated)}")
    new = [(i, batch_id) for i in times if i not in seen]
    if new:
        warehouse.note_arrivals(new)
    done = warehouse.recorded()
    pending = [m for m in arrived if m.file_id not in done]
    if not pending:
        return []
    rows = read_deliveries(spark, pending, schema)
    found = {r.file_id: r["count"] for r in rows.groupBy("file_id").count().collect()}
    wrong = [f"{m.file_id}: {m.records} records announced, {found.get(m.file_id, 0)} found" for m in pending if found.get(m.file_id, 0) != m.records]
    if wrong:
        raise IncompleteDeliveryError(f"delivery {'; '.join(wrong)}")
    return warehouse.publish(rows, [Delivery(m.file_id, m.landed_at, len(done) + n) for n, m in enumerate(pending, 1)])


def start_delivery_stream(
    spark: SparkSession,
    manifest_dir: str,
    schema,
    checkpoint_dir: str,
    warehouse_root: str,
    manifests_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start publishing the deliveries announced in ``manifest_dir``; ``schema`` is that of their rows.

    Each micro-batch takes all manifests that wait, or at most ``manifests_per_batch`` files of them.
    """
    warehouse = Warehouse(spark, warehouse_root)
    arrivals = spark.readStream.schema(MANIFEST_SCHEMA)
    if manifests_per_batch is not None:
        arrivals = arrivals.option("maxFilesPerTrigger", manifests_per_batch)
    writer = (
        arrivals.option("recursiveFileLookup", True).parquet(manifest_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: publish_batch(warehouse, batch, batch_id, schema) and None)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
