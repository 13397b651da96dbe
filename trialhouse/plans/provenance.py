"""Where published rows come from.

Every row of the production tables was appended by one delivery. Its id is a function of
the delivered text, so the records that yield it can be found without keeping a trail while loading.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.conditions import canonical_condition
from trialhouse.functions.keys import pair_key, text_key
from trialhouse.functions.lists import item_category, item_country, list_items
from trialhouse.operators import model, quality
from trialhouse.plans.warehouse import PRODUCTION_SCHEMAS, Warehouse
from trialhouse.sources.storage import new_work_dir
from trialhouse.sources.tables import read_export, read_file_log


def yielded_rows(clean: DataFrame) -> DataFrame:
    """(file_id, table_name, row_id, source_records): how many records of each delivery yield a row of a table.

    A record counts once for a row, however often it names it.
    """
    lists = {
        "condition": ("conditions", canonical_condition),
        "intervention": ("interventions", item_category),
        "country": ("locations", item_country),
    }

    def keys(column: str, name_of: Callable[[Column], Column]) -> Column:
        return F.array_distinct(F.array_compact(F.transform(list_items(column), lambda item: text_key(name_of(item)))))

    items = clean.select(
        "file_id",
        text_key("nct_number").alias("trial"), text_key("study_type").alias("study_type"), text_key("phases").alias("phase"),
        *[keys(*source).alias(name) for name, source in lists.items()],
    )

    def links(name: str) -> Column:
        return F.when(F.col("trial").isNotNull(), F.transform(name, lambda key: pair_key(F.col("trial"), key)))

    ids = {t: F.array_compact(F.array(t)) for t in ("trial", "study_type", "phase")} | {t: F.col(t) for t in lists} | {f"trial_{t}": links(t) for t in lists}
    rows = items.select("file_id", F.inline(F.array(*[F.struct(F.lit(t).alias("table_name"), c.alias("ids")) for t, c in ids.items()])))
    return rows.select("file_id", "table_name", F.explode("ids").alias("row_id")).groupBy("file_id", "table_name", "row_id").agg(F.count(F.lit(1)).alias("source_records"))


def trace_rows(warehouse: Warehouse, raw: DataFrame, file_log: DataFrame) -> DataFrame:
    """Every production row with the delivery that appended it and the number of its records behind it."""
    loads = warehouse.ledger().select("load_id", "batch_no", "file_id")
    published = reduce(DataFrame.unionByName, [
        warehouse.table(t, with_load=True).select(F.lit(t).alias("table_name"), F.col(quality.TABLE_IDS[t]).alias("row_id"), "load_id", "batch_no")
        for t in PRODUCTION_SCHEMAS
    ]).join(loads, ["load_id", "batch_no"]).drop("load_id", "batch_no")
    files = file_log.groupBy("file_id").agg(F.min(F.struct("file_name", "snapshot_date")).alias("file"))
    traced = published.join(yielded_rows(model.clean_export(raw)), ["file_id", "table_name", "row_id"]).join(files, "file_id", "left")
    return traced.select("table_name", "row_id", "file_id", "source_records", "file.file_name", "file.snapshot_date")


def trace_production_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every delivery, then trace each production row back to its file."""
    raw = read_export(spark, source_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.run(raw)
    return trace_rows(warehouse, raw, read_file_log(spark, source_dir))
