"""The staging layer and the checks run on it.

The staged model is built from all landed records and written once; the
checks then read the written tables, column-pruned, instead of rebuilding the
model for each check.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.keys import WIDE
from trialhouse.operators import model, quality
from trialhouse.plans.common import load_clean_export
from trialhouse.plans.tablesets import TableSet
from trialhouse.plans.warehouse import PRODUCTION_SCHEMAS
from trialhouse.sources.storage import new_work_dir
from trialhouse.sources.tables import read_export


def write_staging_layer(
    spark: SparkSession, clean: DataFrame, staging_dir: str, mode: str = WIDE
) -> "OrderedDict[str, DataFrame]":
    """Write the ten staging tables under a new folder and read them back.

    Every build goes to a folder of its own, so a rebuild replaces the layer
    as a whole without touching the files of an earlier build.
    """
    staged = model.staged_model(clean, mode)
    paths = {t: f"{staging_dir}/{model.STAGING_NAMES[t]}" for t in staged}
    with ThreadPoolExecutor(max_workers=len(staged)) as pool:
        for f in [pool.submit(df.write.mode("errorifexists").parquet, paths[t]) for t, df in staged.items()]:
            f.result()
    return OrderedDict((t, spark.read.parquet(paths[t])) for t in staged)


def _staged(spark: SparkSession, source_dir: str) -> "OrderedDict[str, DataFrame]":
    clean = load_clean_export(spark, source_dir)
    return write_staging_layer(spark, clean, new_work_dir(spark, "staging"))


def build_staging_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staging layer from all landed records; row count per staging table."""
    staged = _staged(spark, source_dir)
    counts = [
        df.agg(F.lit(model.STAGING_NAMES[t]).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t, df in staged.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def replace_staging_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staging layer in place as deliveries land; rows per table after each run.

    The first run sees the earlier half of the deliveries, the second one all. After each run the
    tables are read under the same names, from whatever build is the current one.
    """
    raw = read_export(spark, source_dir)
    landed = [r.file_id for r in raw.groupBy("file_id").agg(F.min("landed_at").alias("landed_at")).orderBy("landed_at", "file_id").collect()]
    layer = TableSet(spark, new_work_dir(spark, "staging"))
    counts = []
    for run_no, visible in enumerate((landed[: math.ceil(len(landed) / 2)], landed), start=1):
        staged = model.staged_model(model.clean_export(raw.where(F.col("file_id").isin(visible))))
        layer.replace({model.STAGING_NAMES[t]: df for t, df in staged.items()})
        tables = layer.read()
        rows = reduce(DataFrame.unionByName, [df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t, df in tables.items()])
        counts += [(run_no, *r) for r in rows.collect()]
    return spark.createDataFrame(counts, "run_no int, table_name string, row_count bigint")


def gate(results: DataFrame) -> bool:
    """True when every check of a result table passed."""
    return results.where(~F.col("passed")).limit(1).count() == 0


def staging_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 29 checks on the staged model; the layer is published only if all pass.

    Returns the check results.  When every check passed, the staged tables are
    copied to a production folder next to the staging layer; otherwise
    nothing is published.
    """
    work = new_work_dir(spark, "gate")
    staged = write_staging_layer(spark, load_clean_export(spark, source_dir), f"{work}/staging")
    results = quality.check_results(staged, quality.STAGED_TABLE_NAMES)
    results = spark.createDataFrame(results.collect(), results.schema)
    if gate(results):
        for table, schema in PRODUCTION_SCHEMAS.items():
            cols = [c.strip().split(" ")[0] for c in schema.split(",")]
            staged[table].select(*cols).write.mode("errorifexists").parquet(f"{work}/prod/{table}")
    return results


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the ten unique columns of the staged model."""
    return quality.unique_violations(_staged(spark, source_dir), quality.STAGED_TABLE_NAMES)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL rows of the eleven NOT NULL columns of the staged model."""
    return quality.null_counts(_staged(spark, source_dir), quality.STAGED_TABLE_NAMES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values of the staged model without parent."""
    return quality.orphan_values(_staged(spark, source_dir), quality.STAGED_TABLE_NAMES)


def check_load_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraints each delivery, staged alone, would break in an empty production.

    All deliveries are staged side by side in one pass, grouped by file_id.
    """
    clean = load_clean_export(spark, source_dir)
    staged = model.staged_model(clean, by=("file_id",))
    return quality.constraint_violations(staged, by=("file_id",))
