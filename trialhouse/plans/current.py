"""The registry's current state as nine production tables, replaced as a whole.

Unlike the incremental warehouse, which only appends and rejects a delivery for one bad
record, this build sets unusable records aside and keeps each trial once, from its
newest record. Nothing of an older version stays: a trial that dropped a country loses the link.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.operators import model, quality
from trialhouse.operators.versions import current_records
from trialhouse.plans.common import load_clean_export
from trialhouse.plans.tablesets import TableSet
from trialhouse.plans.warehouse import PRODUCTION_SCHEMAS
from trialhouse.sources.storage import new_work_dir

# Link table, dimension and the column of the dimension's ids.
LINKS = (("trial_condition", "condition"), ("trial_intervention", "intervention"), ("trial_country", "country"))


class FailedChecksError(RuntimeError):
    """A build that breaks declared checks; the tables before it stay in use."""


def require_checks(tables: dict[str, DataFrame]) -> None:
    """Raises an error that names the declared checks which the tables break."""
    failed = quality.check_results(tables).where(~F.col("passed")).collect()
    if failed:
        raise FailedChecksError(", ".join(f"{r.table_name}.{r.column_name} {r.check_kind}: {r.failures}" for r in failed))


def publish_current_state(clean: DataFrame, production: TableSet, work_dir: str) -> None:
    """Replaces the production tables by those of the current records, if they pass all checks.

    Records without a registry number go to ``work_dir/quarantine``.
    """
    clean.where(F.col("nct_number").isNull()).write.parquet(f"{work_dir}/quarantine")
    current_records(clean).write.parquet(f"{work_dir}/current")
    staged = model.staged_model(clean.sparkSession.read.parquet(f"{work_dir}/current"))
    staged["country"] = staged["country"].where(F.col("country_name").isNotNull())
    columns = {t: [c.split()[0] for c in schema.split(",")] for t, schema in PRODUCTION_SCHEMAS.items()}
    production.replace({t: staged[t].select(columns[t]) for t in PRODUCTION_SCHEMAS}, accept=require_checks)


def describe_trials(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per trial with the names that its ids and links stand for; lists are sorted, empty if there are none."""
    named = [
        tables[link].join(tables[dim], f"{dim}_id").select("trial_id", F.lit(dim).alias("kind"), F.col(f"{dim}_name").alias("name"))
        for link, dim in LINKS
    ]
    lists = [F.array_sort(F.collect_set(F.when(F.col("kind") == dim, F.col("name")))).alias(plural) for dim, plural in (("condition", "conditions"), ("intervention", "interventions"), ("country", "countries"))]
    linked = reduce(DataFrame.unionByName, named).groupBy("trial_id").agg(*lists)
    trials = tables["trial"].join(tables["study_type"], "study_type_id", "left").join(tables["phase"], "phase_id", "left").join(linked, "trial_id", "left")
    none = F.array().cast("array<string>")
    return trials.select(
        "trial_id", "nct_number", "started_at", "primary_completed_at", "completed_at", "first_posted_at", "last_update_posted_at",
        "enrollment", "study_type_name", "phase_name", "acronym", "title",
        *[F.coalesce(c, none).alias(c) for c in ("conditions", "interventions", "countries")],
    )


def build_current_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the registry's current state and read every trial back from the nine tables."""
    work = new_work_dir(spark, "current")
    production = TableSet(spark, f"{work}/production")
    publish_current_state(load_clean_export(spark, source_dir), production, work)
    return describe_trials(production.read())
