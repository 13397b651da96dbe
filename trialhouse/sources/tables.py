"""Source tables: one Parquet dataset per table inside a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_TABLE = "trial_export"
FILE_LOG_TABLE = "export_file_log"
SYNONYM_TABLE = "condition_synonym"

# Columns of a registry export record besides the delivery's file_id and
# landed_at, in delivered order.
EXPORT_COLUMNS = (
    "nct_number",
    "title",
    "acronym",
    "status",
    "study_results",
    "conditions",
    "interventions",
    "outcome_measures",
    "sponsor_collaborators",
    "gender",
    "age",
    "phases",
    "enrollment",
    "funded_bys",
    "study_type",
    "study_designs",
    "other_ids",
    "start_date",
    "primary_completion_date",
    "completion_date",
    "first_posted",
    "results_first_posted",
    "last_update_posted",
    "locations",
    "url",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed registry records, raw: one row per delivered record."""
    return read_table(spark, source_dir, EXPORT_TABLE)


def read_file_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered export file."""
    return read_table(spark, source_dir, FILE_LOG_TABLE)


def read_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated condition synonyms."""
    return read_table(spark, source_dir, SYNONYM_TABLE)
