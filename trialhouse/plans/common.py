"""Inputs shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators.model import clean_export
from trialhouse.sources.tables import read_export


def load_clean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export of ``source_dir`` with missing markers turned into NULL."""
    return clean_export(read_export(spark, source_dir))
