"""Registry records delivered as JSON lines, as an API feed sends them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.sources.tables import EXPORT_COLUMNS

CORRUPT = "_corrupt_record"

# Layout of one feed record: the delivery's id and landing time, then every
# registry field as text.
FEED_SCHEMA = ", ".join(["file_id bigint", "landed_at timestamp_ntz"] + [f"{c} string" for c in EXPORT_COLUMNS])


def read_json_lines(spark: SparkSession, path: str, schema: str = FEED_SCHEMA) -> DataFrame:
    """Every line of a JSON-lines feed, parsed by a given schema, with its file name.

    Nothing is inferred, so every field keeps its text.  A line that is not a
    JSON object of that layout keeps its text in ``_corrupt_record`` instead
    of failing the feed.
    """
    return (
        spark.read.schema(f"{schema}, {CORRUPT} string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def split_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected lines) of parsed feed lines.

    Spark answers questions about the corrupt-record column only from a
    cached scan, so callers cache ``lines`` first.
    """
    records = lines.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejected = lines.where(F.col(CORRUPT).isNotNull()).select("source_file", F.col(CORRUPT).alias("line"))
    return records, rejected


def write_json_feed(df: DataFrame, path: str) -> None:
    """Write records as JSON lines; NULL fields are left out."""
    df.write.mode("errorifexists").json(path)
