"""Registry CSV files: reading delivered exports as text.

Exports quote fields with doubled quotes and allow line breaks inside quoted
fields, so files are read with ``multiLine`` and ``escape='"'``.  A multi-line
CSV file cannot be split between tasks; files are therefore landed as Parquet
first and every later step reads the Parquet copy in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.missing import normalize_nulls

FAILFAST = "FAILFAST"
PERMISSIVE = "PERMISSIVE"


def csv_reader(spark: SparkSession, mode: str = FAILFAST):
    """A reader for quoted registry CSV files with a header, every column as text.

    ``FAILFAST`` makes a malformed record (wrong field count, broken
    quoting) fail the job instead of being dropped or padded; ``PERMISSIVE``
    pads short records with NULLs.  Files read together must have the same
    header; another column order fails instead of filling the wrong columns.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode)
    )


def scan_csv(spark: SparkSession, paths: str | list[str], mode: str = FAILFAST) -> DataFrame:
    """One row per CSV record: ``source_file`` (the file's name) and every column as text.

    Empty fields, quoted or not, read as NULL.
    """
    df = csv_reader(spark, mode).csv(paths)
    columns = df.columns
    text = normalize_nulls(df, markers=("",))
    return text.select(F.col("_metadata.file_name").alias("source_file"), *columns)


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly inside a folder, sorted.

    The match is case-sensitive; names starting with ``_`` or ``.`` are
    skipped and subfolders are not entered.  Only the file listing runs;
    no file content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", False)
        .load(folder)
        .select("path")
    )
    return sorted(r.path for r in listing.collect())


def write_csv(df: DataFrame, path: str, file_of: str | None = None) -> None:
    """Write a table as quoted CSV with a header; NULL becomes an empty field.

    Spaces around values are kept (Spark's writer would trim them by default).
    With ``file_of`` each value of that column gets one file, in the folder
    ``<column>=<value>``, and the column itself is left out.
    """
    writer = df.write if file_of is None else df.repartition(file_of).write.partitionBy(file_of)
    (
        writer.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
