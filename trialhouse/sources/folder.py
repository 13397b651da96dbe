"""Loading a folder of delivered registry CSV files into raw tables.

Each ``*.csv`` file becomes (or is appended to) the raw table named after the
file.  Column and table names follow the identifier rule, missing
markers become NULL before types are chosen, and every load proves that the
rows written equal the records parsed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.identifiers import safe_column_names, safe_identifier
from trialhouse.functions.missing import normalize_nulls
from trialhouse.operators.cleaning import cast_to_storage_types, infer_column_types
from trialhouse.sources.csv_files import FAILFAST, csv_reader, list_csv_files
from trialhouse.sources.storage import as_written, is_missing_path


class EmptyFolderError(FileNotFoundError):
    """The folder holds no CSV file to load."""


class ReconciliationError(RuntimeError):
    """The rows written differ from the records parsed."""


def _row_count(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return 0


def _existing_columns(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


class SchemaMismatchError(ValueError):
    """Delivered files hold columns or values that their existing raw table cannot keep."""


#: Storage types whose every value a table column of the given type can hold.
HOLDS = {
    "string": {"integer", "bigint", "double", "boolean", "string"},
    "double": {"integer", "double"},
    "bigint": {"integer", "bigint"},
    "int": {"integer"},
    "boolean": {"boolean"},
}


@dataclass(frozen=True)
class LandedFile:
    """A parsed CSV file: its name, record count and rows, all text."""

    name: str
    records: int
    rows: DataFrame


def land_csv_files(spark: SparkSession, paths: list[str], raw_root: str, mode: str = FAILFAST, side_by_side: int = 8) -> tuple[list[LandedFile], DataFrame]:
    """Parse CSV files once, those with the same header together; the files, and all their rows with their ``_table``."""
    with ThreadPoolExecutor(max_workers=side_by_side) as pool:
        headers = list(pool.map(lambda path: tuple(csv_reader(spark, mode).csv(path).columns), paths))
    alike: dict[tuple, list[str]] = {}
    for path, header in zip(paths, headers):
        alike.setdefault(header, []).append(path)
    files, everything = [], []
    for header, own in alike.items():
        parsed = csv_reader(spark, mode).csv(own).select("*", as_written("_metadata.file_name").alias("_file"))
        clean = normalize_nulls(parsed.toDF(*safe_column_names(list(header)), "_file"))
        parse = Observation(f"parse {uuid.uuid4().hex[:12]}")
        landing = f"{raw_root.rstrip('/')}/_landing/{uuid.uuid4().hex[:12]}"
        clean.observe(parse, F.count(F.lit(1)).alias("records")).write.mode("errorifexists").partitionBy("_file").parquet(landing)
        landed = spark.read.schema(clean.schema).parquet(landing)
        counts = {r._file: r["count"] for r in landed.groupBy("_file").count().collect()}
        names = [path.rstrip("/").rsplit("/", 1)[-1] for path in own]
        if sum(counts.get(name, 0) for name in names) != parse.get["records"]:
            raise ReconciliationError(f"parsed {parse.get['records']} records but landed {sum(counts.values())}")
        files += [LandedFile(name, counts.get(name, 0), landed.where(F.col("_file") == F.lit(name)).drop("_file")) for name in names]
        tables = spark.createDataFrame([(name, safe_identifier(name)) for name in names], "_file string, _table string")
        everything.append(landed.join(F.broadcast(tables), "_file").drop("_file"))
    return sorted(files, key=lambda f: f.name), reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), everything)


def load_table(spark: SparkSession, landed: list[LandedFile], types: dict[str, str], raw_root: str) -> list[dict]:
    """Load the landed files bound for one raw table; the reconciliation figures of each.

    Column ``types`` are chosen over all the files together, and a column that some
    lack is NULL there, so no value is lost. An existing table keeps its columns
    and types; files that do not fit them fail before anything is written.
    """
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [f.rows for f in landed])
    target = f"{raw_root.rstrip('/')}/{safe_identifier(landed[0].name)}"
    existing = _existing_columns(spark, target)
    if existing is not None:
        filled = together.agg(*[F.count(c).alias(c) for c in together.columns]).first().asDict()
        kept = {f.name: f.dataType.simpleString() for f in existing.fields}
        wrong = [c for c, n in filled.items() if c not in kept or n and types[c] not in HOLDS.get(kept[c], ())]
        if wrong:
            raise SchemaMismatchError(f"{', '.join(f.name for f in landed)}: {target} cannot hold columns {wrong}")
        columns = existing.fields
    else:
        columns = cast_to_storage_types(together, types).schema.fields
    report = []
    before = 0 if existing is None else _row_count(spark, target)
    for file in landed:
        typed = file.rows.select(*[(F.col(f.name) if f.name in file.rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns])
        typed.write.mode("append").parquet(target)
        after = _row_count(spark, target)
        if after - before != file.records:
            raise ReconciliationError(f"{file.name}: parsed {file.records} records but wrote {after - before} rows")
        report.append({"file_name": file.name, "table_name": safe_identifier(file.name), "records_read": file.records, "rows_written": after - before})
        before = after
    return report


def ingest_folder(
    spark: SparkSession, folder: str, raw_root: str, mode: str = FAILFAST, concurrent_tables: int = 8
) -> DataFrame:
    """Load every CSV file of a folder into its raw table; one report row per file.

    A multi-line CSV file is parsed by a single task, so all files are parsed
    side by side in one job, and the types of all tables are chosen in another.
    Then up to ``concurrent_tables`` raw tables are written at once.  Files that
    go to the same table load one after another, which keeps each file's
    count of written rows exact.
    """
    paths = list_csv_files(spark, folder)
    if not paths:
        raise EmptyFolderError(f"no CSV file to load in {folder}")
    landed, rows = land_csv_files(spark, paths, raw_root, mode, concurrent_tables)
    by_table: dict[str, list[LandedFile]] = {}
    for file in landed:
        by_table.setdefault(safe_identifier(file.name), []).append(file)
    types: dict[str, dict[str, str]] = {table: {} for table in by_table}
    for r in infer_column_types(rows, by=("_table",)).collect():
        types[r["_table"]][r.column_name] = r.storage_type

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_tables, len(by_table)))) as pool:
        loaded = list(pool.map(lambda table: load_table(spark, by_table[table], types[table], raw_root), by_table))
    report = sorted((r for rows in loaded for r in rows), key=lambda r: r["file_name"])
    return spark.createDataFrame(
        [(r["file_name"], r["table_name"], r["records_read"], r["rows_written"]) for r in report],
        "file_name string, table_name string, records_read bigint, rows_written bigint",
    )
