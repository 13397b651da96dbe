"""Data-quality checks of the dimensional model.

The warehouse declares 29 checks: ten columns must be unique, eleven must
not be NULL and eight foreign keys must find their parent.  Before a delivery
is published, the constraints of the production tables (primary keys, foreign
keys, NOT NULL columns) are checked as well.

Tables are passed as a mapping from model table name (``study_type``,
``trial``, ``trial_country`` ...) to DataFrame.  Every check is an aggregation
over one column, so each table is read column-pruned; results of all checks
come back as one small DataFrame.

With ``by`` (for example ``("file_id",)``) the tables hold several groups
side by side and every check is evaluated per group in the same pass.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIP = "relationship"

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"

# Primary key of each model table.
TABLE_IDS = {
    "phase": "phase_id",
    "study_type": "study_type_id",
    "country": "country_id",
    "condition": "condition_id",
    "intervention": "intervention_id",
    "trial": "trial_id",
    "trial_condition": "trial_condition_id",
    "trial_intervention": "trial_intervention_id",
    "trial_country": "trial_country_id",
}

UNIQUE_COLUMNS = tuple(TABLE_IDS.items()) + (("trial", "nct_number"),)
NOT_NULL_COLUMNS = UNIQUE_COLUMNS + (("country", "country_name"),)

# (child table, child column, parent table, parent column)
RELATIONSHIPS = (
    ("trial", "study_type_id", "study_type", "study_type_id"),
    ("trial", "phase_id", "phase", "phase_id"),
    ("trial_condition", "trial_id", "trial", "trial_id"),
    ("trial_condition", "condition_id", "condition", "condition_id"),
    ("trial_intervention", "trial_id", "trial", "trial_id"),
    ("trial_intervention", "intervention_id", "intervention", "intervention_id"),
    ("trial_country", "trial_id", "trial", "trial_id"),
    ("trial_country", "country_id", "country", "country_id"),
)

# Columns the production tables declare NOT NULL besides their primary keys.
CONSTRAINT_NOT_NULL_COLUMNS = (
    ("trial", "nct_number"),
    ("study_type", "study_type_name"),
    ("phase", "phase_name"),
    ("condition", "condition_name"),
    ("intervention", "intervention_name"),
    ("country", "country_name"),
    ("trial_condition", "trial_id"),
    ("trial_condition", "condition_id"),
    ("trial_intervention", "trial_id"),
    ("trial_intervention", "intervention_id"),
    ("trial_country", "trial_id"),
    ("trial_country", "country_id"),
)

# Names of the staged tables as the model jobs call them.
STAGED_TABLE_NAMES = {
    "study_type": "dim_study_type",
    "phase": "dim_phase",
    "condition": "dim_condition",
    "intervention": "dim_intervention",
    "country": "dim_country",
    "trial": "fact_trial",
    "trial_condition": "bridge_trial_condition",
    "trial_intervention": "bridge_trial_intervention",
    "trial_country": "bridge_trial_country",
}


def declared_checks() -> list[tuple[str, str, str]]:
    """(table, column, kind) of the 29 checks, in declaration order."""
    checks = [(t, c, UNIQUE) for t, c in UNIQUE_COLUMNS]
    checks += [(t, c, NOT_NULL) for t, c in NOT_NULL_COLUMNS]
    checks += [(child, col, RELATIONSHIP) for child, col, _, _ in RELATIONSHIPS]
    return checks


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_values(df: DataFrame, column: str, by: tuple = ()) -> DataFrame:
    """(by..., value, occurrences) for each non-NULL value occurring more than once."""
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.where(F.col("occurrences") > 1)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, by: tuple = ()) -> DataFrame:
    """Child rows whose non-NULL value has no parent row (in the same group)."""
    keys = parent.select(*by, F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, [*by, column], "left_anti")


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str, by: tuple = ()) -> DataFrame:
    """(by..., column, orphan_rows) for each non-NULL value without parent row (in the same group).

    Child and parent values are counted together before they are shuffled, so
    one that most rows share takes no more room than any other.
    """
    used = child.where(F.col(column).isNotNull()).select(*by, column, F.lit(1).alias("_row"), F.lit(False).alias("_parent"))
    known = parent.select(*by, F.col(parent_column).alias(column), F.lit(0).alias("_row"), F.lit(True).alias("_parent"))
    values = used.unionByName(known).groupBy(*by, column).agg(F.sum("_row").alias("orphan_rows"), F.bool_or("_parent").alias("_found"))
    return values.where(~F.col("_found")).drop("_found")


def check_results(tables: dict[str, DataFrame], names: dict[str, str] | None = None, by: tuple = ()) -> DataFrame:
    """One row per declared check: table_name, column_name, check_kind, failures, passed.

    failures counts distinct repeated values for ``unique``, NULL rows for
    ``not_null`` and orphan child rows for ``relationship``.  All unique
    columns are counted in one shuffle of tagged values and all foreign keys
    resolved in another (child and parent values tagged by relationship),
    in one Spark SQL statement.  With ``by`` every check is evaluated per
    group, and a group gets a row only for checks with at least one row of
    input in that group.
    """
    spark = tables["trial"].sparkSession
    tag = uuid.uuid4().hex[:12]
    view = {t: f"c_{tag}_{t}" for t in tables}
    for t, df in tables.items():
        df.createOrReplaceTempView(view[t])
    keys = ", ".join(by)
    sel = f"{keys}, " if by else ""
    grp = f"GROUP BY {keys}" if by else ""
    nl = "\n        UNION ALL "
    unique_values = [
        f"SELECT {sel}'{t}' AS t, '{c}' AS c, CAST({c} AS STRING) AS v FROM {view[t]} WHERE {c} IS NOT NULL"
        for t, c in UNIQUE_COLUMNS
    ]
    nulls = [
        f"SELECT {sel}'{t}' AS t, '{c}' AS c, '{NOT_NULL}' AS k, count_if({c} IS NULL) AS failures FROM {view[t]} {grp}"
        for t, c in NOT_NULL_COLUMNS
    ]
    links = []
    for child, column, parent, parent_column in RELATIONSHIPS:
        links.append(f"SELECT {sel}'{child}' AS t, '{column}' AS c, {column} AS v, 1 AS child, false AS parent "
                     f"FROM {view[child]} WHERE {column} IS NOT NULL")
        links.append(f"SELECT {sel}'{child}', '{column}', {parent_column}, 0, true FROM {view[parent]}")
    defaults = [] if by else [
        f"SELECT '{t}' AS t, '{c}' AS c, '{k}' AS k, 0L AS failures" for t, c, k in declared_checks()
    ]
    group_cols = f"{keys}, " if by else ""
    sql = f"""
    WITH unique_values AS (
        {nl.join(unique_values)}
    ),
    value_counts AS (
        SELECT {group_cols}t, c, v, count(1) AS n FROM unique_values GROUP BY {group_cols}t, c, v
    ),
    uniques AS (
        SELECT {group_cols}t, c, '{UNIQUE}' AS k, count_if(n > 1) AS failures FROM value_counts GROUP BY {group_cols}t, c
    ),
    links AS (
        {nl.join(links)}
    ),
    per_value AS (
        SELECT {group_cols}t, c, v, sum(child) AS child_rows, bool_or(parent) AS has_parent
        FROM links GROUP BY {group_cols}t, c, v
    ),
    orphans AS (
        SELECT {group_cols}t, c, '{RELATIONSHIP}' AS k, sum(CASE WHEN has_parent THEN 0 ELSE child_rows END) AS failures
        FROM per_value GROUP BY {group_cols}t, c
    ),
    results AS (
        SELECT * FROM uniques
        UNION ALL SELECT * FROM orphans
        UNION ALL {nl.join(nulls + defaults)}
    )
    SELECT {group_cols}t, c, k, CAST(max(failures) AS BIGINT) AS failures FROM results GROUP BY {group_cols}t, c, k
    """
    out = spark.sql(sql)
    # the statement is analysed; its views are no longer needed
    for name in view.values():
        spark.catalog.dropTempView(name)
    shown = names or {}
    table_name = F.col("t")
    for model_name, shown_name in shown.items():
        table_name = F.when(F.col("t") == F.lit(model_name), F.lit(shown_name)).otherwise(table_name)
    return out.select(
        *by,
        table_name.alias("table_name"),
        F.col("c").alias("column_name"),
        F.col("k").alias("check_kind"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def unique_violations(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Every repeated value of the ten unique columns, with its occurrences."""
    parts = []
    for table, column in UNIQUE_COLUMNS:
        rep = repeated_values(tables[table], column)
        parts.append(rep.select(
            F.lit((names or {}).get(table, table)).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            "occurrences",
        ))
    return _union(parts)


def null_counts(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """NULL rows of each of the eleven NOT NULL columns (0 when none)."""
    parts = []
    for table, column in NOT_NULL_COLUMNS:
        parts.append(tables[table].agg(
            F.lit((names or {}).get(table, table)).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(F.col(column).isNull()).alias("null_rows"),
        ))
    return _union(parts)


def orphan_values(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """(child_table, child_column, value, orphan_rows) for values without parent."""
    parts = []
    for child, column, parent, parent_column in RELATIONSHIPS:
        parts.append(orphan_counts(tables[child], column, tables[parent], parent_column).select(
            F.lit((names or {}).get(child, child)).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(column).cast("bigint").alias("value"),
            "orphan_rows",
        ))
    return _union(parts)


def constraint_violations(tables: dict[str, DataFrame], by: tuple = ()) -> DataFrame:
    """(by..., constraint_kind, table_name, column_name, violations) with violations > 0.

    Primary key: rows whose key is NULL or shared.  Foreign key: child rows
    whose non-NULL value has no parent.  NOT NULL: NULL rows.
    """
    parts = []
    for table, column in TABLE_IDS.items():
        df = tables[table]
        key_counts = df.groupBy(*by, column).agg(F.count(F.lit(1)).alias("_n"))
        bad = key_counts.where(F.col(column).isNull() | (F.col("_n") > 1))
        violations = bad.groupBy(*by).agg(F.sum("_n").alias("violations"))
        parts.append(violations.select(
            *by, F.lit(PRIMARY_KEY).alias("constraint_kind"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), "violations"))
    for child, column, parent, parent_column in RELATIONSHIPS:
        bad = orphan_counts(tables[child], column, tables[parent], parent_column, by)
        violations = bad.groupBy(*by).agg(F.sum("orphan_rows").alias("violations"))
        parts.append(violations.select(
            *by, F.lit(FOREIGN_KEY).alias("constraint_kind"), F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"), "violations"))
    for table, column in CONSTRAINT_NOT_NULL_COLUMNS:
        violations = tables[table].where(F.col(column).isNull()).groupBy(*by).agg(
            F.count(F.lit(1)).alias("violations"))
        parts.append(violations.select(
            *by, F.lit(NOT_NULL).alias("constraint_kind"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), "violations"))
    out = _union(parts)
    return out.where(F.col("violations") > 0).select(
        *by, "constraint_kind", "table_name", "column_name", F.col("violations").cast("bigint"))


# --- checks of deliveries against what is already published --------------------
#
# Production passed every check when it was published and its rows never
# change, so a check over production plus a delivery's new rows can only fail
# through the new rows.  A row is new when its id is not published yet; equal
# ids come from equal texts, so a new row can repeat only rows of its own
# delivery.  What a staged row breaks if it is new thus follows from its
# delivery alone, and is worked out for all deliveries in one pass.


def faults_of_new_rows(staged: dict[str, DataFrame], by: tuple = ()) -> DataFrame:
    """(by..., table_name, row_id, column_name, measure, value) with value > 0: what the rows of an id break if they are new.

    Measures: ``repeated_values`` (distinct non-NULL values occurring more
    than once) and ``key_rows`` (rows with a NULL or shared key) of unique
    columns; ``null_rows`` of NOT NULL columns; ``orphan_rows`` of foreign keys.
    Each group is staged with the parents of its rows, so an orphan is a row
    without parent there.
    """
    null_columns: dict[str, list[str]] = {}
    for table, column in sorted(set(NOT_NULL_COLUMNS) | set(CONSTRAINT_NOT_NULL_COLUMNS)):
        null_columns.setdefault(table, []).append(column)

    def fault(column: str, measure: str, value: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(measure).alias("measure"), value.cast("bigint").alias("value"))

    parts = []
    for table, key in TABLE_IDS.items():
        missing = null_columns.get(table, [])
        rows = staged[table].groupBy(*by, F.col(key).alias("row_id")).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_{c}") for c in missing]
        )
        repeated = F.col("row_id").isNotNull() & (F.col("_n") > 1)
        faults = [
            fault(key, "repeated_values", F.when(repeated, 1).otherwise(0)),
            fault(key, "key_rows", F.when(repeated | F.col("row_id").isNull(), F.col("_n")).otherwise(0)),
            *[fault(c, "null_rows", F.col(f"_{c}")) for c in missing],
        ]
        parts.append(rows.select(*by, F.lit(table).alias("table_name"), "row_id", F.inline(F.array(*faults))))
    numbers = staged["trial"].where(F.col("nct_number").isNotNull()).groupBy(*by, F.col("trial_id").alias("row_id"), "nct_number").count()
    parts.append(numbers.where(F.col("count") > 1).select(
        *by, F.lit("trial").alias("table_name"), "row_id", F.inline(F.array(fault("nct_number", "repeated_values", F.lit(1))))))
    for child, column, parent, parent_column in RELATIONSHIPS:
        bad = orphans(staged[child], column, staged[parent], parent_column, by)
        rows = bad.groupBy(*by, F.col(TABLE_IDS[child]).alias("row_id")).count()
        parts.append(rows.select(
            *by, F.lit(child).alias("table_name"), "row_id", F.inline(F.array(fault(column, "orphan_rows", F.col("count"))))))
    return _union(parts).where(F.col("value") > 0)


def failed_checks(measures: list) -> int:
    """How many of the 29 declared checks and of the production constraints the measures of a delivery break.

    A check and the constraint on the same column count separately.
    """
    broken = {(r.table_name, r.column_name, r.measure) for r in measures if r.value}
    of_kind = {UNIQUE: "repeated_values", NOT_NULL: "null_rows", RELATIONSHIP: "orphan_rows"}
    checks = [(t, c, of_kind[kind]) for t, c, kind in declared_checks()]
    constraints = [(t, c, "key_rows") for t, c in TABLE_IDS.items()]
    constraints += [(child, c, "orphan_rows") for child, c, _, _ in RELATIONSHIPS]
    constraints += [(t, c, "null_rows") for t, c in CONSTRAINT_NOT_NULL_COLUMNS]
    return sum(key in broken for key in checks + constraints)
