"""Missing-value markers of registry exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Texts read as a missing value: the default missing-value texts of common CSV readers.
# Matching is exact: case and surrounding spaces matter.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def sql_text_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _marker_list(markers) -> str:
    return ", ".join(sql_text_literal(m) for m in markers)


def null_if_marker(col: Column | str, markers=MISSING_MARKERS) -> Column:
    """The value, or NULL when it is exactly one of the missing markers."""
    if isinstance(col, str):
        return F.expr(f"CASE WHEN `{col}` IN ({_marker_list(markers)}) THEN NULL ELSE `{col}` END")
    return F.when(~col.isin(*markers), col)


def normalize_nulls(df: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Replace missing markers by NULL in every string column, in one projection.

    Column names, order and types are kept.  Floating-point NaN becomes NULL
    too; other columns pass through.  The projection is handed over as SQL
    text, one expression per column.
    """
    listed = _marker_list(markers)
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            exprs.append(f"CASE WHEN `{f.name}` IN ({listed}) THEN NULL ELSE `{f.name}` END AS `{f.name}`")
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            exprs.append(f"CASE WHEN isnan(`{f.name}`) THEN NULL ELSE `{f.name}` END AS `{f.name}`")
        else:
            exprs.append(f"`{f.name}`")
    return df.selectExpr(*exprs)
