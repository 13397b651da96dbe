"""Profiles of raw text columns: gaps, lists in one field, labels with several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trialhouse.functions.lists import LIST_SEPARATOR, strip_spaces


def varying_values(rows: DataFrame, columns: list[str], key: str) -> DataFrame:
    """(column_name, varying): how many keys have rows with different non-NULL values of a column.

    Values are compared by the smallest and largest 64-bit hash among a key's rows, which needs no
    value to be shuffled; two different values pass for equal with a chance of about 1 in 10^19.
    """
    hashed = {i: F.when(F.col(c).isNotNull(), F.xxhash64(c)) for i, c in enumerate(columns)}
    bounds = [f(h).alias(f"{side}_{i}") for i, h in hashed.items() for side, f in (("low", F.min), ("high", F.max))]
    by_key = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(*bounds)
    counts = by_key.agg(*[F.count_if(F.col(f"low_{i}") != F.col(f"high_{i}")).alias(f"n_{i}") for i in range(len(columns))])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("varying")) for i, c in enumerate(columns)])))


def profile_columns(rows: DataFrame, key: str) -> DataFrame:
    """One row per text column of ``rows``, with exact counts over all rows.

    Returns column_name; ``null_rows``; ``distinct_values``; ``folded_values``, the same without
    spaces around values and without regard to case, so that fewer of them mean spellings to standardize;
    ``max_items``, the most items separated by ``|`` in one value, NULL if there is no value; and ``varying_rows``, the
    number of values of ``key`` whose rows hold different values of the column.

    All columns are counted together: one shuffle of distinct (column, value), after
    which values only travel as digests.
    """
    columns = [f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)]
    tagged = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = rows.select(F.inline(tagged)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    described = values.select(
        "column_name",
        F.when(F.col("value").isNull(), F.col("n")).otherwise(0).alias("gaps"),
        F.when(F.col("value").isNotNull(), F.size(F.split("value", LIST_SEPARATOR, -1))).alias("items"),
        F.md5(F.lower(strip_spaces("value"))).alias("folded"),
    )
    folded = described.groupBy("column_name", "folded").agg(F.sum("gaps").alias("gaps"), F.count("*").alias("spellings"), F.max("items").alias("items"))
    known = F.col("folded").isNotNull()
    counts = folded.groupBy("column_name").agg(
        F.sum("gaps").alias("null_rows"),
        F.sum(F.when(known, F.col("spellings")).otherwise(0)).alias("distinct_values"),
        F.count_if(known).alias("folded_values"),
        F.max("items").alias("max_items"),
    )
    return counts.join(varying_values(rows, columns, key), "column_name").withColumnRenamed("varying", "varying_rows")
