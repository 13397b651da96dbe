"""Cleaning and profiling transforms over landed export rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trialhouse.functions.conditions import canonical_condition
from trialhouse.functions.dates import parse_registry_date
from trialhouse.functions.keys import INT31, WIDE, text_key
from trialhouse.functions.lists import item_category, item_country, list_items, strip_spaces
from trialhouse.functions.numbers import DECIMAL_NUMBER, INTEGER_NUMBER, is_decimal_number
from trialhouse.functions.privacy import personal_matches, redact_text
from trialhouse.operators.joins import broadcast_if_small

BOOLEAN_TEXTS = ("true", "True", "TRUE", "false", "False", "FALSE")
REGISTRY_NUMBER = r"^NCT[0-9]{8}\z"


def content_hash(cols: list[str]) -> Column:
    """A digest of the given columns that tells NULL from any text.

    ``to_json`` leaves NULL fields out and quotes every text, so two rows get
    the same JSON exactly when they are equal column by column, NULL equal to
    NULL; times keep their microseconds.  Grouping by the 128-bit digest instead of the columns themselves
    keeps wide rows out of the shuffle.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {"timestampFormat": micros, "timestampNTZFormat": micros}
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]), options))


def flag_repeated_records(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column that occur more than once.

    A group of copies can be arbitrarily large; its rows are counted
    map-side before the shuffle, so a hot group costs one partial count per
    partition.
    """
    digest = content_hash(raw.columns)
    groups = raw.groupBy("file_id", "nct_number", digest.alias("_content")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") > 1).select("file_id", "nct_number", "copies")


def infer_column_types(clean: DataFrame, by: tuple = ()) -> DataFrame:
    """Storage type per text column: integer, bigint, double, boolean or string.

    One pass computes, for every column, whether all its non-NULL values fit
    each candidate type; the narrowest type that fits wins.  The single
    aggregate row is then unpivoted into one row per column.  With ``by`` the
    types are chosen for each group on its own, in the same pass.
    """
    string_cols = [f.name for f in clean.schema.fields if isinstance(f.dataType, StringType) and f.name not in by]
    aggs = []
    for c in string_cols:
        v = F.col(c)
        fits = {
            "integer": v.rlike(INTEGER_NUMBER) & v.try_cast("int").isNotNull(),
            "bigint": v.rlike(INTEGER_NUMBER) & v.try_cast("bigint").isNotNull(),
            "double": v.rlike(DECIMAL_NUMBER),
            "boolean": v.isin(*BOOLEAN_TEXTS),
        }
        aggs.append(F.count(v).alias(f"{c}__n"))
        for t, ok in fits.items():
            aggs.append(F.bool_and(v.isNull() | ok).alias(f"{c}__{t}"))
    row = clean.groupBy(*by).agg(*aggs)

    def storage_type(c: str) -> Column:
        out = F.when(F.col(f"{c}__n") == 0, F.lit("string"))
        for t in ("integer", "bigint", "double", "boolean"):
            out = out.when(F.col(f"{c}__{t}"), F.lit(t))
        return out.otherwise(F.lit("string"))

    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), storage_type(c).alias("storage_type")) for c in string_cols]
    )
    return row.select(*by, F.inline(entries))


def cast_to_storage_types(clean: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the storage types chosen by ``infer_column_types``."""
    spark_types = {"integer": "int", "bigint": "bigint", "double": "double", "boolean": "boolean"}
    out = []
    for f in clean.schema.fields:
        t = types.get(f.name, "string")
        out.append(F.col(f.name).cast(spark_types[t]).alias(f.name) if t in spark_types else F.col(f.name))
    return clean.select(*out)


def natural_texts(clean: DataFrame) -> DataFrame:
    """(entity, text): distinct natural texts behind every key of the model, in one scan."""

    def tagged(entity: str, text: Column) -> Column:
        return F.struct(F.lit(entity).alias("entity"), text.alias("text"))

    singles = F.array(
        tagged("trial", F.col("nct_number")),
        tagged("study_type", F.col("study_type")),
        tagged("phase", F.col("phases")),
    )
    conditions = F.transform(list_items("conditions"), lambda x: tagged("condition", canonical_condition(x)))
    interventions = F.transform(list_items("interventions"), lambda x: tagged("intervention", item_category(x)))
    countries = F.transform(list_items("locations"), lambda x: tagged("country", item_country(x)))
    empty = F.array().cast("array<struct<entity:string,text:string>>")
    everything = F.concat(
        singles,
        F.coalesce(conditions, empty),
        F.coalesce(interventions, empty),
        F.coalesce(countries, empty),
    )
    return clean.select(F.inline(everything)).where(F.col("text").isNotNull()).distinct()


def key_collisions(clean: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct texts of one entity, in both key forms."""
    texts = natural_texts(clean)
    keyed = texts.select(
        "entity",
        F.inline(
            F.array(
                F.struct(F.lit(WIDE).alias("key_mode"), text_key("text", WIDE).alias("key_value")),
                F.struct(F.lit(INT31).alias("key_mode"), text_key("text", INT31).alias("key_value")),
            )
        ),
    )
    shared = keyed.groupBy("key_mode", "entity", "key_value").agg(F.count(F.lit(1)).alias("texts"))
    return shared.where(F.col("texts") > 1)


def standardize_conditions_with_synonyms(cmap: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Condition items named by the curated synonyms, else by the built-in rules.

    A synonym matches an item when both agree after stripping spaces and
    lower-casing.  Synonyms without a canonical name are ignored; when
    several match, the smallest canonical name wins.
    """
    match_key = F.lower(strip_spaces("synonym"))
    lookup = (
        synonyms.where(F.col("canonical").isNotNull())
        .groupBy(match_key.alias("_key"))
        .agg(F.min("canonical").alias("_canonical"))
    )
    items = cmap.withColumn("_key", F.lower(strip_spaces("source_condition")))
    joined = items.join(broadcast_if_small(lookup), "_key", "left")
    return joined.select(
        "source_condition",
        F.coalesce("_canonical", "condition").alias("condition"),
        F.col("_canonical").isNotNull().alias("matched"),
    )


# Date texts checked by the quarantine, as in the trial fact.
QUARANTINE_DATE_COLUMNS = (
    "start_date",
    "primary_completion_date",
    "completion_date",
    "first_posted",
    "last_update_posted",
)


def quarantine_reasons(clean: DataFrame) -> Column:
    """Why a row is unfit for modelling, in a fixed order; empty when it is fit."""
    nct = F.col("nct_number")
    bad_date = F.lit(False)
    for c in QUARANTINE_DATE_COLUMNS:
        bad_date = bad_date | (F.col(c).isNotNull() & parse_registry_date(c, strict=False).isNull())
    checks = [
        ("missing_key", nct.isNull()),
        ("bad_key", nct.isNotNull() & ~nct.rlike(REGISTRY_NUMBER)),
        ("bad_date", bad_date),
        ("bad_enrollment", F.col("enrollment").isNotNull() & ~is_decimal_number("enrollment")),
    ]
    flags = F.array(*[F.when(ok, F.lit(reason)) for reason, ok in checks])
    return F.filter(flags, lambda r: r.isNotNull())


def split_quarantine(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fit rows unchanged, quarantined rows with their reasons)."""
    tagged = clean.withColumn("_reasons", quarantine_reasons(clean))
    fit = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    bad = tagged.where(F.size("_reasons") > 0).select("file_id", "nct_number", F.col("_reasons").alias("reasons"))
    return fit, bad


def redact_personal_data(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mask personal values in the text columns; count them per row.

    Every text column (or the given ones) is rewritten in one projection;
    ``redacted_values`` tells how many values each row had masked.
    """
    text_cols = columns or [f.name for f in clean.schema.fields if isinstance(f.dataType, StringType)]
    found = None
    for c in text_cols:
        found = personal_matches(c) if found is None else found + personal_matches(c)
    out = [redact_text(c).alias(c) if c in text_cols else F.col(c) for c in clean.columns]
    return clean.select(*out, (found if found is not None else F.lit(0)).cast("int").alias("redacted_values"))
