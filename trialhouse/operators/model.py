"""The dimensional model of registry exports.

Five dimensions (study type, phase, condition, intervention, country), the
trial fact, the condition map and three link tables, each a function of the
cleaned export (missing markers already NULL, see ``clean_export``).

Every key is a pure function of its natural text (``functions.keys``), so the
fact and the link tables compute keys in place instead of joining to their
dimensions.  The result equals the join route for link rows whose trial and
label exist, which are the only rows the join route keeps; each link table
therefore costs a single aggregation shuffle, with map-side partial
aggregation absorbing hot labels such as ``COVID-19``.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.functions.conditions import canonical_condition
from trialhouse.functions.dates import parse_registry_date
from trialhouse.functions.keys import WIDE, pair_key, text_key
from trialhouse.functions.lists import item_category, item_country, list_items
from trialhouse.functions.missing import normalize_nulls
from trialhouse.functions.numbers import round_half_away

LIST_COLUMNS = ("conditions", "interventions", "locations")

# Registry date columns and the fact columns they become.
DATE_COLUMNS = (
    ("start_date", "started_at"),
    ("primary_completion_date", "primary_completed_at"),
    ("completion_date", "completed_at"),
    ("first_posted", "first_posted_at"),
    ("last_update_posted", "last_update_posted_at"),
)

FACT_COLUMNS = (
    "trial_id",
    "nct_number",
    "started_at",
    "primary_completed_at",
    "completed_at",
    "first_posted_at",
    "last_update_posted_at",
    "interventions",
    "enrollment",
    "study_type_id",
    "phase_id",
    "acronym",
    "title",
)

# The published trial table has no interventions column.
PUBLISHED_TRIAL_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "interventions")


def clean_export(raw: DataFrame) -> DataFrame:
    """The export with every missing marker turned into NULL."""
    return normalize_nulls(raw)


def explode_list(df: DataFrame, column: str, item: str = "item", keep=("nct_number",)) -> DataFrame:
    """One row per item of a list column, with the given columns kept."""
    return df.select(*keep, F.explode(list_items(column)).alias(item))


def explode_list_items(clean: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """(list_column, nct_number, item) for the items of all list columns, in one scan."""
    tagged = F.array(
        *[F.struct(F.lit(c).alias("list_column"), list_items(c).alias("items")) for c in columns]
    )
    return (
        clean.select("nct_number", F.inline(tagged))
        .select("list_column", "nct_number", F.explode("items").alias("item"))
    )


# --- dimensions -----------------------------------------------------------


def dim_study_type(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct non-NULL study-type labels, as written, keyed.

    ``by`` names grouping columns (such as ``file_id``) that are kept in front:
    the dimension is then built for each group on its own, in the same pass.
    """
    rows = clean.where(F.col("study_type").isNotNull())
    names = rows.select(*by, F.col("study_type").alias("study_type_name")).distinct()
    return names.select(*by, text_key("study_type_name", mode).alias("study_type_id"), "study_type_name")


def dim_phase(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct non-NULL phase labels, combined phases kept whole, keyed."""
    rows = clean.where(F.col("phases").isNotNull())
    names = rows.select(*by, F.col("phases").alias("phase_name")).distinct()
    return names.select(*by, text_key("phase_name", mode).alias("phase_id"), "phase_name")


def condition_map(clean: DataFrame, by: tuple = ()) -> DataFrame:
    """Each distinct condition item with its canonical condition."""
    items = explode_list(clean, "conditions", "source_condition", keep=by).distinct()
    return items.select(*by, "source_condition", canonical_condition("source_condition").alias("condition"))


def dim_condition(cmap: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct canonical conditions of a condition map, keyed."""
    names = cmap.select(*by, F.col("condition").alias("condition_name")).distinct()
    return names.select(*by, text_key("condition_name", mode).alias("condition_id"), "condition_name")


def dim_intervention(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct intervention categories (text before the first colon), keyed."""
    items = explode_list(clean, "interventions", keep=by)
    names = items.select(*by, item_category("item").alias("intervention_name")).distinct()
    return names.select(*by, text_key("intervention_name", mode).alias("intervention_id"), "intervention_name")


def dim_country(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct countries of all site addresses, NULL included, keyed.

    The NULL country of an empty item is keyed as ``''``, so it shares its id
    with a real ``''`` country; the quality checks report both.
    """
    items = explode_list(clean, "locations", keep=by)
    names = items.select(*by, item_country("item").alias("country_name")).distinct()
    key = text_key(F.coalesce(F.col("country_name"), F.lit("")), mode)
    return names.select(*by, key.alias("country_id"), "country_name")


# --- fact -------------------------------------------------------------------


def trial_columns(clean: DataFrame, mode: str = WIDE, strict: bool = True) -> list[Column]:
    """Typed, keyed fact columns for each export row (see ``fact_trial``)."""
    dates = {out: parse_registry_date(src, strict).alias(out) for src, out in DATE_COLUMNS}
    exprs = {
        "trial_id": text_key("nct_number", mode).alias("trial_id"),
        "nct_number": F.col("nct_number"),
        **dates,
        "interventions": F.col("interventions"),
        "enrollment": round_half_away("enrollment").alias("enrollment"),
        "study_type_id": text_key("study_type", mode).alias("study_type_id"),
        "phase_id": text_key("phases", mode).alias("phase_id"),
        "acronym": F.col("acronym"),
        "title": F.col("title"),
    }
    return [exprs[c] for c in FACT_COLUMNS]


def fact_trial(clean: DataFrame, mode: str = WIDE, strict: bool = True, by: tuple = ()) -> DataFrame:
    """One typed, keyed row per export row; repeats and re-deliveries kept."""
    return clean.select(*by, *trial_columns(clean, mode, strict))


# --- link tables --------------------------------------------------------------


def _link(pairs: DataFrame, right_id: str, link_id: str, mode: str, by: tuple) -> DataFrame:
    distinct = pairs.distinct()
    return distinct.select(*by, pair_key("trial_id", right_id, mode).alias(link_id), "trial_id", right_id)


def bridge_trial_condition(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct (trial, canonical condition) pairs with their pair key."""
    items = explode_list(clean.where(F.col("nct_number").isNotNull()), "conditions", keep=(*by, "nct_number"))
    pairs = items.select(
        *by,
        text_key("nct_number", mode).alias("trial_id"),
        text_key(canonical_condition("item"), mode).alias("condition_id"),
    )
    return _link(pairs, "condition_id", "trial_condition_id", mode, by)


def bridge_trial_intervention(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct (trial, intervention category) pairs with their pair key."""
    items = explode_list(clean.where(F.col("nct_number").isNotNull()), "interventions", keep=(*by, "nct_number"))
    pairs = items.select(
        *by,
        text_key("nct_number", mode).alias("trial_id"),
        text_key(item_category("item"), mode).alias("intervention_id"),
    )
    return _link(pairs, "intervention_id", "trial_intervention_id", mode, by)


def bridge_trial_country(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> DataFrame:
    """Distinct (trial, country) pairs; empty site items give no row."""
    items = explode_list(clean.where(F.col("nct_number").isNotNull()), "locations", keep=(*by, "nct_number"))
    country = item_country("item")
    pairs = items.where(country.isNotNull()).select(
        *by,
        text_key("nct_number", mode).alias("trial_id"),
        text_key(country, mode).alias("country_id"),
    )
    return _link(pairs, "country_id", "trial_country_id", mode, by)


# --- the whole staged model ---------------------------------------------------

# Staging table name of each model table.
STAGING_NAMES = OrderedDict(
    [
        ("study_type", "stg_study_type"),
        ("phase", "stg_phase"),
        ("condition_map", "lst_conditions"),
        ("condition", "stg_condition"),
        ("intervention", "stg_intervention"),
        ("country", "stg_country"),
        ("trial", "stg_trial"),
        ("trial_condition", "stg_trial_condition"),
        ("trial_intervention", "stg_trial_intervention"),
        ("trial_country", "stg_trial_country"),
    ]
)

# The nine tables that are published (the condition map stays in staging).
MODEL_TABLES = tuple(t for t in STAGING_NAMES if t != "condition_map")


def staged_model(clean: DataFrame, mode: str = WIDE, by: tuple = ()) -> "OrderedDict[str, DataFrame]":
    """All ten staged tables of one cleaned export, by model table name.

    With ``by`` (for example ``("file_id",)``) every table is built for each
    group separately, in the same pass, and carries the grouping columns.
    """
    cmap = condition_map(clean, by)
    return OrderedDict(
        [
            ("study_type", dim_study_type(clean, mode, by)),
            ("phase", dim_phase(clean, mode, by)),
            ("condition_map", cmap),
            ("condition", dim_condition(cmap, mode, by)),
            ("intervention", dim_intervention(clean, mode, by)),
            ("country", dim_country(clean, mode, by)),
            ("trial", fact_trial(clean, mode, by=by)),
            ("trial_condition", bridge_trial_condition(clean, mode, by)),
            ("trial_intervention", bridge_trial_intervention(clean, mode, by)),
            ("trial_country", bridge_trial_country(clean, mode, by)),
        ]
    )
