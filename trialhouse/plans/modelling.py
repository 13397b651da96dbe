"""Cleaning and modelling jobs over a folder of source tables.

Each job reads the landed export from ``source_dir`` and returns one table of
the cleaning steps or of the staged dimensional model.
"""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.dates import parse_registry_date
from trialhouse.functions.keys import INT31, WIDE, text_key
from trialhouse.functions.lists import item_category, item_country
from trialhouse.functions.numbers import round_half_away
from trialhouse.functions.privacy import encrypt_text, secret_column
from trialhouse.operators import model, registrations
from trialhouse.operators.cleaning import (
    flag_repeated_records as repeated_records,
    infer_column_types as column_types,
    key_collisions,
    standardize_conditions_with_synonyms,
)
from trialhouse.operators.cleaning import (
    redact_personal_data as redact_text_columns,
)
from trialhouse.operators.profile import profile_columns
from trialhouse.plans.common import load_clean_export
from trialhouse.sources.tables import read_export, read_synonyms


def normalize_missing_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export with every missing marker in a text column turned into NULL."""
    return load_clean_export(spark, source_dir)


def standardize_trial_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five registry dates of every export row, read from their English layouts."""
    clean = load_clean_export(spark, source_dir)
    dates = [parse_registry_date(src).alias(out) for src, out in model.DATE_COLUMNS]
    return clean.select("file_id", "nct_number", *dates)


def hash_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct registry number with its wide and 31-bit keys."""
    numbers = load_clean_export(spark, source_dir).where(F.col("nct_number").isNotNull())
    numbers = numbers.select("nct_number").distinct()
    return numbers.select(
        "nct_number",
        text_key("nct_number", WIDE).alias("trial_key"),
        text_key("nct_number", INT31).alias("trial_key_int31"),
    )


def explode_list_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item of the conditions, interventions and locations lists."""
    return model.explode_list_items(load_clean_export(spark, source_dir))


def extract_intervention_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct intervention item with its category."""
    items = model.explode_list(load_clean_export(spark, source_dir), "interventions", "intervention_item", keep=())
    items = items.distinct()
    return items.select("intervention_item", item_category("intervention_item").alias("category"))


def extract_site_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct site address with its country."""
    items = model.explode_list(load_clean_export(spark, source_dir), "locations", "location", keep=())
    items = items.distinct()
    return items.select("location", item_country("location").alias("country"))


def round_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct enrollment text with its whole participant count."""
    texts = load_clean_export(spark, source_dir).where(F.col("enrollment").isNotNull())
    texts = texts.select(F.col("enrollment").alias("enrollment_text")).distinct()
    return texts.select("enrollment_text", round_half_away("enrollment_text").alias("enrollment"))


def dim_study_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The study-type dimension."""
    return model.dim_study_type(load_clean_export(spark, source_dir))


def dim_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phase dimension; combined phases stay one label."""
    return model.dim_phase(load_clean_export(spark, source_dir))


def condition_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct condition item with its canonical condition."""
    return model.condition_map(load_clean_export(spark, source_dir))


def dim_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The condition dimension of canonical conditions."""
    return model.dim_condition(model.condition_map(load_clean_export(spark, source_dir)))


def dim_intervention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The intervention-category dimension."""
    return model.dim_intervention(load_clean_export(spark, source_dir))


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country dimension, the NULL country of empty site items included."""
    return model.dim_country(load_clean_export(spark, source_dir))


def fact_trial(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged trial fact: one typed, keyed row per export row."""
    return model.fact_trial(load_clean_export(spark, source_dir))


def bridge_trial_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trial-condition links."""
    return model.bridge_trial_condition(load_clean_export(spark, source_dir))


def bridge_trial_intervention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trial-category links."""
    return model.bridge_trial_intervention(load_clean_export(spark, source_dir))


def bridge_trial_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trial-country links."""
    return model.bridge_trial_country(load_clean_export(spark, source_dir))


def key_collision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys shared by two or more distinct natural texts, per entity and key form."""
    return key_collisions(load_clean_export(spark, source_dir))


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The storage type each text column of the export is landed with."""
    return column_types(load_clean_export(spark, source_dir))


def flag_repeated_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of export rows delivered more than once identically."""
    return repeated_records(read_export(spark, source_dir))


def condition_synonym_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition items standardized with the curated synonyms, else the built-in rules."""
    cmap = model.condition_map(load_clean_export(spark, source_dir))
    return standardize_conditions_with_synonyms(cmap, read_synonyms(spark, source_dir))


def redact_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export with e-mail addresses, phone numbers and titled names masked."""
    return redact_text_columns(load_clean_export(spark, source_dir))


def sponsor_key() -> bytes:
    """The 256-bit key for sponsor names, from the environment variable SPONSOR_KEY, in Base64."""
    key = base64.b64decode(os.environ.get("SPONSOR_KEY", ""), validate=True)
    if len(key) != 32:
        raise ValueError("set SPONSOR_KEY to 32 bytes in Base64")
    return key


def encrypt_sponsor_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export as landed, with the names of sponsors and collaborators readable for key holders only."""
    names = encrypt_text("sponsor_collaborators", secret_column(spark, sponsor_key()))
    return read_export(spark, source_dir).withColumn("sponsor_collaborators", names)


def profile_raw_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, spellings, list lengths and trials with changing values, per text column of the export."""
    return profile_columns(load_clean_export(spark, source_dir), "nct_number").withColumnRenamed("varying_rows", "varying_trials")


def group_double_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trials registered under several numbers: same lead sponsor, common secondary identifier."""
    return registrations.group_double_registrations(load_clean_export(spark, source_dir))
