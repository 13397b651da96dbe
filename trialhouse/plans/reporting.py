"""The analytical report over a folder of source tables.

The report answers: how many trials are registered; how they split by study
type and phase; which conditions, countries and (completed) intervention
categories are most common; how long trials run; and how activity evolves
over time.  Trial-level figures use each trial's current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.conditions import canonical_condition
from trialhouse.functions.keys import text_key
from trialhouse.functions.lists import item_category, item_country
from trialhouse.operators import model, reports
from trialhouse.operators.versions import latest_versions
from trialhouse.plans.common import load_clean_export
from trialhouse.sources.storage import materialize


def _latest(spark: SparkSession, source_dir: str, with_labels: bool = False) -> DataFrame:
    return latest_versions(load_clean_export(spark, source_dir), with_labels=with_labels)


def total_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct registered trials, however often delivered."""
    clean = load_clean_export(spark, source_dir)
    return reports.total_trials(clean.select(text_key("nct_number").alias("trial_id")))


def label_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current trials with their study-type and phase names."""
    return reports.label_trials(_latest(spark, source_dir, with_labels=True))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report's filter choices: study types and phases in use, sorted."""
    return reports.filter_options(_latest(spark, source_dir, with_labels=True))


def trials_by_type_and_phase(
    spark: SparkSession, source_dir: str, study_type: str = reports.ALL, phase: str = reports.ALL
) -> DataFrame:
    """Current trials per study type and phase, optionally filtered."""
    return reports.trials_by_type_and_phase(_latest(spark, source_dir, with_labels=True), study_type, phase)


def top_conditions(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k conditions studied by the most trials."""
    counts = reports.trials_per_item_label(
        load_clean_export(spark, source_dir), "conditions", canonical_condition, "condition_name"
    )
    return reports.top_k(counts, "condition_name", "trial_count", k)


def top_countries(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most trials."""
    counts = reports.trials_per_item_label(
        load_clean_export(spark, source_dir), "locations", item_country, "country_name"
    )
    return reports.top_k(counts, "country_name", "trial_count", k)


def top_completed_interventions(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k intervention categories with the most completed trials."""
    clean = load_clean_export(spark, source_dir)
    return _top_completed(clean, latest_versions(clean), k)


def _top_completed(clean: DataFrame, latest: DataFrame, k: int) -> DataFrame:
    completed = reports.completed_trial_ids(latest)
    items = model.explode_list(clean.where(F.col("nct_number").isNotNull()), "interventions")
    pairs = items.select(
        text_key("nct_number").alias("trial_id"), item_category("item").alias("intervention_name")
    ).distinct()
    counts = (
        pairs.join(completed, "trial_id", "left_semi")
        .groupBy("intervention_name")
        .agg(F.count(F.lit(1)).alias("trial_count"))
    )
    return reports.top_k(counts, "intervention_name", "trial_count", k)


def completion_rate_by_intervention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each intervention category's trials that have a completion date."""
    clean = load_clean_export(spark, source_dir)
    return reports.completion_rate_by_intervention(
        model.bridge_trial_intervention(clean), latest_versions(clean), model.dim_intervention(clean)
    )


def trial_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed duration in days of each current trial with start and completion."""
    return reports.trial_durations(_latest(spark, source_dir))


def duration_histogram(spark: SparkSession, source_dir: str, bins: int = reports.DEFAULT_BINS) -> DataFrame:
    """Trial durations in equal-width bins."""
    return reports.duration_histogram(spark, trial_durations(spark, source_dir), bins)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate duration quantiles."""
    return reports.approx_duration_quantiles(spark, trial_durations(spark, source_dir))


def approx_trials_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct trials per country."""
    return reports.approx_trials_per_country(load_clean_export(spark, source_dir))


def duration_by_start_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration statistics per start year."""
    return reports.duration_by_start_year(_latest(spark, source_dir))


def trials_started_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current trials started per month and study type."""
    return reports.trials_started_per_month(_latest(spark, source_dir, with_labels=True))


def timeline_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current trials whose completion is not after their start."""
    return reports.timeline_violations(_latest(spark, source_dir))


def phases_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phase labels in the order of their first number."""
    return reports.phases_in_order(model.dim_phase(load_clean_export(spark, source_dir)))


def country_condition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trials per country and condition."""
    clean = load_clean_export(spark, source_dir)
    countries = reports.trial_label_pairs(clean, "locations", item_country, "country_name")
    conditions = reports.trial_label_pairs(clean, "conditions", canonical_condition, "condition_name")
    return reports.co_occurrence(countries, conditions, "country_name", "condition_name", "trials")


def report_dashboard_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every figure of the report in one table: (figure, label, sublabel, value).

    The current versions feed three figures, so they are computed once and
    kept as a reliable checkpoint in the shared folder; the other figures
    read the export directly.
    """
    clean = load_clean_export(spark, source_dir)
    used = ["trial_id", "nct_number", "study_type_name", "phase_name", "started_at", "completed_at"]
    latest = materialize(latest_versions(clean, with_labels=True).select(used))

    total = reports.total_trials(clean.select(text_key("nct_number").alias("trial_id"))).select(
        F.lit("total").alias("figure"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("sublabel"),
        F.col("total_trials").alias("value"),
    )
    type_phase = reports.trials_by_type_and_phase(latest).select(
        F.lit("type_phase").alias("figure"),
        F.col("study_type_name").alias("label"),
        F.col("phase_name").alias("sublabel"),
        F.col("trial_count").alias("value"),
    )

    def ranked(figure: str, df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(figure).alias("figure"),
            F.col(name).alias("label"),
            F.col("rank").cast("string").alias("sublabel"),
            F.col("trial_count").alias("value"),
        )

    conditions = reports.trials_per_item_label(clean, "conditions", canonical_condition, "condition_name")
    countries = reports.trials_per_item_label(clean, "locations", item_country, "country_name")
    bins = reports.duration_histogram(spark, reports.trial_durations(latest)).select(
        F.lit("durations").alias("figure"),
        F.col("bin").cast("string").alias("label"),
        F.lit(None).cast("string").alias("sublabel"),
        F.col("trial_count").alias("value"),
    )
    parts = [
        total,
        type_phase,
        ranked("top_conditions", reports.top_k(conditions, "condition_name", "trial_count", 10), "condition_name"),
        ranked("top_countries", reports.top_k(countries, "country_name", "trial_count", 10), "country_name"),
        ranked("top_completed_interventions", _top_completed(clean, latest, 10), "intervention_name"),
        bins,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("figure", "label", "sublabel", F.col("value").cast("bigint"))


def top_lead_sponsors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k lead sponsors with the most current trials."""
    latest = latest_versions(load_clean_export(spark, source_dir), extra=("sponsor_collaborators",))
    return reports.top_lead_sponsors(latest, k)


def enrollment_by_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned participants per study type and phase over current trials."""
    return reports.enrollment_by_phase(_latest(spark, source_dir, with_labels=True))


def site_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many current trials list so many sites in so many countries."""
    return reports.site_count_distribution(load_clean_export(spark, source_dir))
