"""Invariants on the odd table set: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trialhouse.operators import cleaning
from trialhouse.plans import history, modelling, reporting
from trialhouse.plans.history import DuplicateTrialError


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_one_current_version_per_registry_number(spark, odd_dir):
    latest = history.latest_trial_version(spark, odd_dir)
    numbers = modelling.hash_natural_keys(spark, odd_dir)
    assert latest.count() == latest.select("nct_number").distinct().count() == numbers.count()
    assert latest.where(F.col("nct_number").isNull()).count() == 0


def test_link_tables_are_unique_on_their_pairs(spark, odd_dir):
    for job, right in (
        (modelling.bridge_trial_condition, "condition_id"),
        (modelling.bridge_trial_intervention, "intervention_id"),
        (modelling.bridge_trial_country, "country_id"),
    ):
        links = job(spark, odd_dir)
        assert links.count() == links.select("trial_id", right).distinct().count()
        assert links.where(F.col("trial_id").isNull() | F.col(right).isNull()).count() == 0


def test_quarantine_and_fit_rows_cover_every_row(spark, odd_dir):
    clean = modelling.normalize_missing_markers(spark, odd_dir)
    fit, bad = cleaning.split_quarantine(clean)
    assert fit.count() + bad.count() == clean.count()


def test_histogram_counts_every_duration(spark, odd_dir):
    bins = reporting.duration_histogram(spark, odd_dir).collect()
    assert len(bins) == 30
    assert sum(b.trial_count for b in bins) == reporting.trial_durations(spark, odd_dir).count()


def test_repeated_records_are_counted_once_per_group(spark, odd_dir):
    raw_rows = modelling.normalize_missing_markers(spark, odd_dir).count()
    groups = modelling.flag_repeated_records(spark, odd_dir).agg(F.sum("copies"), F.count(F.lit(1))).first()
    distinct_rows = spark.read.parquet(f"{odd_dir}/trial_export.parquet").distinct().count()
    assert raw_rows - distinct_rows == (groups[0] or 0) - groups[1]


def test_conflicting_contents_need_two_versions(spark, odd_dir):
    conflicts = history.conflicting_trial_versions(spark, odd_dir)
    assert conflicts.where(F.col("versions") < 2).count() == 0
    assert conflicts.where(F.col("rows") < F.col("versions")).count() == 0


def test_incremental_trial_table_refuses_two_rows_for_one_new_trial(spark, odd_dir):
    with pytest.raises(DuplicateTrialError):
        history.append_new_trials(spark, odd_dir)
