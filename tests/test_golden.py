"""The six-row golden export from CSV to every model table and report."""

from __future__ import annotations

from datetime import date

import pytest

from tests.golden import golden_export
from trialhouse.operators import model, reports


@pytest.fixture(scope="module")
def clean(spark):
    return model.clean_export(golden_export(spark)).cache()


@pytest.fixture(scope="module")
def staged(clean):
    return model.staged_model(clean)


def count(df):
    return df.count()


def test_table_counts(staged):
    got = {t: count(df) for t, df in staged.items()}
    assert got == {
        "study_type": 2,
        "phase": 3,
        "condition_map": 8,
        "condition": 5,
        "intervention": 6,
        "country": 4,
        "trial": 6,
        "trial_condition": 7,
        "trial_intervention": 7,
        "trial_country": 5,
    }


def test_fact_values(staged):
    rows = {r.nct_number: r for r in staged["trial"].collect()}
    order = [f"NCT0000000{i}" for i in range(1, 7)]
    assert [rows[n].enrollment for n in order] == [100, 3, None, 0, 12, None]
    assert [rows[n].started_at for n in order] == [
        date(2020, 2, 1), date(2020, 2, 1), date(2020, 6, 1), None, date(2020, 7, 4), None,
    ]
    assert rows["NCT00000001"].title == 'Trial "one", with comma'
    assert rows["NCT00000003"].acronym is None


def test_histogram_edges(spark):
    same = spark.createDataFrame([(5,), (5,)], "duration_days int")
    bins = reports.duration_histogram(spark, same).collect()
    assert [b.trial_count for b in bins if b.trial_count] == [2] and [b.bin for b in bins if b.trial_count] == [15]
    empty = spark.createDataFrame([], "duration_days int")
    assert reports.duration_histogram(spark, empty).count() == 0


def test_phases_in_order(spark):
    phases = spark.createDataFrame([("Not Applicable",), ("Phase 2",), ("Phase 10",), ("Phase 1",)], "phase_name string")
    ordered = [r.phase_name for r in reports.phases_in_order(phases).orderBy("sort_rank").collect()]
    assert ordered == ["Phase 1", "Phase 10", "Phase 2", "Not Applicable"]
