"""Queries without a reference statement: bounds, consistency and invented inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trialhouse.operators import cleaning, reports
from trialhouse.plans import history, modelling, reporting


def test_approximate_trials_per_country_within_five_percent(spark, medium_dir):
    approx = {r.country_name: r.approx_trials for r in reporting.approx_trials_per_country(spark, medium_dir).collect()}
    exact = reporting.top_countries(spark, medium_dir, k=100000).collect()
    assert set(approx) == {r.country_name for r in exact}
    for r in exact:
        assert abs(approx[r.country_name] - r.trial_count) <= 0.05 * r.trial_count


def test_approximate_quantiles_are_input_values_at_the_right_rank(spark, medium_dir):
    values = sorted(r.duration_days for r in reporting.trial_durations(spark, medium_dir).collect())
    n = len(values)
    for r in reporting.approx_duration_quantiles(spark, medium_dir).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_days]
        assert positions, r
        assert any(abs(p - r.q * n) <= 0.01 * n + 1 for p in positions), r


def test_approximate_quantiles_of_nothing_are_empty(spark):
    empty = spark.createDataFrame([], "duration_days int")
    assert reports.approx_duration_quantiles(spark, empty).count() == 0


def test_dashboard_figures_equal_their_reports(spark, small_dir):
    figures = reporting.report_dashboard_figures(spark, small_dir).collect()
    by_figure = {}
    for f in figures:
        by_figure.setdefault(f.figure, []).append(f)
    assert [f.value for f in by_figure["total"]] == [reporting.total_trials(spark, small_dir).first()[0]]
    conditions = reporting.top_conditions(spark, small_dir).collect()
    assert sorted((f.label, int(f.sublabel), f.value) for f in by_figure["top_conditions"]) == sorted(
        (r.condition_name, r.rank, r.trial_count) for r in conditions
    )
    assert sum(f.value for f in by_figure["durations"]) == reporting.trial_durations(spark, small_dir).count()
    assert len(by_figure["durations"]) == 30


def test_filtered_type_and_phase_counts_are_subsets(spark, small_dir):
    everything = {(r.study_type_name, r.phase_name): r.trial_count for r in reporting.trials_by_type_and_phase(spark, small_dir).collect()}
    only = reporting.trials_by_type_and_phase(spark, small_dir, study_type="Interventional", phase="Phase 2").collect()
    assert [(r.study_type_name, r.phase_name, r.trial_count) for r in only] == [
        ("Interventional", "Phase 2", everything[("Interventional", "Phase 2")])
    ]
    assert reporting.trials_by_type_and_phase(spark, small_dir, study_type="no such type").count() == 0


def test_version_history_intervals_chain(spark, small_dir):
    rows = history.trial_version_history(spark, small_dir).collect()
    by_trial = {}
    for r in rows:
        by_trial.setdefault(r.nct_number, []).append(r)
    for versions in by_trial.values():
        versions.sort(key=lambda r: r.version_no)
        assert [v.version_no for v in versions] == list(range(1, len(versions) + 1))
        assert [v.is_current for v in versions] == [False] * (len(versions) - 1) + [True]
        for earlier, later in zip(versions, versions[1:]):
            assert earlier.valid_to == later.valid_from
        assert versions[-1].valid_to is None


def test_current_version_agrees_with_history(spark, small_dir):
    current = {r.nct_number: r.file_id for r in history.latest_trial_version(spark, small_dir).collect()}
    last = {r.nct_number: r.file_id for r in history.trial_version_history(spark, small_dir).where("is_current").collect()}
    assert current == last


def test_partitioned_write_reads_back_every_trial(spark, small_dir):
    per_year = history.partitioned_trial_write(spark, small_dir).collect()
    assert sum(r.trials for r in per_year) == history.latest_trial_version(spark, small_dir).count()


def test_quarantine_and_clean_rows_add_up(spark, small_dir):
    clean = modelling.normalize_missing_markers(spark, small_dir)
    fit, bad = cleaning.split_quarantine(clean)
    assert fit.count() + bad.count() == clean.count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_quarantine_reasons_on_invented_rows(spark):
    # made-up records: one of each kind of fault, and one fit row
    rows = [
        (None, "March 4, 2021", "10"),
        ("NCT1234", "March 4, 2021", "10"),
        ("NCT00000001", "2021-03-04", "10"),
        ("NCT00000002", "March 2021", "ten"),
        ("NCT00000003", "March 2021 4", "10.5"),
    ]
    df = spark.createDataFrame(rows, "nct_number string, start_date string, enrollment string")
    for c in ("primary_completion_date", "completion_date", "first_posted", "last_update_posted"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("file_id", F.lit(1).cast("bigint"))
    got = {r.nct_number: r.reasons for r in cleaning.split_quarantine(df)[1].collect()}
    assert got == {None: ["missing_key"], "NCT1234": ["bad_key"], "NCT00000001": ["bad_date"], "NCT00000002": ["bad_enrollment"]}


def test_redaction_on_invented_personal_data(spark):
    # made-up contact details, not real people or numbers
    texts = [
        ("Contact Dr. Jane Roe at jane.roe@example.org or +1 (555) 010-9999",),
        ("Site lead Prof. Ana Ruiz, phone: 0049 30 1234567",),
        ("Enrollment 2020-001234-56 opened 2021-03-04",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "title string")
    out = cleaning.redact_personal_data(df).collect()
    assert out[0].title == "Contact [name] at [email] or [phone]" and out[0].redacted_values == 3
    assert "Ana Ruiz" not in out[1].title and "1234567" not in out[1].title and out[1].redacted_values == 2
    assert out[2].title == "Enrollment 2020-001234-56 opened 2021-03-04" and out[2].redacted_values == 0
    assert out[3].title is None and out[3].redacted_values == 0


def test_only_texts_with_a_personal_value_go_through_all_patterns(spark):
    from trialhouse.functions.privacy import may_be_personal, personal_matches, redact_text

    # made-up contact details, one kind each
    texts = ["Mail roe@example.org", "Ask Mrs. Roe", "Fax 555 010 9999", "Drug: 2 mg (oral), Madrid 28001", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(may_be_personal(F.col("t")), personal_matches("t"), redact_text("t")).collect()
    assert [tuple(r) for r in got] == [(True, 1, "Mail [email]"), (True, 1, "Ask [name]"), (True, 1, "[phone]"), (False, 0, texts[3]), (None, 0, None)]


def test_encrypted_text_decrypts_with_the_key(spark):
    from trialhouse.functions.privacy import encrypt_text

    key = F.lit("0123456789abcdef")
    df = spark.createDataFrame([("Jane Roe",)], "name string")
    back = df.select(F.aes_decrypt(F.unbase64(encrypt_text("name", key)), key, F.lit("GCM")).cast("string")).first()[0]
    assert back == "Jane Roe"


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_limits(spark, small_dir, k):
    got = reporting.top_completed_interventions(spark, small_dir, k=k).collect()
    assert [r.rank for r in got] == list(range(1, k + 1))
