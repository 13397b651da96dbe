"""Physical plans: JVM-only expressions, pruned scans, map-side limits."""

from __future__ import annotations

import pytest

from trialhouse.operators import model
from trialhouse.plans import history, modelling, reporting

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    modelling.fact_trial,
    modelling.bridge_trial_condition,
    modelling.bridge_trial_country,
    modelling.dim_country,
    modelling.key_collision_report,
    modelling.flag_repeated_records,
    modelling.redact_personal_data,
    reporting.top_conditions,
    reporting.top_countries,
    reporting.top_completed_interventions,
    reporting.trials_by_type_and_phase,
    reporting.country_condition_matrix,
    reporting.approx_trials_per_country,
    reporting.top_lead_sponsors,
    history.latest_trial_version,
    history.delivery_change_summary,
    history.late_delivery_report,
    history.dedupe_trial_country_phase,
]


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job,columns",
    [
        (reporting.top_conditions, {"nct_number", "conditions"}),
        (reporting.top_countries, {"nct_number", "locations"}),
        (reporting.top_lead_sponsors, {"nct_number", "sponsor_collaborators", "file_id", "landed_at", "last_update_posted"}),
    ],
    ids=lambda x: getattr(x, "__name__", "cols"),
)
def test_report_scans_read_only_their_columns(spark, small_dir, job, columns):
    text = plan_text(job(spark, small_dir))
    schemas = [part.split(">\n")[0] for part in text.split("ReadSchema: struct<")[1:]]
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= columns, read


def test_newest_versions_are_limited_before_the_shuffle(spark, small_dir):
    df = history.latest_trial_version(spark, small_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_no_sort_ahead_of_staging_writes(spark, small_dir):
    staged = model.staged_model(modelling.normalize_missing_markers(spark, small_dir))
    for name, df in staged.items():
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "Sort [" not in text, name
