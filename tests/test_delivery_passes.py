"""Tables that take many deliveries in one pass. All trials are made up."""

from __future__ import annotations

from datetime import datetime
from trialhouse.plans import history
from trialhouse.sources.tables import EXPORT_COLUMNS


def export(spark, records: list[tuple]):
    """(file_id, nct_number, title, last_update_posted) records; each delivery lands a day after the one before."""
    schema = "file_id bigint, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    rows = [{"file_id": f, "landed_at": datetime(2024, 1, f), "nct_number": n, "title": t, "last_update_posted": u} for f, n, t, u in records]
    return spark.createDataFrame([tuple(r.get(c) for c in ("file_id", "landed_at", *EXPORT_COLUMNS)) for r in rows], schema)


MADE_UP = [
    (1, "N1", "first", "March 1, 2023"),
    (2, "N1", "older", "March 1, 2022"),
    (3, "N1", "newer", "March 1, 2024"),
    (3, "N1", "newer", "March 1, 2024"),
    (3, "N2", "one", "May 1, 2023"),
    (3, "N2", "another", "May 2, 2023"),
]


def test_trials_of_several_deliveries_are_appended_once(spark, tmp_path):
    batches = export(spark, MADE_UP[:4]).selectExpr("*", "int(file_id) AS batch_no")
    table = f"{tmp_path}/trials"
    assert [history.append_new_trial_rows(spark, batches, table) for _ in range(2)] == [1, 0]
    assert [r.title for r in spark.read.parquet(table).collect()] == ["first"]


def test_deliveries_without_new_trials_are_told_by_their_keys(spark, tmp_path, monkeypatch):
    batches = export(spark, MADE_UP[:4]).selectExpr("*", "int(file_id) AS batch_no")
    assert history.append_new_trial_rows(spark, batches, f"{tmp_path}/trials") == 1
    monkeypatch.setattr(history.model, "fact_trial", None)  # staging rows would fail
    assert history.append_new_trial_rows(spark, batches, f"{tmp_path}/trials") == 0
