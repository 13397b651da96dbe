"""Delays, status counts, audit figures and snapshots of streamed counts. All trials are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trialhouse.operators import progress
from trialhouse.streaming import condition_counts

SCHEMA = "file_id long, landed_at timestamp_ntz, nct_number string, status string, last_update_posted string, completion_date string"


def export(spark, records):
    """The records with their dates as the registry writes them."""
    english = lambda day: day and f"{date.fromisoformat(day):%B} 1, 2021"
    return spark.createDataFrame([(*r[:4], english(r[4]), english(r[5])) for r in records], SCHEMA)


@pytest.fixture(scope="module")
def records():
    """Random versions of 12 trials in 6 deliveries, with gaps, ties and repeated rows."""
    rng = random.Random(5)
    day = lambda: rng.choice([None, *(f"2021-0{m}-01" for m in range(1, 6))])
    rows = []
    for file_id in (4, 2, 9, 7, 1, 3):
        landed = datetime(2025, 1, 1) + timedelta(days=file_id // 2)
        rows += [(file_id, landed, rng.choice([None, *(f"NCT{i}" for i in range(12))]), rng.choice([None, "Recruiting", "Completed", "Withdrawn"]), day(), day()) for _ in range(15)]
    return rows + rows[::7]


def test_completion_date_shifts(spark, records):
    low = lambda text: text or ""
    want = {}
    for trial in {r[2] for r in records} - {None}:
        ends = [date.fromisoformat(r[5]) for r in sorted((r for r in records if r[2] == trial and r[5]), key=lambda r: (low(r[4]), r[1], r[0], r[5]))]
        if ends:
            want[trial] = (ends[0], ends[-1], (ends[-1] - ends[0]).days, sum(a != b for a, b in zip(ends, ends[1:])))
    got = progress.completion_date_shifts(export(spark, records)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_trial_status_history(spark, records):
    order = [i for _, i in sorted({(r[1], r[0]) for r in records})] + [99]  # the last delivery holds no trial
    want = Counter()
    for n, file_id in enumerate(order, 1):
        newest = {}
        for r in records:
            if r[2] and r[0] in order[:n]:
                newest[r[2]] = max(newest.get(r[2], ("",)), (r[4] or "", r[1], r[0], r[3] or ""))
        want.update((file_id, n, v[3] or None) for v in newest.values())
    deliveries = spark.createDataFrame([(i, n) for n, i in enumerate(order, 1)], "file_id long, batch_no int")
    got = progress.trial_status_history(export(spark, records), deliveries).collect()
    assert {tuple(r)[:3]: r.trials for r in got} == dict(want) and len(got) == len(want)
    assert progress.trial_status_history(spark.createDataFrame([], SCHEMA), deliveries.limit(0)).count() == 0


def test_half_written_snapshots_are_not_read(spark, tmp_path):
    write = lambda batch, attempt, n: spark.createDataFrame([("Asthma", n)], "condition_name string, trial_count long").write.parquet(condition_counts.snapshot_path(str(tmp_path), batch, attempt))
    assert condition_counts.latest_counts(spark, str(tmp_path)).count() == 0
    write(0, "b", 1)
    write(0, "a", 7)  # stopped before it was noted as finished
    write(1, "c", 9)
    spark.createDataFrame([(0, "b")], condition_counts.FINISHED_SCHEMA).write.mode("append").parquet(f"{tmp_path}/finished")
    assert [tuple(r) for r in condition_counts.latest_counts(spark, str(tmp_path)).select(F.col("condition_name"), "trial_count").collect()] == [("Asthma", 1)]
