"""Linked registrations, table sets, the current warehouse, provenance and encryption on hand-made rows.

All trials, sponsors and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import uuid
from datetime import datetime

import pytest
from trialhouse.functions.privacy import decrypt_text, encrypt_text, secret_column
from trialhouse.operators import model
from trialhouse.operators.profile import profile_columns
from trialhouse.operators.registrations import group_double_registrations
from trialhouse.operators.reports import site_count_distribution
from trialhouse.plans import current, provenance
from trialhouse.sources.tables import EXPORT_COLUMNS

SCHEMA = "file_id bigint, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)


def export(spark, rows: list[dict]):
    """Landed records with the given fields; a delivery lands on the day of its number."""
    records = []
    for row in rows:
        file_id = row.get("file_id", 1)
        records.append((file_id, datetime(2024, 1, file_id, 0, 0, 0, 123456), *(row.get(c) for c in EXPORT_COLUMNS)))
    return spark.createDataFrame(records, SCHEMA)


def test_registrations_are_grouped_along_chains(spark):
    rng = random.Random(4)
    rows = [{"nct_number": f"N{i:03}", "sponsor_collaborators": "ACME|Other", "other_ids": f"p{i}| P{i + 1} "} for i in rng.sample(range(40), 40)]
    rows += [
        {"nct_number": "N100", "sponsor_collaborators": "Acme", "other_ids": "Ä1"},
        {"nct_number": "N101", "sponsor_collaborators": " acme |x", "other_ids": "|NA|ä1|ä1"},
        {"nct_number": "N101", "sponsor_collaborators": "Beta", "other_ids": "7"},
        {"nct_number": "N102", "sponsor_collaborators": "BETA", "other_ids": "7"},
        {"nct_number": "N103", "sponsor_collaborators": "Gamma", "other_ids": "7"},
        {"nct_number": "N104", "sponsor_collaborators": "Beta", "other_ids": "NA||"},
        {"nct_number": "N105", "sponsor_collaborators": "Beta", "other_ids": "NA||"},
        {"nct_number": None, "sponsor_collaborators": "Beta", "other_ids": "7"},
        {"nct_number": "N106", "sponsor_collaborators": "|Beta", "other_ids": "7"},
        {"nct_number": "N107"},
    ]
    got = {r.nct_number: (r.group_id, r.group_size) for r in group_double_registrations(model.clean_export(export(spark, rows + rows[:5]))).collect()}
    assert got == {f"N{i:03}": ("N000", 40) for i in range(40)} | {f"N{i}": ("N100", 3) for i in (100, 101, 102)}


def test_no_shared_identifiers_make_no_groups(spark):
    assert group_double_registrations(model.clean_export(export(spark, [{"nct_number": "N1"}]))).count() == 0


def test_broken_tables_are_refused(spark):
    clean = model.clean_export(export(spark, [{"nct_number": "N1"}, {"nct_number": "N1"}]))
    staged = {t: df for t, df in model.staged_model(clean).items() if t != "condition_map"}
    with pytest.raises(current.FailedChecksError, match="nct_number"):
        current.require_checks(staged)


def test_profile_counts_values_exactly(spark):
    rows = spark.createDataFrame(
        [("k1", " Drug", None), ("k1", "drug", "a|b||"), ("k2", "drug", None), ("k2", "drug", None), (None, "DRUG", "c"), (None, "other", "c")],
        "key string, label string, list string",
    )
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(rows, "key").collect()}
    assert got == {"key": (2, 2, 2, 1, 0), "label": (0, 4, 2, 1, 1), "list": (3, 2, 2, 4, 0)}
    assert {tuple(r)[1:] for r in profile_columns(rows.limit(0), "key").collect()} <= {(0, 0, 0, None, 0)}


def test_sites_of_the_newest_version_count(spark):
    rows = [
        {"nct_number": "N1", "locations": "A, Spain|A, Spain||B, France", "last_update_posted": "May 2, 2021"},
        {"nct_number": "N1", "locations": "A, Spain", "last_update_posted": "May 1, 2021", "file_id": 2},
        {"nct_number": "N2", "locations": "A, Spain"}, {"nct_number": "N2", "locations": "A, Spain|B, Spain"},
        {"nct_number": "N3"}, {"nct_number": "N4", "locations": "|"}, {"locations": "nowhere"},
    ]
    got = {tuple(r) for r in site_count_distribution(model.clean_export(export(spark, rows))).collect()}
    assert got == {(3, 2, 1), (2, 1, 1), (0, 0, 2)}


def test_encrypted_names_come_back_with_the_key_only(spark):
    key = bytes(range(32))
    names = ["Institute\nof X ", "", None, "long " * 50, "same", "same"]
    df = spark.createDataFrame([(n,) for n in names], "name string").withColumn("hidden", encrypt_text("name", secret_column(spark, key)))
    plan = df._jdf.queryExecution().toString()
    shown = [key.hex(), key.hex().upper(), str(list(key)), "AAECAwQFBgc", key[8:].decode(errors="ignore"), " ".join(f"{b:02X}" for b in key)]
    assert "aes" in plan.lower() and not any(s in plan for s in shown)
    rows = df.collect()
    hidden = [r.hidden for r in rows]
    assert hidden[2] is None and len(set(hidden)) == len(names) and not any("\n" in h or "\r" in h for h in hidden if h)
    stored = spark.createDataFrame([(h,) for h in hidden], "hidden string")
    assert [r[0] for r in stored.select(decrypt_text("hidden", secret_column(spark, key))).collect()] == names
    altered = spark.createDataFrame([((hidden[0][:-6] + "AAAA" + hidden[0][-2:]),)], "hidden string")
    for wrong, secret in ((stored, bytes(32)), (altered, key)):
        with pytest.raises(Exception, match="AES"):
            wrong.select(decrypt_text("hidden", secret_column(spark, secret))).collect()
