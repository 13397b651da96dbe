"""Planted faults, reruns and restarts of the warehouse, on the golden export."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tests.golden import GOLDEN_CSV, golden_export, write_golden_csv
from trialhouse.functions.keys import INT31, WIDE
from trialhouse.operators import deliveries, model, quality
from trialhouse.sources.csv_files import scan_csv
from trialhouse.sources.folder import EmptyFolderError, ingest_folder


def failing(results):
    return {(r.table_name, r.column_name, r.check_kind) for r in results.collect() if not r.passed}


def with_changed_csv(spark, old: str, new: str, **kw):
    assert old in GOLDEN_CSV
    return model.clean_export(golden_export(spark, GOLDEN_CSV.replace(old, new), **kw))


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"


def test_clean_golden_passes_every_check(spark):
    staged = model.staged_model(model.clean_export(golden_export(spark)))
    assert failing(quality.check_results(staged)) == set()
    assert quality.constraint_violations(staged).count() == 0


def test_blank_registry_number_fails_not_null_and_drops_links(spark):
    clean = with_changed_csv(spark, "NCT00000001,", ",")
    staged = model.staged_model(clean)
    assert failing(quality.check_results(staged)) == {("trial", "trial_id", "not_null"), ("trial", "nct_number", "not_null")}
    assert staged["trial_condition"].count() == 5
    assert staged["trial_country"].count() == 3


def test_trailing_pipe_gives_null_country_without_link(spark):
    clean = with_changed_csv(spark, '"Clinic E, Rome, Italy"', '"Clinic E, Rome, Italy|"')
    staged = model.staged_model(clean)
    assert failing(quality.check_results(staged)) == {("country", "country_name", "not_null")}
    assert staged["trial_country"].count() == 5


def test_missing_dimension_row_gives_orphans(spark):
    staged = model.staged_model(model.clean_export(golden_export(spark)))
    staged["country"] = staged["country"].where(F.col("country_name") != "Spain")
    orphans = quality.orphan_values(staged).collect()
    assert [(r.child_table, r.child_column, r.orphan_rows) for r in orphans] == [("trial_country", "country_id", 2)]


def test_orphans_are_counted_before_the_lookup(spark):
    child = spark.createDataFrame([(1, 7), (1, 7), (1, 7), (2, 7), (1, 8), (1, None)], "g int, v bigint")
    parent = spark.createDataFrame([(1, 8), (2, 7)], "g int, id bigint")
    assert [tuple(r) for r in quality.orphan_counts(child, "v", parent, "id", by=("g",)).collect()] == [(1, 7, 3)]


def test_null_dimension_name_passes_checks_but_breaks_constraints(spark):
    staged = model.staged_model(model.clean_export(golden_export(spark)))
    staged["phase"] = staged["phase"].withColumn(
        "phase_name", F.when(F.col("phase_name") == "Phase 1", None).otherwise(F.col("phase_name"))
    )
    assert failing(quality.check_results(staged)) == set()
    broken = {(r.constraint_kind, r.table_name, r.column_name) for r in quality.constraint_violations(staged).collect()}
    assert broken == {("not_null", "phase", "phase_name")}


def test_short_keys_collide_where_wide_keys_do_not(spark):
    extra = "NCT00040079,A,,,,,,,,,,,,\nNCT00053432,B,,,,,,,,,,,,\n"
    clean = model.clean_export(golden_export(spark, GOLDEN_CSV + extra))
    narrow = failing(quality.check_results(model.staged_model(clean, INT31)))
    assert ("trial", "trial_id", "unique") in narrow
    assert failing(quality.check_results(model.staged_model(clean, WIDE))) == set()


def test_declared_counts_are_reconciled(spark):
    raw = golden_export(spark).where(F.col("nct_number") != "NCT00000006")
    log = spark.createDataFrame([(1, "golden.csv", 6), (2, "late.csv", None)], "file_id bigint, file_name string, declared_records bigint")
    got = {r.file_id: (r.loaded_records, r.matches) for r in deliveries.reconcile_delivery_counts(raw, log).collect()}
    assert got == {1: (5, False), 2: (0, None)}


def test_line_break_inside_quotes_is_one_record(spark):
    text = GOLDEN_CSV.replace("Trial two", '"Trial\ntwo"')
    records = scan_csv(spark, write_golden_csv(text))
    assert records.count() == 6
    assert records.where(F.col("Title") == "Trial\ntwo").count() == 1


def test_malformed_record_fails_the_scan(spark):
    text = GOLDEN_CSV + "NCT00000009,too,many,fields,,,,,,,,,,,,,,,\n"
    with pytest.raises(Exception):
        scan_csv(spark, write_golden_csv(text)).collect()


def test_empty_folder_fails_the_ingest(spark):
    with pytest.raises(EmptyFolderError):
        ingest_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def three_deliveries(spark):
    lines = GOLDEN_CSV.splitlines(keepends=True)
    first = golden_export(spark, "".join(lines[:4]), file_id=1, landed_at="2024-01-01 00:00:00")
    second = golden_export(spark, GOLDEN_CSV, file_id=2, landed_at="2024-02-01 00:00:00")
    third = golden_export(spark, GOLDEN_CSV, file_id=3, landed_at="2024-03-01 00:00:00")
    return first.unionByName(second).unionByName(third)


def test_link_tables_equal_the_join_route(spark):
    clean = model.clean_export(golden_export(spark))
    trial = model.fact_trial(clean)
    cmap = model.condition_map(clean)
    dim = model.dim_condition(cmap)
    items = model.explode_list(clean.where(F.col("nct_number").isNotNull()), "conditions", "source_condition")
    joined = (
        items.join(trial.select("trial_id", "nct_number"), "nct_number")
        .join(cmap, "source_condition")
        .join(dim, F.col("condition") == F.col("condition_name"))
        .select("trial_id", "condition_id")
        .distinct()
    )
    in_place = model.bridge_trial_condition(clean).select("trial_id", "condition_id")
    assert as_multiset(joined.collect()) == as_multiset(in_place.collect())


def test_repartitioning_changes_nothing(spark):
    clean = model.clean_export(golden_export(spark))
    a = model.staged_model(clean)
    b = model.staged_model(clean.repartition(5, "nct_number"))
    for t in a:
        assert as_multiset(a[t].collect()) == as_multiset(b[t].collect()), t


def test_country_condition_counts_by_name_equal_the_link_route(spark):
    from trialhouse.functions.conditions import canonical_condition
    from trialhouse.functions.lists import item_country
    from trialhouse.operators import reports

    clean = model.clean_export(golden_export(spark))
    by_links = reports.country_condition_matrix(
        model.bridge_trial_country(clean),
        model.bridge_trial_condition(clean),
        model.dim_country(clean),
        model.dim_condition(model.condition_map(clean)),
    )
    by_name = reports.co_occurrence(
        reports.trial_label_pairs(clean, "locations", item_country, "country_name"),
        reports.trial_label_pairs(clean, "conditions", canonical_condition, "condition_name"),
        "country_name",
        "condition_name",
        "trials",
    )
    assert as_multiset(by_links.collect()) == as_multiset(by_name.collect())
    assert ("France", "COVID-19", 1) in as_multiset(by_name.collect())


def test_conform_selects_and_casts_by_name(spark):
    from trialhouse.operators.lookups import conform

    df = spark.createDataFrame([("7", "x", "extra")], "b string, a string, c string")
    out = conform(df, "a string, b bigint")
    assert out.columns == ["a", "b"] and out.first() == ("x", 7)


def test_nan_becomes_null(spark):
    from trialhouse.functions.missing import normalize_nulls

    df = spark.createDataFrame([(float("nan"), "NA"), (1.5, "x")], "v double, t string")
    assert [tuple(r) for r in normalize_nulls(df).collect()] == [(None, None), (1.5, "x")]
