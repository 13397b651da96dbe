"""Column functions on edge values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from trialhouse.functions.conditions import canonical_condition
from trialhouse.functions.dates import parse_registry_date
from trialhouse.functions.identifiers import safe_column_names, safe_identifier, safe_identifier_col
from trialhouse.functions.keys import INT31, WIDE, pair_key, text_key
from trialhouse.functions.lists import item_category, item_country, list_items
from trialhouse.functions.missing import MISSING_MARKERS, normalize_nulls
from trialhouse.functions.numbers import round_half_away


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def evaluate(spark, expr, values, ddl="v string"):
    return [r[0] for r in one_column(spark, values, ddl).select(expr).collect()]


IDENTIFIER_CASES = [
    ("NCT Number", "nct_number"),
    ("Sponsor/Collaborators", "collaborators"),
    ("Dose 1.5", "dose_1"),
    ("2020 - data.csv", "t_2020_data"),
    ("_x", "_x"),
    (".hidden", "hidden"),
    ("Größe der Studie.CSV", "größe_der_studie"),
    ("a--b  c", "a_b_c"),
]


@pytest.mark.parametrize("name,expected", IDENTIFIER_CASES)
def test_safe_identifier(name, expected):
    assert safe_identifier(name) == expected


def test_identifier_column_matches_python_rule(spark):
    names = [n for n, _ in IDENTIFIER_CASES]
    got = evaluate(spark, safe_identifier_col("v"), names)
    assert got == [safe_identifier(n) for n in names]


def test_clashing_headers_are_an_error():
    with pytest.raises(ValueError):
        safe_column_names(["Dose 1.5", "Dose 1.7"])


def test_missing_markers_exact_match(spark):
    values = list(MISSING_MARKERS) + [" NA", "na", "Asthma", None]
    df = normalize_nulls(one_column(spark, values))
    got = [r.v for r in df.collect()]
    assert got == [None] * len(MISSING_MARKERS) + [" NA", "na", "Asthma", None]


def test_list_items(spark):
    df = one_column(spark, [None, "a||b", " a | b |", "x | y"])
    got = [r[0] for r in df.select(list_items("v")).collect()]
    assert got == [None, ["a", "", "b"], ["a", "b", ""], ["x ", "y"]]


def test_empty_list_has_no_items(spark):
    assert evaluate(spark, list_items("v"), [""]) == [None]


def test_category_and_country(spark):
    assert evaluate(spark, item_category("v"), ["Drug : a: b", "Survey", "Drug: A: dose 2", ""]) == [
        "Drug ",
        "Survey",
        "Drug",
        "",
    ]
    assert evaluate(spark, item_country("v"), ["Spain", "Clinic, Rome,", "", "Clinic, Seoul, Korea, Republic of"]) == [
        "Spain",
        "",
        None,
        "Republic of",
    ]


def test_condition_rules(spark):
    values = ["long covid", "sars cov-2", "SARSCoV2", None, "Coronavirus (COVID-19)", "corona\nvirus", "Asthma"]
    assert evaluate(spark, canonical_condition("v"), values) == [
        "COVID-19",
        "SARS-CoV-2",
        "SARSCoV2",
        None,
        "COVID-19",
        "SARS-CoV-2",
        "Asthma",
    ]


def test_dates_three_layouts(spark):
    values = ["February 1, 2022", "February 1,2022", "february 2022", "February 2022 1", "MARCH 4, 2021"]
    assert evaluate(spark, parse_registry_date("v"), values) == [
        date(2022, 2, 1),
        date(2022, 2, 1),
        date(2022, 2, 1),
        date(2022, 2, 1),
        date(2021, 3, 4),
    ]


def test_dates_other_texts_are_null(spark):
    values = ["2022-02-01", "soon", None, "February 2022\n", "Feb 2022 1 x"]
    assert evaluate(spark, parse_registry_date("v"), values) == [None] * len(values)


@pytest.mark.parametrize("text", ["February 30, 2022", "Feb 1, 2022", "Febr 2022"])
def test_impossible_dates_fail_in_strict_mode(spark, text):
    with pytest.raises(Exception):
        evaluate(spark, parse_registry_date("v"), [text])
    assert evaluate(spark, parse_registry_date("v", strict=False), [text]) == [None]


def test_keys(spark):
    assert evaluate(spark, text_key("v", INT31), ["", "COVID-19", "Phase 1", "NCT00040079", "NCT00053432"]) == [
        736260903,
        63167705,
        297381659,
        718947854,
        718947854,
    ]
    assert evaluate(spark, text_key("v", WIDE), ["COVID-19", None]) == [1135965053047345698, None]


def test_pair_key_is_key_of_joined_decimals(spark):
    df = spark.createDataFrame([(12, 3)], "a bigint, b bigint")
    got = df.select(pair_key("a", "b"), text_key(F.lit("12:3"))).first()
    assert got[0] == got[1]


def test_enrollment_rounding(spark):
    assert evaluate(spark, round_half_away("v"), ["12.0", "2.5", "-2.5", "1e3", "120.5", None]) == [
        12,
        3,
        -3,
        1000,
        121,
        None,
    ]


def test_enrollment_not_a_number_fails(spark):
    with pytest.raises(Exception):
        evaluate(spark, round_half_away("v"), ["many"])
