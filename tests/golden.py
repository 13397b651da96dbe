"""A six-row registry export, invented for the tests, with the values it must give."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from trialhouse.functions.identifiers import safe_column_names
from trialhouse.sources.csv_files import scan_csv

# Made-up registry records covering quoting, synonyms, combined phases, the
# three date layouts, halves, empty list items and a bare country.
GOLDEN_CSV = """\
NCT Number,Title,Acronym,Conditions,Interventions,Phases,Enrollment,Study Type,Start Date,Primary Completion Date,Completion Date,First Posted,Last Update Posted,Locations
NCT00000001,"Trial ""one"", with comma",ONE,Covid19|COVID-19 Pneumonia| Asthma ,Drug: A|Drug: B|Other: Placebo,Phase 1,100,Interventional,"February 1, 2020",March 2020,"March 2, 2020","January 5, 2020","April 1, 2020","Clinic A, Paris, France|Clinic B, Lyon, France|Clinic C, Madrid, Spain"
NCT00000002,Trial two,,SARS-CoV 2|Corona Virus Infection,Biological: V: dose 2,Phase 1|Phase 2,2.5,Interventional,February 2020,,November 2020 27,,,"Clinic D, Seoul, Korea, Republic of"
NCT00000003,Trial three,NA,Coronavirus (COVID-19)|asthma,Survey,,,Observational,"June 1,2020",,"June 1, 2020",,,
NCT00000004,Trial four,,,Drug: C,Not Applicable,0,,2020-05-01,,May 2099,,,Spain
NCT00000005,Trial five,,Asthma|,Drug : E|Device: F,Phase 1,12.0,Interventional,"July 4, 2020",,,,,"Clinic E, Rome, Italy"
NCT00000006,,,,,,,,,,,,,
"""


def write_golden_csv(text: str = GOLDEN_CSV, name: str = "COVID clinical trials.csv") -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def golden_export(spark, text: str = GOLDEN_CSV, file_id: int = 1, landed_at: str = "2024-01-01 00:00:00"):
    """The golden records as landed export rows of one delivery."""
    folder = write_golden_csv(text)
    scanned = scan_csv(spark, folder).drop("source_file")
    named = scanned.toDF(*safe_column_names(scanned.columns))
    return named.select(
        F.lit(file_id).cast("bigint").alias("file_id"),
        F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"),
        *named.columns,
    )
