"""Folder ingest keeps every value. All records are made up."""

from __future__ import annotations

import pytest

from trialhouse.sources.csv_files import scan_csv
from trialhouse.sources.folder import SchemaMismatchError, ingest_folder


def test_files_of_one_table_share_types_and_columns(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "A b.csv").write_text("id,enrollment\n1,120\n2,7\n")
    (folder / "a-b.csv").write_text("enrollment,id,note\n120.5,3,late\n")
    report = ingest_folder(spark, str(folder), f"{tmp_path}/raw").collect()
    assert {(r.table_name, r.records_read, r.rows_written) for r in report} == {(report[0].table_name, 2, 2), (report[0].table_name, 1, 1)}
    table = spark.read.parquet(f"{tmp_path}/raw/{report[0].table_name}")
    assert sorted((r.id, r.enrollment, r.note) for r in table.collect()) == [(1, 120.0, None), (2, 7.0, None), (3, 120.5, "late")]
    later = tmp_path / "later"
    later.mkdir()
    (later / "a b.csv").write_text("id,enrollment\n4.5,1\n")
    with pytest.raises(SchemaMismatchError):
        ingest_folder(spark, str(later), f"{tmp_path}/raw")
    assert table.count() == 3


def test_tables_of_one_header_are_parsed_together_and_typed_apart(spark, tmp_path):
    texts = {"Export 1+2 (50%).csv": "1,x", "export é.csv": "a,2.5", "empty.csv": ""}
    for name, line in texts.items():
        (tmp_path / name).write_text(f"id,value\n{line}\n" if line else "id,value\n")
    report = {r.file_name: r for r in ingest_folder(spark, str(tmp_path), f"{tmp_path}/raw").collect()}
    assert {name: (r.records_read, r.rows_written) for name, r in report.items()} == {name: (int(line != ""),) * 2 for name, line in texts.items()}
    types = {name: dict(spark.read.parquet(f"{tmp_path}/raw/{r.table_name}").dtypes) for name, r in report.items()}
    assert list(types.values()) == [{"id": "int", "value": "string"}, {"id": "string", "value": "string"}, {"id": "string", "value": "double"}]
    assert len(list((tmp_path / "raw" / "_landing").iterdir())) == 1


def test_files_with_another_column_order_are_not_misread(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_csv(spark, [f"{tmp_path}/1.csv", f"{tmp_path}/2.csv"]).collect()
