"""Reports from CSV exports and from folders of workbook files."""

import pytest
from compare import diff, spark_pandas
from fixtures import edge_inputs
from pyspark.sql.types import LongType

from salesmetrics.operators.base import enriched_base, prepare_sales
from salesmetrics.plans.folder import write_folder_report
from salesmetrics.plans.warehouse import publish_report, read_csv_export
from salesmetrics.sources.xlsx import write_workbook

# Odd text made up for the test.
TEXT = 'n,t\n1,""\n2,\n3,"  out  "\n4,"a ""b"", c\\d\r\ne"\n5,Ñandú\n'


def test_csv_values_survive(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(TEXT.encode())
    rows = read_csv_export(spark, str(tmp_path), {"n": LongType()}).orderBy("n").collect()
    assert [tuple(r) for r in rows] == [(1, ""), (2, None), (3, "  out  "), (4, 'a "b", c\\d\r\ne'), (5, "Ñandú")]


def test_published_tables_are_replaced(spark, tmp_path):
    spark.sql(f"CREATE DATABASE published_twice LOCATION '{tmp_path}/db'")
    for _ in range(2):
        publish_report(spark, prepare_sales(edge_inputs(spark)), "published_twice")
    want = spark_pandas(enriched_base(prepare_sales(edge_inputs(spark))))
    assert diff(spark_pandas(spark.table("published_twice.merged_base")), want) is None
    assert len(spark.catalog.listTables("published_twice")) == 12


def _workbook(city: str, amount: str) -> bytes:
    return write_workbook([
        ("BD", ["Fecha Operación", "Vendedor", "Ingreso Operación", "No. Cliente", "Guia"], [("2025-01-05", "Ana Ruiz", amount, "1", "G1")]),
        ("Ciudad-Region", ["NOMBRE", "CIUDAD", "REGION"], [("001 Ana Ruiz", city, "Sur")]),
        ("Presupuesto", ["Vendedor", "Presupuesto"], [("RUIZ ANA", "1200")]),
    ])


def test_folder_report_stacks_files_by_name(spark, tmp_path):
    inbox = tmp_path / "in box"
    # the file written last has the first name, so its location counts
    for name, data in (("b/x.XLSX", _workbook("Leon", "200")), ("c %20 [1]#é.bak", b"no workbook"), ("a/ñ 50%.xlsx", _workbook("Merida", "100"))):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(data)
    write_folder_report(spark, str(inbox), str(tmp_path / "out"))
    (row,) = spark.read.parquet(str(tmp_path / "out/budget_compliance")).collect()
    assert (row.city, row.accumulated_revenue, row.budget) == ("Merida", 300.0, 1200.0)
    rejected = spark.read.parquet(str(tmp_path / "out/_rejects")).collect()
    assert [(r.file_name, r.reason) for r in rejected] == [("c %20 [1]#é.bak", "unreadable")]


def test_missing_export_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_export(spark, str(tmp_path / "none"), {})
