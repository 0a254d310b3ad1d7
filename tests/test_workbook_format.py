"""The workbook source against the decoder of whole files. All cells are made up for the tests."""

import os
import tracemalloc

import pytest

from salesmetrics.session import work_dir
from salesmetrics.sources import workbooks, xlsx
from salesmetrics.sources.tables import read_table
from salesmetrics.sources.workbook_format import WorkbookSource
from test_warehouse_and_folder import _workbook


@pytest.fixture
def inbox(spark, tmp_path):
    spark.dataSource.register(WorkbookSource)
    for name, data in (("a/_x.xlsx", _workbook("Leon", "200")), (".b/é [1].XLSX", _workbook("Merida", "1e3")), ("c", b"no workbook"), ("z._COPYING_", _workbook("Leon", "5"))):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(data)
    return str(tmp_path / "in")


def test_no_file_name_is_left_out(spark, inbox):
    assert {r.file_name for r in workbooks.read_folder(spark, inbox).collect()} == {"a/_x.xlsx", ".b/é [1].XLSX", "c", "z._COPYING_"}


def test_same_rows_as_decoding_whole_files(spark, sf0001, tmp_path):
    spark.dataSource.register(WorkbookSource)
    given = read_table(spark, sf0001, "workbooks")
    for r in given.collect():
        path = tmp_path / "in" / r.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(r.content))
    got = spark.read.format("workbook").option("sheet", "BD").load(str(tmp_path / "in"))
    assert got.rdd.getNumPartitions() == given.count()
    want = workbooks.operation_rows(workbooks.decode_workbooks(given)).select("file_name", "row_num", "op_ts", "seller", "revenue", "customer_no", "guide").collect()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want), key=str)


def test_only_asked_columns_and_sheets_are_read(spark, inbox):
    rows = spark.read.format("workbook").option("sheet", "Ciudad-Region").option("damaged", "skip").schema("CIUDAD string, none string, file_name string").load(inbox).collect()
    assert {tuple(r) for r in rows} == {("Leon", None, "a/_x.xlsx"), ("Merida", None, ".b/é [1].XLSX"), ("Leon", None, "z._COPYING_")}
    with pytest.raises(Exception, match="UnreadableWorkbook: c:"):
        spark.read.format("workbook").option("sheet", "Ciudad-Region").load(inbox).collect()
    with pytest.raises(Exception, match="give a schema"):
        spark.read.format("workbook").option("sheet", "Other").load(inbox)


def test_stream_reads_each_file_once(spark, inbox):
    root = work_dir(spark, "workbook_stream")

    def run():
        rows = spark.readStream.format("workbook").option("sheet", "BD").option("damaged", "skip").load(inbox)
        rows.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/at").trigger(availableNow=True).start().awaitTermination()
        return sorted(r.file_name for r in spark.read.parquet(f"{root}/out").collect())

    assert run() == [".b/é [1].XLSX", "a/_x.xlsx", "z._COPYING_"]
    with open(os.path.join(inbox, "new.xlsx"), "wb") as f:
        f.write(_workbook("Leon", "7"))
    assert run() == [".b/é [1].XLSX", "a/_x.xlsx", "new.xlsx", "z._COPYING_"]


def test_a_long_sheet_takes_the_memory_of_a_row():
    content = xlsx.write_workbook([("S", ["a", "b"], [(i, "text") for i in range(60_000)])])
    tracemalloc.start()
    assert sum(1 for _ in xlsx.stream_sheet(content, "S")) == 60_001
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2_000_000


def test_characters_that_xml_forbids_survive():
    odd = "a\x00b\x0b\x1f _x0041_ \r\n￿ &<>\""
    names, sheets = xlsx.read_workbook(xlsx.write_workbook([("S\x01", [odd], [(odd,)])]))
    assert names == ["S\x01"] and [c.text for row in sheets["S\x01"].values() for c in row.values()] == [odd, odd]
