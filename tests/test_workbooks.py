"""Workbook decoding against files written by hand, not by the library's own writer.

Every workbook here is made up for the test: invented sellers, amounts and
dates, and some deliberately broken files.
"""

import io
import zipfile
from datetime import datetime

import pytest

from salesmetrics.sources import workbooks
from salesmetrics.sources.xlsx import Cell, parse_date_cell, read_workbook, write_workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _zip(sheets: list[tuple[str, str]], shared: list[str] | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>")
        if shared is not None:
            si = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{si}</sst>")
    return buf.getvalue()


def s(ref, idx):
    return f'<c r="{ref}" t="s"><v>{idx}</v></c>'


def inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def num(ref, v):
    return f'<c r="{ref}" s="1"><v>{v}</v></c>'


SHARED = ["Fecha Operación", "Vendedor", "Ingreso Operación", "No. Cliente", "Guia", "NOMBRE", "CIUDAD", "REGION",
          "Presupuesto", "Ana Ruiz", "001 Ana Ruiz"]

BD_HEADER = '<row r="1">' + "".join(s(f"{c}1", i) for c, i in zip("ABCDE", range(5))) + "</row>"
SITES = ('<row r="1">' + s("A1", 5) + s("B1", 6) + s("C1", 7) + "</row>"
         '<row r="2">' + s("A2", 10) + inline("B2", "Merida") + inline("C2", "Sur") + "</row>")
BUDGETS = ('<row r="1">' + s("A1", 1) + s("B1", 8) + "</row>"
           '<row r="2">' + inline("A2", "RUIZ ANA") + num("B2", "1500000.0") + "</row>")


def good_bd(extra_rows=""):
    return (
        BD_HEADER
        # a serial date with a time of day, a skipped column (D) and a rich-text guide
        + '<row r="2">' + num("A2", "45773.5") + s("B2", 9) + num("C2", "705.28")
        + '<c r="E2" t="inlineStr"><is><r><t>GU-</t></r><r><t>1</t></r></is></c></row>'
        # a text date, a text amount, a customer number
        + '<row r="3">' + inline("A3", " 2025-04-02 ") + s("B3", 9) + inline("C3", "$540") + num("D3", "2003449") + "</row>"
        # an empty row is skipped; row 5 keeps its sheet row number
        + '<row r="4"></row>'
        + '<row r="5">' + inline("A5", "2025-04-03 10:11:12") + s("B5", 9) + num("C5", "-60") + "</row>"
        + extra_rows
    )


def book(bd=None, sites=SITES, budgets=BUDGETS, extra=True, order=("Ciudad-Region", "Presupuesto", "BD")):
    parts = {"BD": bd if bd is not None else good_bd(), "Ciudad-Region": sites, "Presupuesto": budgets}
    sheets = [(n, parts[n]) for n in order if parts.get(n) is not None]
    if extra:
        sheets.append(("Notas", '<row r="1">' + inline("A1", "ignored") + "</row>"))
    return _zip(sheets, SHARED)


def decode(name, content):
    recs = workbooks.decode_file(name, content)
    return recs[0], [r for r in recs if r["record"] == "row"], [r for r in recs if r["record"] == "sheet"]


def test_reads_shared_inline_numbers_and_dates():
    f, rows, _ = decode("ok.xlsx", book())
    assert f["accepted"] and f["reason"] is None
    bd = {r["row_num"]: r for r in rows if r["sheet"] == "BD"}
    assert sorted(bd) == [2, 3, 5]
    assert bd[2]["op_ts"] == datetime(2025, 4, 26, 12, 0, 0)
    assert (bd[2]["c1"], bd[2]["c2"], bd[2]["c3"], bd[2]["c4"]) == ("Ana Ruiz", "705.28", None, "GU-1")
    assert bd[3]["op_ts"] == datetime(2025, 4, 2) and bd[3]["c2"] == "$540" and bd[3]["c3"] == "2003449"
    assert bd[5]["op_ts"] == datetime(2025, 4, 3, 10, 11, 12)
    sites = [r for r in rows if r["sheet"] == "Ciudad-Region"]
    assert [(r["row_num"], r["c0"], r["c1"], r["c2"]) for r in sites] == [(2, "001 Ana Ruiz", "Merida", "Sur")]
    budgets = [r for r in rows if r["sheet"] == "Presupuesto"]
    assert [(r["c0"], r["c1"]) for r in budgets] == [("RUIZ ANA", "1500000.0")]


def test_unreadable():
    f, rows, _ = decode("junk.xlsx", b"this is not a zip")
    assert (f["accepted"], f["reason"]) == (False, "unreadable") and rows == []


def test_no_damage_escapes():
    """A sound workbook with one byte changed, at many places, is read or rejected, never an error."""
    from salesmetrics.sources.xlsx import UnreadableWorkbook, read_workbook, write_workbook

    sound = write_workbook([("BD", ["a", "b"], [(f"text {i}", i * 1.5) for i in range(300)])])
    rejected = 0
    for at in range(0, len(sound), 7):
        try:
            read_workbook(sound[:at] + bytes([sound[at] ^ 0x5A]) + sound[at + 1:])
        except UnreadableWorkbook:
            rejected += 1
    assert rejected > 20


def test_missing_sheet_lists_available():
    f, _, _ = decode("no_budget.xlsx", book(budgets=None))
    assert f["reason"] == "missing_sheet" and "Presupuesto" in f["detail"] and "Notas" in f["detail"]


def test_misnamed_sheet_is_missing():
    content = _zip([("bd", good_bd()), ("Ciudad-Region", SITES), ("Presupuesto", BUDGETS)], SHARED)
    f, _, _ = decode("lower.xlsx", content)
    assert f["reason"] == "missing_sheet"


def test_missing_column_reports_sheet_headers():
    header = '<row r="1">' + s("A1", 0) + s("B1", 1) + inline("C1", "Ingreso") + s("D1", 3) + s("E1", 4) + "</row>"
    f, _, sheets = decode("cols.xlsx", book(bd=header + '<row r="2">' + num("A2", "45000") + "</row>"))
    assert f["reason"] == "missing_column"
    bd = [x for x in sheets if x["sheet"] == "BD"][0]
    assert bd["missing"] == ["Ingreso Operación"]
    assert bd["available"] == ["Fecha Operación", "Vendedor", "Ingreso", "No. Cliente", "Guia"]


@pytest.mark.parametrize("bad", ["31/02/2025", "2025-02-31", "sin fecha", "2025-1-5", "2025-04-01T10:00:00"])
def test_invalid_dates_reject_the_file(bad):
    extra = '<row r="6">' + inline("A6", bad) + s("B6", 9) + "</row>"
    f, rows, _ = decode("dates.xlsx", book(bd=good_bd(extra)))
    assert f["reason"] == "invalid_date" and "row 6" in f["detail"]
    bad_rows = [r for r in rows if r["sheet"] == "BD" and not r["date_valid"]]
    assert [(r["row_num"], r["c0"]) for r in bad_rows] == [(6, bad)]


def test_empty_date_cell_is_invalid():
    extra = '<row r="7">' + s("B7", 9) + num("C7", "10") + "</row>"
    f, rows, _ = decode("nodate.xlsx", book(bd=good_bd(extra)))
    assert f["reason"] == "invalid_date"
    assert [r["c0"] for r in rows if r["row_num"] == 7 and r["sheet"] == "BD"] == [None]


def test_date_cells():
    assert parse_date_cell(Cell("45658", True)) == datetime(2025, 1, 1)
    assert parse_date_cell(Cell("45658.75", True)) == datetime(2025, 1, 1, 18, 0, 0)
    assert parse_date_cell(Cell("2024-02-29", False)) == datetime(2024, 2, 29)
    assert parse_date_cell(Cell("2025-02-29", False)) is None
    assert parse_date_cell(None) is None


def test_writer_round_trip():
    content = write_workbook([("S", ["a", "b"], [(1, "x"), (2.5, None), (float("inf"), "y & <z>")])])
    names, sheets = read_workbook(content)
    assert names == ["S"]
    assert {c: v.text for c, v in sheets["S"][2].items()} == {0: "1", 1: "x"}
    assert {c: v.text for c, v in sheets["S"][3].items()} == {0: "2.5"}
    assert sheets["S"][4][1].text == "y & <z>"


def test_spark_views(spark):
    files = [("a.xlsx", book()), ("b.xlsx", book(budgets=None)), ("c.xlsx", b"PK broken")]
    df = spark.createDataFrame(files, "file_name string, content binary")
    records = workbooks.decode_workbooks(df).cache()
    rejects = {r["file_name"]: r["reason"] for r in workbooks.rejects(records).collect()}
    assert rejects == {"b.xlsx": "missing_sheet", "c.xlsx": "unreadable"}
    ops = workbooks.operation_rows(records).collect()
    assert {r["file_name"] for r in ops} == {"a.xlsx"} and len(ops) == 3
    # date cells come from every readable file with the date column, accepted or not
    assert {r["file_name"] for r in workbooks.date_cells(records).collect()} == {"a.xlsx", "b.xlsx"}
    assert workbooks.site_rows(records).count() == 1 and workbooks.budget_rows(records).count() == 1
