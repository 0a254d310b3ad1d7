"""Uploaded workbooks as Spark tables.

Each upload is one xlsx file with three sheets: ``BD`` (transactions),
``Ciudad-Region`` (seller locations) and ``Presupuesto`` (budgets).  The
files are decoded on the executors with ``mapInPandas``, each file once and
whole (a zip cannot be split), so parallelism is per file and no file passes
through the driver.  The decoder emits one flat record stream per file:

* ``file``: whether the file is accepted, else the first failed check;
* ``sheet``: per required sheet present, the header cells and missing names;
* ``row``: per sheet row below the header with a non-empty cell, the cells
  of the required columns as stored text, and for ``BD`` the parsed date.

Every table of this module is a filter or projection of that stream.  A file
that cannot be read or fails a check is quarantined; it never stops the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesmetrics.sources.files import list_files, read_file
from salesmetrics.sources.xlsx import Sheet, UnreadableWorkbook, parse_date_cell, read_workbook

# Required sheets and their required row-1 headers, in check order (exact, case-sensitive).
SHEET_COLUMNS: dict[str, list[str]] = {
    "BD": ["Fecha Operación", "Vendedor", "Ingreso Operación", "No. Cliente", "Guia"],
    "Ciudad-Region": ["NOMBRE", "CIUDAD", "REGION"],
    "Presupuesto": ["Vendedor", "Presupuesto"],
}
DATE_COLUMN = "Fecha Operación"
MAX_CELLS = 5

RECORD_SCHEMA = StructType(
    [
        StructField("record", StringType()),
        StructField("file_name", StringType()),
        StructField("accepted", BooleanType()),
        StructField("reason", StringType()),
        StructField("detail", StringType()),
        StructField("sheet", StringType()),
        StructField("row_num", LongType()),
        StructField("available", ArrayType(StringType())),
        StructField("missing", ArrayType(StringType())),
        *[StructField(f"c{i}", StringType()) for i in range(MAX_CELLS)],
        StructField("has_date", BooleanType()),
        StructField("op_ts", TimestampNTZType()),
        StructField("date_valid", BooleanType()),
    ]
)


def _header(sheet: Sheet) -> dict[int, str]:
    return dict(sorted(sheet.get(1, {}).items()))


def _first_column(header: dict[int, str], name: str) -> int | None:
    for col, cell in header.items():
        if cell.text == name:
            return col
    return None


def decode_file(file_name: str, content: bytes) -> list[dict]:
    """All records of one uploaded file (see the module docstring)."""
    try:
        names, sheets = read_workbook(content, set(SHEET_COLUMNS))
    except UnreadableWorkbook as e:
        return [dict(record="file", file_name=file_name, accepted=False, reason="unreadable",
                     detail=f"not a readable xlsx workbook: {e}")]
    out: list[dict] = []
    missing_columns: list[str] = []
    first_bad_date: str | None = None
    for sheet_name, required in SHEET_COLUMNS.items():
        if sheet_name not in sheets:
            continue
        sheet = sheets[sheet_name]
        header = _header(sheet)
        cols = [_first_column(header, n) for n in required]
        missing = [n for n, c in zip(required, cols) if c is None]
        available = [c.text for c in header.values()]
        if missing:
            missing_columns.append(f"{sheet_name}: missing {missing}, available {available}")
        out.append(dict(record="sheet", file_name=file_name, sheet=sheet_name, available=available, missing=missing))
        date_col = cols[required.index(DATE_COLUMN)] if sheet_name == "BD" else None
        for row_num in sorted(r for r in sheet if r > 1):
            cells = sheet[row_num]
            rec = dict(record="row", file_name=file_name, sheet=sheet_name, row_num=row_num)
            for i, c in enumerate(cols):
                cell = cells.get(c) if c is not None else None
                rec[f"c{i}"] = cell.text if cell is not None else None
            if sheet_name == "BD":
                rec["has_date"] = date_col is not None
                if date_col is not None:
                    ts = parse_date_cell(cells.get(date_col))
                    rec["op_ts"] = ts
                    rec["date_valid"] = ts is not None
                    if ts is None and first_bad_date is None:
                        text = cells[date_col].text if date_col in cells else None
                        first_bad_date = f"BD row {row_num}: date {text!r} is empty or not a valid date"
            out.append(rec)
    absent = [s for s in SHEET_COLUMNS if s not in names]
    if absent:
        reason, detail = "missing_sheet", f"missing sheets {absent}; available sheets {names}"
    elif missing_columns:
        reason, detail = "missing_column", "; ".join(missing_columns)
    elif first_bad_date is not None:
        reason, detail = "invalid_date", first_bad_date
    else:
        reason, detail = None, None
    accepted = reason is None
    for rec in out:
        rec["accepted"] = accepted
    out.insert(0, dict(record="file", file_name=file_name, accepted=accepted, reason=reason, detail=detail))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = RECORD_SCHEMA.fieldNames()
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            recs = [{c: rec.get(c) for c in columns} for rec in decode_file(file_name, bytes(content))]
            yield pd.DataFrame(recs, columns=columns, dtype=object)


def relative_name(path: Column, folder: str) -> Column:
    """The part of a file's full address below ``folder``, whatever file system that is on."""
    below = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return F.substring(path, F.instr(path, below) + len(below), F.length(path))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, content) of every file at any depth of ``folder``, named by its path below it.

    Names are listed on Spark's driver, as for any file source, and files are read on the executors. Unlike
    Spark's own sources, this one also takes names that start with ``_`` or ``.``.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file_name"]:
                yield pd.DataFrame({"file_name": [name], "content": [read_file(folder, name)]})

    names = spark.createDataFrame([(f.name,) for f in list_files(folder)], "file_name string")
    return names.repartition("file_name").mapInPandas(read, "file_name string, content binary")


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """The decoded record stream of every file in ``workbooks`` (``file_name``, ``content``)."""
    return workbooks.select("file_name", "content").mapInPandas(_decode_batches, RECORD_SCHEMA)


# -- views of the record stream ---------------------------------------------------------------
def rejects(records: DataFrame) -> DataFrame:
    """Files that cannot feed the report, with the first failed check."""
    return records.where((F.col("record") == "file") & ~F.col("accepted")).select("file_name", "reason", "detail")


def _rows(records: DataFrame, sheet: str, accepted_only: bool = True) -> DataFrame:
    cond = (F.col("record") == "row") & (F.col("sheet") == sheet)
    if accepted_only:
        cond = cond & F.col("accepted")
    return records.where(cond)


def operation_rows(records: DataFrame) -> DataFrame:
    """``BD`` rows of accepted files: parsed date and the other cells as stored text."""
    return _rows(records, "BD").select(
        "file_name",
        "row_num",
        "op_ts",
        F.col("c1").alias("seller"),
        F.col("c2").alias("revenue"),
        F.col("c3").alias("customer_no"),
        F.col("c4").alias("guide"),
    )


def site_rows(records: DataFrame) -> DataFrame:
    """``Ciudad-Region`` rows of accepted files."""
    return _rows(records, "Ciudad-Region").select(
        "file_name", "row_num", F.col("c0").alias("seller_label"), F.col("c1").alias("city"),
        F.col("c2").alias("region"),
    )


def budget_rows(records: DataFrame) -> DataFrame:
    """``Presupuesto`` rows of accepted files."""
    return _rows(records, "Presupuesto").select(
        "file_name", "row_num", F.col("c0").alias("seller_label"), F.col("c1").alias("budget")
    )


def required_columns(records: DataFrame) -> DataFrame:
    """Per readable file and required sheet present, the required headers it lacks."""
    return records.where((F.col("record") == "sheet") & (F.size("missing") > 0)).select(
        "file_name", "sheet", "missing", "available"
    )


def date_cells(records: DataFrame) -> DataFrame:
    """``BD`` rows of readable files whose header has the date column, with the parsed date."""
    return _rows(records, "BD", accepted_only=False).where(F.col("has_date")).select(
        "file_name", "row_num", F.col("c0").alias("date_text"), "op_ts"
    )


def invalid_dates(records: DataFrame) -> DataFrame:
    """``BD`` rows whose date cell is empty or not a valid date."""
    return _rows(records, "BD", accepted_only=False).where(
        F.col("has_date") & ~F.col("date_valid")
    ).select("file_name", "row_num", F.col("c0").alias("date_text"))
