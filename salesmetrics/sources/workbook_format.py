"""``workbook``: a sheet of many xlsx files as a Spark source, for batches and streams.

    spark.dataSource.register(WorkbookSource)
    rows = spark.read.format("workbook").option("sheet", "BD").schema("file_name string, Vendedor string").load(folder)
    new = spark.readStream.format("workbook").option("sheet", "BD").load(folder)

Every file is a partition of its own. Only the asked sheet is parsed, row by row, and only the columns of the
schema are kept, so memory does not grow with the sheet. A column takes the cells below the first header cell of
its name: a timestamp by the rules of date cells, anything else as the text that the file stores. ``file_name`` and
``row_num`` name a row's place. Without a schema, the known sheets have their required columns.

Options: ``sheet``; ``damaged``, which is ``fail`` (as set) or ``skip`` for files that are no workbook or lack the sheet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from salesmetrics.sources.files import ListedFile, list_files, open_file
from salesmetrics.sources.workbooks import DATE_COLUMN, SHEET_COLUMNS
from salesmetrics.sources.xlsx import UnreadableWorkbook, parse_date_cell, stream_sheet

BATCH_ROWS = 5_000


@dataclass
class OneFile(InputPartition):
    """A workbook of the folder."""

    name: str


class SheetReader(DataSourceReader):
    """Reads the wanted columns of one sheet."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.folder, self.sheet, self.fields = options["path"], options["sheet"], schema.fields
        self.skip, self.schema = options.get("damaged", "fail") == "skip", to_arrow_schema(schema)
        for f in self.fields:
            if not isinstance(f.dataType, (StringType, TimestampNTZType)) and f.name != "row_num":
                raise TypeError(f"Column {f.name} can be read as text or as a timestamp without time zone, not as {f.dataType.simpleString()}.")

    def partitions(self) -> list[OneFile]:
        return [OneFile(f.name) for f in list_files(self.folder)]

    def read(self, partition: OneFile) -> Iterator[pa.RecordBatch]:
        try:
            with open_file(self.folder, partition.name) as file:
                yield from self._batches(partition.name, stream_sheet(file, self.sheet))
        except UnreadableWorkbook as error:
            if not self.skip:
                raise UnreadableWorkbook(f"{partition.name}: {error}") from error

    def _batches(self, name: str, rows: Iterator) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        columns: list[list] = [[] for _ in self.fields]
        for number, cells in rows:
            if number == 1:
                places = {cell.text: at for at, cell in sorted(cells.items(), reverse=True)}
                continue
            for out, field in zip(columns, self.fields, strict=True):
                cell = cells.get(places.get(field.name, -1))
                if field.name == "file_name":
                    out.append(name)
                elif field.name == "row_num":
                    out.append(number)
                elif isinstance(field.dataType, TimestampNTZType):
                    out.append(parse_date_cell(cell))
                else:
                    out.append(cell.text if cell else None)
            if len(columns[0]) == BATCH_ROWS:
                yield self._batch(columns)
                columns = [[] for _ in self.fields]
        if columns and columns[0]:
            yield self._batch(columns)

    def _batch(self, columns: list[list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, self.schema, strict=True)], schema=self.schema)


class SheetStream(SheetReader, DataSourceStreamReader):
    """New files in the order of their modification times; the last one read is the stream's place."""

    def initialOffset(self) -> dict:
        return {"changed": -1, "name": ""}

    def latestOffset(self) -> dict:
        found = list_files(self.folder)
        return found[-1]._asdict() if found else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[OneFile]:
        return [OneFile(f.name) for f in list_files(self.folder) if ListedFile(**start) < f <= ListedFile(**end)]


class WorkbookSource(DataSource):
    """The source that ``spark.dataSource.register`` takes."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> StructType:
        sheet = self.options.get("sheet")
        if sheet not in SHEET_COLUMNS:
            raise ValueError(f"The columns of sheet {sheet!r} are not known; give a schema. Known sheets: {[*SHEET_COLUMNS]}")
        out = StructType().add("file_name", StringType()).add("row_num", LongType())
        for column in SHEET_COLUMNS[sheet]:
            out.add(column, TimestampNTZType() if column == DATE_COLUMN else StringType())
        return out

    def reader(self, schema: StructType) -> SheetReader:
        return SheetReader(schema, dict(self.options))

    def streamReader(self, schema: StructType) -> SheetStream:
        return SheetStream(schema, dict(self.options))
