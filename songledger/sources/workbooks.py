"""A folder of spreadsheet workbooks (``.xlsx``) read as one table.

Spark has no spreadsheet source.  Workbooks are listed and loaded as binary
files, and each one is decoded on an executor by ``mapInPandas`` with the
standard library's ``zipfile`` and XML parser (shared strings, inline
strings, sparse cells and cached formula values).  A workbook cannot be
split, so the work scales by file: a thousand sheets are a thousand tasks.

Rows come out in long-and-narrow form first (file, row, header -> value map);
the table's columns are the union of the header names, which are few, so
only those names reach the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELLS_SCHEMA = "source_file string, row_number long, header array<string>, cells map<string,string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for every non-empty row of
    the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        sheet = ElementTree.fromstring(z.read(_first_sheet(z)))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        values = {}
        for i, c in enumerate(row.findall("m:c", NS)):
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = None if v is None else v.text
            if value is not None and value != "":
                values[_column_index(c.get("r")) if c.get("r") else i] = value
        if values:
            rows.append((int(row.get("r")), values))
    return rows


def _decode(header_row: int, skip_rows: int):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                if len(rows) <= header_row:
                    continue
                header = {i: str(name).strip() for i, name in sorted(rows[header_row][1].items())}
                names = list(header.values())
                for number, values in rows[header_row + 1 + skip_rows:]:
                    out.append((path, number, names, {header[i]: v for i, v in values.items() if i in header}))
            yield pd.DataFrame(out, columns=["source_file", "row_number", "header", "cells"])
    return run


def read_workbook_cells(spark: SparkSession, folder: str, name_glob: str = "*.xlsx", header_row: int = 0,
                        skip_rows: int = 0) -> DataFrame:
    """Every data row of the first sheet of each matching workbook as
    (source_file, row_number, header names in column order, cells).  ``header_row`` counts non-empty rows
    from 0; ``skip_rows`` data rows after the header are dropped."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", name_glob).load(folder)
    return files.select("path", "content").mapInPandas(_decode(header_row, skip_rows), CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, name_glob: str = "*.xlsx", header_row: int = 0,
                   skip_rows: int = 0) -> DataFrame:
    """The workbooks as one table: source_file, row_number and one text
    column per header name (null where a workbook lacks it)."""
    cells = read_workbook_cells(spark, folder, name_glob, header_row, skip_rows)
    keys = (cells.select(F.posexplode("header").alias("pos", "k")).groupBy("k")
            .agg(F.min("pos").alias("p")))
    names = [r["k"] for r in keys.orderBy("p", "k").collect()]
    return cells.select("source_file", "row_number", *[F.col("cells")[n].alias(n) for n in names])


def header_key(name: str) -> str:
    """Heading to column name: lower case, a remark on what shares total
    dropped, runs of other characters to one underscore ('Composer 1 Share
    (Total = 100)' -> 'composer_1_share')."""
    return re.sub(r"[^a-z0-9]+", "_", re.sub(r"\(total[^)]*\)", "", name.lower())).strip("_")


def workbook_rows(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """Rows of the first sheet of workbooks kept as bytes in a table.

    Headings stand in the first sheet row and notes on them in the second.
    Returns (source_file, row_number, cells by column name, error); a file that
    can't be read gives one row with its error.
    """
    def run(batches):
        for pdf in batches:
            for file, data in zip(pdf[name], pdf[content]):
                try:
                    rows = dict(sheet_rows(bytes(data)))
                except Exception as e:  # a damaged, encrypted or foreign file may fail at any point
                    yield pd.DataFrame({"source_file": [file], "row_number": [None], "cells": [None], "error": [repr(e)]})
                    continue
                header = {i: header_key(text) for i, text in rows.get(1, {}).items()}
                found = [(file, n, {header[i]: v for i, v in cells.items() if i in header}, None) for n, cells in rows.items() if n > 2]
                yield pd.DataFrame(found, columns=["source_file", "row_number", "cells", "error"])

    return files.select(name, content).mapInPandas(run, "source_file string, row_number long, cells map<string,string>, error string")


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
