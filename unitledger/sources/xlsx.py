"""Uploaded workbooks (.xlsx) to cell rows ``(batch_id, sheet, row_no, cells)``.

Spark has no spreadsheet reader, so files are read with the ``binaryFile``
source and each file is unpacked on an executor (``mapInPandas``) with the
standard library's zip and XML modules. Every cell is kept as text, exactly as
stored (numbers as their stored digits, so spreadsheet day numbers stay day
numbers); rows are numbered from 0 like the sheet, and empty cells are NULL.
The batch id is the file name without its extension.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
OUT_SCHEMA = "batch_id string, sheet string, row_no bigint, cells array<string>"
CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters: A is 0, Z is 25, AA is 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def workbook_cells(data: bytes, batch_id: str) -> list[tuple]:
    """All rows of all sheets of one workbook as (batch_id, sheet, row_no, cells)."""
    z = zipfile.ZipFile(io.BytesIO(data))
    names = set(z.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", NS)]
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{REL_NS}Relationship"):
            rels[rel.get("Id")] = rel.get("Target")
    out = []
    book = ET.fromstring(z.read("xl/workbook.xml"))
    for sheet in book.iter(f"{{{NS['m']}}}sheet"):
        target = rels.get(sheet.get(f"{{{NS['r']}}}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        if path not in names:
            continue
        root = ET.fromstring(z.read(path))
        for row in root.iter(f"{{{NS['m']}}}row"):
            values: dict[int, str | None] = {}
            for c in row.findall("m:c", NS):
                m = CELL_REF.match(c.get("r", ""))
                if not m:
                    continue
                kind, v = c.get("t"), c.find("m:v", NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = _text(c)
                else:
                    text = v.text if v is not None else None
                values[column_index(m.group(1))] = text if text != "" else None
            width = max(values) + 1 if values else 0
            out.append((batch_id, sheet.get("name"), int(row.get("r")) - 1, [values.get(i) for i in range(width)]))
    return out


def _parse(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            stem = posixpath.basename(path).rsplit(".", 1)[0]
            rows.extend(workbook_cells(bytes(content), stem))
        yield pd.DataFrame(rows, columns=["batch_id", "sheet", "row_no", "cells"])


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Cell rows of every .xlsx file under a folder (one file per task batch)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_parse, OUT_SCHEMA)
