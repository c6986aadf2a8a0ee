"""Workbook files to cell rows. The workbook is written here by hand and its cells are made up."""

import zipfile

from unitledger.sources.xlsx import column_index, read_workbooks

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="IMEI" sheetId="1" r:id="rId1"/><sheet name="DATA" sheetId="2" r:id="rId2"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/></Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>SO_NO</t></si><si><t>EIN</t></si><si><r><t>0012</t></r><r><t>34</t></r></si></sst>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
<row r="2"><c r="A2"><v>11009</v></c><c r="C2" t="s"><v>2</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>late</t></is></c></row>
</sheetData></worksheet>"""
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>DATE</t></is></c></row>
<row r="2"><c r="A2"><v>46181</v></c></row></sheetData></worksheet>"""


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_read_workbooks(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    with zipfile.ZipFile(folder / "WB7.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET1)
        z.writestr("xl/worksheets/sheet2.xml", SHEET2)
    (folder / "notes.txt").write_text("not a workbook")
    rows = sorted((r.batch_id, r.sheet, r.row_no, r.cells) for r in read_workbooks(spark, str(folder)).collect())
    assert rows == [
        ("WB7", "DATA", 0, ["DATE"]),
        ("WB7", "DATA", 1, ["46181"]),
        ("WB7", "IMEI", 0, ["SO_NO", None, "EIN"]),
        ("WB7", "IMEI", 1, ["11009", None, "001234"]),
        ("WB7", "IMEI", 3, [None, "late"]),
    ]
