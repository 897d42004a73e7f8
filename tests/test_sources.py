"""Readers for delimited files and spreadsheet workbooks on files the tests write."""

import zipfile

import pytest

from songledger.sources.delimited import MissingColumnsError, conform_columns, read_delimited
from songledger.sources.workbooks import read_workbooks, sheet_rows

WORKBOOK = """<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="CWR" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
SHARED = """<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Song Title</t></si><si><t>Composer 1 Share</t></si><si><r><t>MY </t></r><r><t>SONG</t></r></si></sst>"""
# Made-up sheet for the test: a banner row, a header row and sparse data rows.
SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>Registration sheet</t></is></c></row>
<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c></row>
<row r="4"><c r="A4" t="s"><v>2</v></c><c r="C4"><v>33.33</v></c></row>
<row r="5"><c r="C5" t="inlineStr"><is><t>50%</t></is></c></row>
</sheetData></worksheet>"""


def _workbook(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)


def test_sheet_rows(tmp_path):
    _workbook(tmp_path / "a.xlsx")
    rows = sheet_rows((tmp_path / "a.xlsx").read_bytes())
    assert rows[0] == (1, {0: "Registration sheet"})
    assert rows[2] == (4, {0: "MY SONG", 2: "33.33"})


def test_read_workbooks(spark, tmp_path):
    _workbook(tmp_path / "a.xlsx")
    _workbook(tmp_path / "b.xlsx")
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path), header_row=1)
    assert df.columns == ["source_file", "row_number", "Song Title", "Composer 1 Share"]
    rows = sorted((r["source_file"].rsplit("/", 1)[1], r["row_number"], r["Song Title"], r["Composer 1 Share"])
                  for r in df.collect())
    assert rows == [("a.xlsx", 4, "MY SONG", "33.33"), ("a.xlsx", 5, None, "50%"),
                    ("b.xlsx", 4, "MY SONG", "33.33"), ("b.xlsx", 5, None, "50%")]


def test_read_delimited_latin1_and_conform(spark, tmp_path):
    # made-up rows in Latin-1, one with a quoted comma
    (tmp_path / "in.csv").write_bytes("Title,Composer\nCAFÉ,DUPONT\n\"A, B\",X\n".encode("latin-1"))
    df = read_delimited(spark, str(tmp_path / "in.csv"), encoding="latin1")
    assert sorted((r["Title"], r["Composer"]) for r in df.collect()) == [("A, B", "X"), ("CAFÉ", "DUPONT")]
    conformed = conform_columns(df, {"Title": "title", "Composer": "composer"}, ["title", "composer"])
    assert conformed.columns == ["title", "composer"]
    with pytest.raises(MissingColumnsError, match="publisher"):
        conform_columns(df, {"Title": "title"}, ["title", "publisher"])


def test_read_delimited_tab_without_quoting(spark, tmp_path):
    (tmp_path / "in.tsv").write_text('code\ttitle\n1\t"quoted" title\n')
    df = read_delimited(spark, str(tmp_path / "in.tsv"), sep="\t", quote=None, with_source=False)
    assert [tuple(r) for r in df.collect()] == [("1", '"quoted" title')]


# Made-up registration sheet: two banner rows, then headers as the sheets name them.
REG_SHARED = """<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Song Title</t></si><si><t>CP Song Code</t></si><si><t>Composer 1 First Name</t></si>
<si><t>Composer 1 Share</t></si><si><t>A SONG</t></si><si><t>DNI//77</t></si><si><t>ANA</t></si></sst>"""
REG_SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>Sheet</t></is></c></row>
<row r="2"><c r="A2" t="inlineStr"><is><t>Batch 7</t></is></c></row>
<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c><c r="D3" t="s"><v>3</v></c></row>
<row r="4"><c r="A4" t="s"><v>4</v></c><c r="B4" t="s"><v>5</v></c><c r="C4" t="s"><v>6</v></c><c r="D4"><v>50</v></c></row>
</sheetData></worksheet>"""


def test_workbook_registration_warnings(spark, tmp_path, sf0001):
    from songledger.plans.registrations import registration_sheets, workbook_warnings
    with zipfile.ZipFile(tmp_path / "sheet.xlsx", "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", REG_SHARED)
        z.writestr("xl/worksheets/sheet1.xml", REG_SHEET)
    sheets = registration_sheets(spark, str(tmp_path))
    row = sheets.first()
    assert (row["cwr_index"], row["song_title"], row["cp_song_code"], row["composer_1_share"]) == \
        ("sheet.xlsx:4", "A SONG", "DNI//77", "50")
    warnings = workbook_warnings(spark, str(tmp_path), sf0001).first()["warnings"]
    assert "DNI Used Incorrectly - do you want writer info amended CP?" in warnings
    assert "Composer 1 Missing Data" in warnings
