"""Delivered files, unified works and income shares on made-up rows with the
expected results written out."""

import zipfile

from songledger.plans import catalog, deliveries
from tests.test_sources import RELS, WORKBOOK


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_delivered_tables(spark, tmp_path):
    # made-up files: quoting, short and long records, another column order, no records
    files = [("a/007.tsv", 'Code\tTitle\r\n1\t"A ""B""\tC\nD"\r\n\r\n2\n3\tX\tY\n'), ("b/007.tsv", "Title\tCode\tNote\nX\t1\t\n"),
             ("b/7.tsv", "Code\n"), ("b/notes.txt", "Code\n1\n"), ("c/7.tsv", None)]
    _table(spark, tmp_path, "feed_files", files, "path string, content string")
    expected = [("007", "Code", 2, 3, 3, 2), ("007", "Note", 2, 3, 0, 0), ("007", "Title", 2, 3, 2, 2), ("7", "Code", 2, 0, 0, 0)]
    assert _rows(deliveries.load_delivered_tables(spark, str(tmp_path))) == expected
    assert _rows(deliveries.load_delivered_tables(spark, str(tmp_path))) == expected  # a report covers its own load
    [text] = [r["v"] for r in spark.read.parquet(*_delivered(spark, tmp_path)).selectExpr("inline(cells) as (n, v)").where("v like 'A%'").distinct().collect()]
    assert text == 'A "B"\tC\nD'


def _delivered(spark, folder):
    from songledger.session import warehouse_table
    return [warehouse_table(spark, "delivered", str(folder))]


def test_usage_files_conform(spark, tmp_path):
    files = [("a/usage.tsv", "Artist\tMaster Group\tSong Title\tInput_Title\tSong Composers\tPublisher\nX\t7\told\tnew\tC\n"),
             ("a/usage_tv.tsv", "Artist\tMaster Group\nX\t7\n"), ("a/my_usage.tsv", "Artist\nX\n")]
    _table(spark, tmp_path, "feed_files", files, "path string, content string")
    assert _rows(deliveries.conform_usage_files(spark, str(tmp_path))) == [("a/usage.tsv", 1, "7", "new", "C", "", "X")]


def _workbook(path, rows):
    cell = lambda at, text: f'<c r="{at}" t="inlineStr"><is><t>{text}</t></is></c>'
    body = "".join(f'<row r="{n}">' + "".join(cell(f"{c}{n}", v) for c, v in cells.items()) + "</row>" for n, cells in rows.items())
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>')
    return path.read_bytes()


def test_workbook_warnings_in_order(spark, tmp_path):
    heads = {"A": "CWRIndex", "B": "Song Title", "C": "CP Song Code", "D": "Recording 1 ISRC", "E": "Composer 1 First Name",
             "F": "Composer 1 Share (Total = 100)", "G": "Composer 2 Share (Total = 100)", "H": "Client 3 Name", "I": "Entered Writer Share Total"}
    book = _workbook(tmp_path / "b", {1: heads, 2: {"B": "note"}, 3: {"A": "r1", "B": "SONG", "C": "DNI//5", "D": "aa-1", "E": "Ana", "F": "60", "G": "50", "H": "#N/A", "I": "110"},
                                      4: {"A": "r2", "B": "OTHER", "D": "AA1"}, 5: {"A": "r3", "B": " "}, 6: {"A": "r4", "B": "FINE", "C": "9"}})
    files = [("CWR 1.xlsx", book), ("CWR 2.xlsx", book[:90]), ("clients.xlsx", book)]
    _table(spark, tmp_path, "registration_workbooks", files, "file_name string, content binary")
    _table(spark, tmp_path, "recording_registry", [("AA-1", "77", 1), ("aa1", None, 2)], "isrc string, song_code string, registry_row long")
    got = {r["cwr_index"]: (r["source_file"], r["row_number"], r["warnings"]) for r in deliveries.workbook_warnings(spark, str(tmp_path)).collect()}
    shared = ["Duplicate ISRC Present In Sheet", "ISRC Present in Existing CP Codes: ['77', '']"]
    assert got == {
        "r1": ("CWR 1.xlsx", 3, [*shared, "DNI Used Incorrectly - do you want writer info amended CP?", "Composer 1 Missing Data",
                                 "Publisher 1 Affiliation or US Society Missing/Not US Society", "Composer 2 Share provided with no data",
                                 "Entered Writer Share Exceeds 100", "Client 3 spelling not In Master Meta! Need it set up properly for Territory Info!"]),
        "r2": ("CWR 1.xlsx", 4, ["IP Info Left Blank and no DNI applied", *shared]),
        "r4": ("CWR 1.xlsx", 6, [])}


def test_works_joined_by_chains(spark, tmp_path):
    rows = [(5, "c1", "Song *JRM*", "DOE ANN / ROE BO"), (2, None, " song ", "roe  bo,X"), (9, "c2", "SONG", "X"), (7, "c2", None, None),
            (1, None, "SONG", "UNKNOWN WRITER"), (3, None, "SONG", "UNKNOWN WRITER"), (4, None, "", "X")]
    _table(spark, tmp_path, "catalog_works", rows, "catalog_row long, work_code string, title string, composers string")
    assert _rows(catalog.unify_works(spark, str(tmp_path))) == [(1, 1, 1), (2, 2, 4), (3, 3, 1), (4, 4, 1), (5, 2, 4), (7, 2, 4), (9, 2, 4)]


def test_long_chain_is_one_component(spark):
    from songledger.operators.components import connected_components
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(301)}


def test_chains_take_few_rounds(spark, monkeypatch):
    from songledger.operators import components
    written, store = [], components._stored

    def counted(df):
        written.append(df)
        assert len(written) <= 60, "three tables a round: the links hardly shrink"
        return store(df)

    monkeypatch.setattr(components, "_stored", counted)
    chains = [(i, i + 1) for i in range(1000)] + [(i + 1, i) for i in range(2000, 2400)] + [(5000, i) for i in range(4990, 5010)]
    got = {tuple(r) for r in components.connected_components(spark.createDataFrame(chains, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1001)} | {(i, 2000) for i in range(2000, 2401)} | {(i, 4990) for i in range(4990, 5010)}


LINES = "line_id long, song_code string, period string, units long, amount string"
