"""CSV files and archives with long cells and many rows."""

import io
import zipfile
from xml.sax.saxutils import escape

from cohortscope.sources import archives


def test_long_cells_and_many_rows(spark, tmp_path):
    """Files made up for the test: a cell of 300,000 characters, uneven rows, and more rows than a batch has."""
    want = [["id", "note"], ["1", "long, \n" * 37_500], ["2"], [], ["3", "é", ""], *[[str(k), "x"] for k in range(25_000)]]
    text = "".join(",".join(f'"{c}"' if "," in c else c for c in row) + "\r\n" for row in want)
    for name, encoding in (("a", "utf-8"), ("b", "latin-1")):
        (tmp_path / f"{name}.csv").write_bytes(text.encode(encoding))
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as zf:
            zf.write(tmp_path / f"{name}.csv", "in/a.csv")
        for scan, kind in ((archives.csv_scan, "csv"), (archives.zip_scan, "zip")):
            rows = scan(spark, f"{tmp_path}/{name}.{kind}").orderBy("row_no").collect()
            assert [r.row_no for r in rows] == list(range(len(want)))
            assert [r.cells for r in rows] == want


def _workbook(rows, texts):
    """A workbook made up for the test: its second listed part is the first sheet, and "s" cells point to shared texts."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="One" sheetId="1" r:id="b"/>'
                           '<sheet name="Two" sheetId="2" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="a" Target="worksheets/two.xml"/>'
                                      '<Relationship Id="b" Target="/xl/worksheets/one.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}">' + "".join(
            f"<si><r><t>{escape(t[:2])}</t></r><r><t>{escape(t[2:])}</t></r></si>" for t in texts) + "</sst>",
        "xl/worksheets/one.xml": f'<worksheet xmlns="{main}"><sheetData>' + "".join(
            f"<row>{r}</row>" for r in rows) + "</sheetData></worksheet>",
        "xl/worksheets/two.xml": f'<worksheet xmlns="{main}"><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>',
    }
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return held.getvalue()


def test_workbooks_are_read_row_by_row(spark, tmp_path):
    shared = ["study", "a & b", ""]
    head = ['<c t="s"><v>0</v></c><c t="s"><v>1</v></c>', "", '<c r="C3" t="inlineStr"><is><t>x</t></is></c><c r="E3" t="s"><v>2</v></c>']
    more = [f'<c r="A{k}"><v>{k}</v></c><c r="B{k}"/>' for k in range(4, 25_004)]
    (tmp_path / "a.xlsx").write_bytes(_workbook(head + more, shared))
    rows = archives.xlsx_scan(spark, f"{tmp_path}/*.xlsx").orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(25_003)) and {r.member for r in rows} == {"One"}
    assert [r.cells for r in rows[:4]] == [["study", "a & b"], [], ["", "", "x", "", ""], ["4", ""]]
    assert rows[-1].cells == ["25003", ""]
