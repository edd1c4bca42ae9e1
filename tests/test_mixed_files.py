"""CSV files and workbooks in one table, on small files made up for the tests and on the file share."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq

from liftlens.plans import exports
from liftlens.sources.csv_exports import column_names
from liftlens.sources.mixed_files import data_files, read_files
from liftlens.sources.workbooks import sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str) -> bytes:
    """A workbook with one sheet; style 1 is a date, style 2 a number followed by a word."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="0.0&quot; min&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>id</t></si><si><r><t>Cre</t></r><r><t>ated</t></r></si></sst>")
        z.writestr("xl/worksheets/a.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>time</t></is></c></row>'


def test_sheet_rows_read_dates_and_absent_cells():
    rows = '<row r="2"><c r="A2"><v>7</v></c><c r="C2" s="2"><v>1.5</v></c></row><row r="3"><c r="B3" s="1"><v>45142.4284027778</v></c></row>'
    assert list(sheet_rows(workbook(HEADER + rows))) == [["id", "Created", "time"], ["7", None, "1.5"], [None, "2023-08-04 10:16:54"]]


def test_repeated_dotted_and_missing_names():
    assert column_names(["Remark", "Part.Code", "remark", None, "Remark"]) == ["Remark", "Part_Code", "remark_1", "column_3", "Remark_2"]


def test_mixed_files_share_types(spark):
    files = [
        ("in/a.csv", b'id;Created;Part.Code;Remark;Remark\n1;13-02-2025 10:00:00;12d;"x;\r\ny";n/a\n\n2;01-02-2025;5f;;z\n'),
        ("in/b.csv", b"id,Created\n3,02/03/2025\n"),
        ("in/c.csv", b"id\n99\n"),
        ("in/c.xlsx", workbook(HEADER + '<row r="2"><c r="A2"><v>4</v></c><c r="B2" s="1"><v>45658</v></c><c r="C2"><v>1.5</v></c></row>')),
        ("in/~$c.xlsx", b"lock"), ("in/Status_Mapping.csv", b"id\n98\n"), ("in/notes.txt", b"id\n97\n"), ("in/empty.csv", b""),
    ]
    table = read_files(data_files(spark.createDataFrame(files, "path string, content binary")))
    assert dict(table.dtypes) == {
        "id": "bigint", "Created": "timestamp_ntz", "Part_Code": "string", "Remark": "string", "Remark_1": "string", "time": "double", "source_file": "string"
    }
    found = sorted(tuple(r) for r in table.select("id", "Created", "Part_Code", "Remark", "Remark_1", "time", "source_file").collect())
    assert found == [
        (1, dt.datetime(2025, 2, 13, 10), "12d", "x;\r\ny", None, None, "a"), (2, dt.datetime(2025, 2, 1), "5f", None, "z", None, "a"),
        (3, dt.datetime(2025, 2, 3), None, None, None, None, "b"), (4, dt.datetime(2025, 1, 1), None, None, None, 1.5, "c"),
    ]


def test_every_row_of_the_file_share_arrives(spark, odd_dir):
    table = exports.mixed_export_ingest(spark, odd_dir)
    files = {r["path"]: r["content"] for r in pq.read_table(f"{odd_dir}/export_files.parquet").to_pylist() if r["path"].startswith("exports/")}
    names = {path.rsplit(".", 1)[0]: path for path in sorted(files) if path.endswith((".csv", ".xlsx")) and "~$" not in path and "status_mapping" not in path}
    expected = {}
    for name, path in names.items():
        if path.endswith(".csv"):
            first = files[path].split(b"\n")[0]
            separator = next(s for s in ";\t," if s.encode() in first)
            expected[name.split("/")[1]] = len(list(csv.reader(io.StringIO(files[path].decode(), newline=""), delimiter=separator))) - 1
        else:
            expected[name.split("/")[1]] = len(list(sheet_rows(files[path]))) - 1
    assert {r.source_file: r["count"] for r in table.groupBy("source_file").count().collect()} == expected
    types = dict(table.dtypes)
    assert types["SR_ID"] == types["StatusFlag_ID"] == "bigint" and types["RepairTime"] == "double" and types["Part_Code"] == "string"
    assert types["CreatedAt"] == types["UpdatedAt"] == "timestamp_ntz"
