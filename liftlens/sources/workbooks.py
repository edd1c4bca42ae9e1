"""Rows of spreadsheet (``.xlsx``) files: a zip archive of XML parts, read without extra packages."""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

from pyspark import cloudpickle

# The reader runs in Python workers: ship this module's functions by value,
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Ids of the number formats for dates and times that every workbook knows.
BUILT_IN_DATES = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def _column(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _first_sheet(z: zipfile.ZipFile, workbook: ET.Element) -> str:
    wanted = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet").get(f"{_DOC_REL}id")
    for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == wanted:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook without sheets")


def _text(element: ET.Element) -> str:
    """All text of a string item, whose parts may be formatted differently."""
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    dates = set(BUILT_IN_DATES)
    for form in styles.findall(f"{_MAIN}numFmts/{_MAIN}numFmt"):
        # letters in quotes, in brackets or after a backslash are shown as they are
        code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", form.get("formatCode"))
        if re.search("[ymdhs]", code, re.IGNORECASE):
            dates.add(int(form.get("numFmtId")))
    return {str(i) for i, xf in enumerate(styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")) if int(xf.get("numFmtId", 0)) in dates}


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet as text; absent cells are None, dates read ``yyyy-MM-dd HH:mm:ss``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        settings = workbook.find(f"{_MAIN}workbookPr")
        late = settings is not None and settings.get("date1904") in ("1", "true")
        epoch = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)
        dates, strings = _date_styles(z), []
        if "xl/sharedStrings.xml" in z.namelist():
            strings = [_text(item) for item in ET.fromstring(z.read("xl/sharedStrings.xml")).findall(f"{_MAIN}si")]

        def value(cell: ET.Element) -> str | None:
            kind, found = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
            if kind == "inlineStr":
                return _text(cell)
            if found is None or kind == "e":
                return None
            if kind == "s":
                return strings[int(found)]
            if kind == "n" and cell.get("s") in dates:
                # serial days carry rounding errors far below a millisecond
                return (epoch + dt.timedelta(milliseconds=round(float(found) * 86_400_000))).isoformat(" ")
            return found

        with z.open(_first_sheet(z, workbook)) as sheet:
            for _, element in ET.iterparse(sheet, events=("end",)):
                if element.tag == f"{_MAIN}row":
                    row: list[str | None] = []
                    for cell in element.findall(f"{_MAIN}c"):
                        at = _column(cell.get("r")) if cell.get("r") else len(row)
                        row += [None] * (at - len(row)) + [value(cell)]
                    yield row
                    element.clear()
