"""Minimal Office Open XML (XLSX) cell reader and writer, used inside Spark tasks.

Only cell values are handled: shared and inline strings, numbers, booleans and cached
formula results on read; inline strings on write.  Styles, formulas and layout are
not kept.  A sheet holds at most 1,048,576 rows, so longer ones go on in a further sheet; a
cell holds at most 32,767 characters, and longer texts are cut there and counted.
Characters that XML can't hold are spelled ``_xHHHH_``, as the format says.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAX_ROWS = 1_048_576
MAX_CELL = 32_767
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
#: Characters to spell out, and texts that look like such a spelling.
_SPELLED = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_SPELLING = re.compile("_x([0-9A-Fa-f]{4})_")


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: str) -> str:
    """Whole numbers render without a trailing ``.0``."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and "e" not in v.lower() and abs(f) < 1e15:
        return str(int(f))
    return v


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------

def read_workbook(data: bytes) -> Iterator[tuple[int, str, list[list[str | None]]]]:
    """Yield (sheet position, sheet name, rows) of a workbook; rows are lists of cell text."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append(_unspelled("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    for pos, s in enumerate(wb.find("m:sheets", _NS).findall("m:sheet", _NS)):
        target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        path = target if target.startswith("xl/") else "xl/" + target
        yield pos, s.get("name"), list(_read_sheet(zf.read(path), shared))


def _read_sheet(xml: bytes, shared: list[str]) -> Iterator[list[str | None]]:
    root = ET.fromstring(xml)
    data = root.find("m:sheetData", _NS)
    if data is None:
        return
    for row in data.findall("m:row", _NS):
        values: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else i
            t = c.get("t")
            v = c.find("m:v", _NS)
            if t == "s" and v is not None:
                values[idx] = shared[int(v.text)]
            elif t == "inlineStr":
                values[idx] = _unspelled("".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t")))
            elif t == "b" and v is not None:
                values[idx] = "True" if v.text == "1" else "False"
            elif v is not None and v.text is not None:
                values[idx] = v.text if t in ("str", "e") else _number_text(v.text)
        width = max(values) + 1 if values else 0
        yield [values.get(i) for i in range(width)]


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------

_CONTENT_TYPES = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                  '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                  '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                  '<Default Extension="xml" ContentType="application/xml"/>'
                  '<Override PartName="/xl/workbook.xml" '
                  'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                  '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" '
               'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
              '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
              '<Relationship Id="rId1" '
              'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
              'Target="xl/workbook.xml"/></Relationships>')


def _unspelled(text: str) -> str:
    return _SPELLING.sub(lambda m: chr(int(m[1], 16)), text)


def _cell_xml(col: int, row: int, value) -> str:
    if value is None:
        return ""
    text = _SPELLED.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)[:MAX_CELL])
    space = ' xml:space="preserve"' if text != text.strip() else ""
    return f'<c r="{_col_name(col)}{row}" t="inlineStr"><is><t{space}>{escape(text)}</t></is></c>'


class WorkbookWriter:
    """Streams sheets, row by row, into an XLSX file object."""

    def __init__(self, fileobj):
        self._zf = zipfile.ZipFile(fileobj, "w", zipfile.ZIP_DEFLATED)
        self._sheets: list[str] = []
        self._out = None
        self._row = 0
        #: Cells whose text was cut.
        self.n_cut = 0

    def start_sheet(self, name: str, headers: Iterable[str]) -> None:
        self._name, self._headers, self._part = name, list(headers), 1
        self._start_part(name)

    def _start_part(self, name: str) -> None:
        if len(name) > 31 or name in self._sheets:
            raise ValueError(f"no workbook can hold a further sheet named {name!r}")
        self._finish_sheet()
        self._sheets.append(name)
        self._out = self._zf.open(f"xl/worksheets/sheet{len(self._sheets)}.xml", "w")
        self._out.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                        b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        self._row = 0
        self.write_row(self._headers)

    def write_row(self, values: list) -> None:
        if self._row == MAX_ROWS:
            self._part += 1
            self._start_part(f"{self._name[:24]} ({self._part})")
        self._row += 1
        self.n_cut += sum(v is not None and len(str(v)) > MAX_CELL for v in values)
        cells = "".join(_cell_xml(i, self._row, v) for i, v in enumerate(values))
        self._out.write(f'<row r="{self._row}">{cells}</row>'.encode("utf-8"))

    def _finish_sheet(self) -> None:
        if self._out is not None:
            self._out.write(b"</sheetData></worksheet>")
            self._out.close()
            self._out = None

    def close(self) -> None:
        self._finish_sheet()
        sheets = "".join(f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                         for i, n in enumerate(self._sheets))
        self._zf.writestr("xl/workbook.xml",
                          '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                          f"<sheets>{sheets}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" '
                       'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                       f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(self._sheets)))
        self._zf.writestr("xl/_rels/workbook.xml.rels",
                          '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                          "</Relationships>")
        self._zf.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(n=i + 1) for i in range(len(self._sheets)))))
        self._zf.writestr("_rels/.rels", _ROOT_RELS)
        self._zf.close()
