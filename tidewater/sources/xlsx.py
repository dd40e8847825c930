"""Decoding of spreadsheet workbooks (Office Open XML) inside Spark's Python workers.

Only the standard library and pandas are used: a workbook is a zip archive; the
sheet's cells are read from its worksheet part, text from the shared-string
table or inline strings.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    # Rich text keeps its runs in <r> elements; the reading aids in <rPh> are not part of it.
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.findall(path, _NS))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall("m:si", _NS)]


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        if s.get("name") == sheet:
            target = targets[s.get(f"{{{_NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return _text(node) if node is not None else None
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def sheet_rows(content: bytes, sheet: str) -> tuple[list[str], list[tuple[int, list[str | None]]]]:
    """(header, rows) of a sheet: rows are (data row position, cell texts)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            return [], []
        shared = _shared_strings(zf)
        root = ElementTree.fromstring(zf.read(part))
    data = root.find("m:sheetData", _NS)
    grid: list[tuple[int, dict[int, str | None]]] = []
    for i, row in enumerate(data.findall("m:row", _NS) if data is not None else []):
        number = int(row.get("r")) if row.get("r") else i + 1
        cells = {}
        for j, c in enumerate(row.findall("m:c", _NS)):
            ref = _CELL_REF.match(c.get("r") or "")
            col = _column_index(ref.group(1)) if ref else j
            cells[col] = _cell_value(c, shared)
        grid.append((number, cells))
    if not grid:
        return [], []
    header_number, header_cells = grid[0]
    width = max(header_cells) + 1 if header_cells else 0
    header = [(header_cells.get(k) or "") for k in range(width)]
    rows = [(number - header_number, [cells.get(k) for k in range(width)]) for number, cells in grid[1:]]
    return header, rows


def sheet_rows_fn(sheet: str, columns: list[str], many: bool = False):
    """A ``mapInPandas`` function from (path, content) batches to sheet rows.

    With ``many`` workbooks in a delivery, rows carry the whole path and are numbered without gaps, and
    an unreadable workbook gives none.
    """

    def standardize(name: str) -> str:
        return name.lower().strip().replace(" ", "_")

    def run(batches):
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    header, rows = sheet_rows(bytes(content), sheet)
                except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
                    if not many:
                        raise
                    continue
                if many:
                    rows = [(k, cells) for k, (_, cells) in enumerate(rows, start=1)]
                index = {standardize(h): k for k, h in enumerate(header)}
                name = path if many else posixpath.basename(path)
                for pos, cells in rows:
                    rec = {"file": name, "row_pos": pos}
                    for c in columns:
                        k = index.get(c)
                        v = cells[k] if k is not None and k < len(cells) else None
                        rec[c] = None if v == "" else v
                    out.append(rec)
            yield pd.DataFrame(out, columns=["file", "row_pos", *columns])

    return run
