"""Reading the cell values of an .xlsx workbook with the standard library.

A workbook is a zip of XML parts; this reads the shared strings, finds the
wanted sheet through the workbook and its relationships, and yields the
rows' plain values (formulas as their cached value, styles ignored) as it
parses them, so a large sheet is never held as a whole.  It runs inside a Spark
task, one workbook per call.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"([A-Z]+)(\d+)")
# Characters that XML cannot hold are written as their code in four hex digits.
_CODED = re.compile("_x([0-9A-Fa-f]{4})_")


def _column_index(ref: str) -> int:
    letters = _COL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return _CODED.sub(lambda m: chr(int(m[1], 16)),
                      "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t")))


def _elements(part, tag: str) -> Iterator[ET.Element]:
    """The elements named ``tag`` of an XML stream, each dropped after its use."""
    parents = []
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            if parents:
                parents[-1].remove(node)


def sheet_names(data: bytes) -> list[str]:
    """The names of the workbook's sheets, in order."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
    return [s.get("name") for s in book.findall("m:sheets/m:sheet", _NS)]


def sheet_rows(data: bytes, sheet: str | None = None):
    """Yield each row of the sheet (the first one by default) as a list of
    strings or None, padded to the widest row seen so far."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in _elements(z.open("xl/sharedStrings.xml"), "si")]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = book.findall("m:sheets/m:sheet", _NS)
        chosen = sheets[0] if sheet is None else next(s for s in sheets if s.get("name") == sheet)
        rid = chosen.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                      if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        for row in _elements(z.open(path), "row"):
            values: list[str | None] = []
            for c in row.findall("m:c", _NS):
                i = _column_index(c.get("r"))
                while len(values) <= i:
                    values.append(None)
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s":
                    values[i] = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    node = c.find("m:is", _NS)
                    values[i] = _text(node) if node is not None else None
                elif kind == "b":
                    values[i] = None if v is None else ("true" if v.text == "1" else "false")
                else:
                    values[i] = v.text if v is not None else None
            yield values
