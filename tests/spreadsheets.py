"""Build and parse XLSX workbooks independently of the library, to cross-check its reader and writer."""

import io
import re
from collections.abc import Mapping, Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import ZipFile, ZipInfo

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["NIT", "VENDOR_NAME", "VALOR_DIST", "CUENTA"]


class RawCell(str):
    """Raw cell XML that is written to the sheet verbatim."""


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared: bool = False
) -> bytes:
    """Build a workbook from named sheets. None becomes a blank cell, and empty rows are omitted."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if value is None or isinstance(value, RawCell):
            return value or ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:]))
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}<rPh><t>reading aid</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts, sheet_entries, relationships = {}, "", ""
    for index, (name, rows) in enumerate(sheets.items()):
        sheet_data = "".join(
            f'<row r="{n}">{"".join(render_cell(f"{c}{n}", v) for c, v in zip("ABCDEFGH", row))}</row>'
            for n, row in enumerate(rows, start=1)
            if row
        )
        part = f"xl/worksheets/tab{9 - index}.xml"
        parts[part] = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
        sheet_entries += f'<sheet name="{name}" r:id="s{index}"/>'
        relationships += f'<Relationship Id="s{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/{part}"/>'
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>'
        )
        rel_type = f"{RELATIONSHIPS_NS}/sharedStrings"
        relationships += (
            f'<Relationship Id="t" Type="{rel_type}" Target="sharedStrings.xml"/>'
        )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships}</Relationships>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for part, xml in parts.items():
            archive.writestr(ZipInfo(part), xml)
    return buffer.getvalue()


def make_payables_workbook(*rows: Sequence, shared: bool = False) -> bytes:
    return make_workbook({"AP": [["Title"], HEADER, *rows]}, shared)


def parse_sheets(content: bytes) -> dict[str, dict[int, dict[str, str | float]]]:
    """Return cell values keyed by sheet name, row number and column letters, preserving sheet order."""
    archive = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        text_elements = [
            t
            for t in element.getElementsByTagName(tag)
            if t.parentNode.tagName != "rPh"
        ]
        return "".join(node.data for t in text_elements for node in t.childNodes)

    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
        ]

    def parse_cell(cell: minidom.Element) -> str | float:
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return (
            get_text(cell, "t")
            if cell.getAttribute("t")
            else float(get_text(cell, "v"))
        )

    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): {
                re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
                for cell in row.childNodes
            }
            for row in find_elements(targets[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
