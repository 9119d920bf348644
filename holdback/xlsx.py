"""Minimal ``.xlsx`` reader and writer for handling cell values inside Spark tasks.

Styles, formulas and dates are out of scope. Values are kept as strings and cast in Spark.
"""

import io
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS = 1_048_576

# A cell's text, and whether the file stores it as a number.
Cell = tuple[str, bool]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'

# OOXML escapes characters that XML cannot represent as _xHHHH_.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


class SheetNotFoundError(Exception):
    """Raised when a valid workbook has no sheet with the requested name."""


def read_sheet(
    content: bytes, sheet_name: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each stored row's number and its non-empty cells, keyed by column number."""
    with ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive, sheet_name)
        shared_strings = []
        if strings_part:
            shared_strings = [
                _extract_text(item, ns)
                for item, ns in _iter_elements(archive, strings_part, "si")
            ]
        row_no = 0
        for row, ns in _iter_elements(archive, sheet_part, "row"):
            prev_row_no, row_no = row_no, int(row.get("r", row_no + 1))
            if not prev_row_no < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} cannot follow row {prev_row_no}")
            cells, column = {}, 0
            for element in row.iter(ns + "c"):
                column = _column_number(element.get("r", "")) or column + 1
                if cell := _parse_cell(element, ns, shared_strings):
                    cells[column] = cell
            yield row_no, cells


def _find_parts(archive: ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Return the archive paths of the sheet and of the shared strings table, if there is one."""
    parts_by_id, strings_part = {}, None
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        parts_by_id[rel.get("Id")] = part
        if rel.get("Type").endswith("/sharedStrings"):
            strings_part = part
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        if sheet.get("name") == sheet_name:
            rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
            return parts_by_id[rel_id], strings_part
    raise SheetNotFoundError(sheet_name)


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream a part's elements that match ``tag``, each with its namespace prefix."""
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _parse_cell(
    element: ElementTree.Element, ns: str, shared_strings: Sequence[str]
) -> Cell | None:
    cell_type = element.get("t", "n")
    if cell_type == "inlineStr":
        item = element.find(ns + "is")
        return None if item is None else (_extract_text(item, ns), False)
    value = element.findtext(ns + "v")
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)], False
    if cell_type == "b":
        return ("TRUE" if value == "1" else "FALSE"), False
    return value, cell_type == "n"


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Return the unescaped text of a string item, stored as plain text or as rich text runs."""
    text = item.findtext(ns + "t", "")
    for run in item.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def write_workbook(
    stream: BinaryIO,
    sheets: Iterable[tuple[str, Iterable[Iterable[Cell | tuple[None, bool]]]]],
) -> None:
    """Write ``(name, rows)`` sheets sequentially, holding at most one row in memory."""
    sheet_names = []
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, rows in sheets:
            sheet_names.append(name)
            part = archive.open(f"xl/worksheets/sheet{len(sheet_names)}.xml", "w")
            with io.TextIOWrapper(part, encoding="utf-8", newline="") as xml:
                xml.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'
                )
                xml.writelines(_serialize_rows(rows))
                xml.write("</sheetData></worksheet>")
        for part_name, xml in _build_metadata_parts(sheet_names).items():
            archive.writestr(part_name, _XML_DECLARATION + xml)


def _serialize_rows(
    rows: Iterable[Iterable[Cell | tuple[None, bool]]],
) -> Iterator[str]:
    column_letters = cache(_column_letters)
    for row_no, cells in enumerate(rows, start=1):
        xml = [f'<row r="{row_no}">']
        for column, (text, is_number) in enumerate(cells, start=1):
            if text is None:
                continue
            xml.append(f'<c r="{column_letters(column)}{row_no}"')
            if is_number:
                xml.append(f"><v>{text}</v></c>")
            else:
                escaped = escape(
                    _NEEDS_ESCAPE_PATTERN.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", text
                    )
                )
                xml.append(
                    f' t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'
                )
        yield "".join(xml) + "</row>"


def _build_metadata_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the content types, workbook and relationship parts that declare the sheets."""
    types_xml = sheets_xml = rels_xml = ""
    for number, name in enumerate(sheet_names, start=1):
        part = f"worksheets/sheet{number}.xml"
        types_xml += (
            f'<Override PartName="/xl/{part}"'
            f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        )
        rels_xml += f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml"'
            f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>{types_xml}</Types>'
        ),
        "_rels/.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships"><Relationship Id="rId1"'
            f' Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'
        ),
    }
