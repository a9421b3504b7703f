"""Write single-sheet, text-only XLSX workbooks. Runs inside a task, on one file at a time."""

import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

from spanbook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The namespaces, content types and parts that ECMA-376 requires of a workbook.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{}}" Target="{{}}"/></Relationships>'
)
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
}
# Matches characters that are illegal in XML, and underscores that would start an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)


def build_text_workbook(rows: Iterable[Sequence[str | None]]) -> bytes:
    """Serialise rows of at most 26 cells to XLSX bytes. Cells that are None are omitted."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for part_name, part_xml in _FIXED_PARTS.items():
            package.writestr(part_name, part_xml)
        with io.TextIOWrapper(
            package.open(_SHEET_PATH, "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
            sheet.writelines(
                _row_xml(row_num, row) for row_num, row in enumerate(rows, start=1)
            )
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()


def _row_xml(row_num: int, values: Sequence[str | None]) -> str:
    cells = "".join(
        f'<c r="{ascii_uppercase[column_index]}{row_num}" t="inlineStr">'
        f'<is><t xml:space="preserve">{_escape_text(text)}</t></is></c>'
        for column_index, text in enumerate(values)
        if text is not None
    )
    return f'<row r="{row_num}">{cells}</row>'


def _escape_text(text: str) -> str:
    sanitised = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    return escape(sanitised, {"\r": "&#13;"})
