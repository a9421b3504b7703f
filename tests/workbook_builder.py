"""Helpers for building small synthetic .xlsx workbooks."""

import io
import zipfile
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMNS = [first + last for first in ("", "A") for last in ascii_uppercase]

# Cell style indices: 0 = default, 1 = built-in date, 2 = custom date, 3 = number with a unit.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/>
</numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_workbook(rows, from_1904=False):
    """Return the bytes of a two-sheet workbook with ``rows`` in its first sheet.

    The first sheet is stored after the second in the archive. Each cell is a string, number,
    date, boolean, None, or a tuple of raw XML attributes and content.
    """
    shared_strings = []
    first_sheet_xml = _build_sheet_xml(rows, shared_strings)
    parts = {
        "_rels/.rels": _links(w=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
            <workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": _links(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("styles", "styles.xml"),
            d=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml([["a note"]], shared_strings),
        "xl/worksheets/sheet2.xml": first_sheet_xml,
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part_xml in parts.items():
            archive.writestr(name, part_xml)
    return buffer.getvalue()


def _links(**targets):
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'


def _build_sheet_xml(rows, shared_strings):
    rows_xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells = [
            '<c r="{}{}" {}>{}</c>'.format(
                column, row_number, *_encode_cell(value, shared_strings)
            )
            for column, value in zip(_COLUMNS, row)
            if value is not None
        ]
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _encode_cell(value, shared_strings):
    match value:
        case tuple():
            return value
        case str():
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return 't="s"', f"<v>{len(shared_strings) - 1}</v>"
        case bool():
            return 't="b"', f"<v>{value:d}</v>"
        case date():
            return 's="1"', f"<v>{(value - date(1899, 12, 30)).days}</v>"
    return "", f"<v>{value}</v>"
