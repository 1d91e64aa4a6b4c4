"""Tests for workbook decoding. All data is synthetic, and some is deliberately malformed."""

import zipfile

import pytest

from matricula.sources.decoding import UnreadableFileError, decode_file
from tests.support import make_corrupt_workbook, make_text_rows_xml, make_workbook


def get_sheet_rows(sheet):
    return [sheet.header, *(cells for _, cells in sheet.records)]


BROKEN_FILES = {
    "legacy.xls": make_workbook(make_text_rows_xml(["a"])),
    "empty.xlsx": b"",
    "cut off.xlsx": make_workbook(make_text_rows_xml(["a"]))[:-40],
    "bad address.xlsx": make_workbook('<row><c r="ZZZZ1"><v>1</v></c></row>'),
    "damaged deflate.xlsx": make_corrupt_workbook(zipfile.ZIP_DEFLATED),
    "damaged bzip2.xlsx": make_corrupt_workbook(zipfile.ZIP_BZIP2),
    "damaged lzma.xlsx": make_corrupt_workbook(zipfile.ZIP_LZMA),
    "bad xml.xlsx": make_workbook("<row>"),
    "lost string.xlsx": make_workbook('<row><c t="s"><v>3</v></c></row>'),
}


@pytest.mark.parametrize("name", BROKEN_FILES)
def test_rejects_unreadable_file_with_error_message(name):
    with pytest.raises(UnreadableFileError, match=r"\w"):
        get_sheet_rows(decode_file(name, BROKEN_FILES[name]))


SHARED_STRINGS_XML = (
    "<si><t> a </t></si><si><r><t>Ко</t></r><r><t>д</t></r><rPh><t>hint</t></rPh></si>"
)
STYLES_XML = """
<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""

CELL_TEXTS = {
    '<c t="s"><v>0</v></c>': " a ",
    '<c t="s" s="1"><v>1</v></c>': "Код",
    '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>&amp;</t></r></is></c>': "a\r&",
    "<c><v>42.0</v></c>": "42",
    "<c><v>100</v></c>": "100",
    "<c><v>1.5E-7</v></c>": "0.00000015",
    "<c><v>1.2E+21</v></c>": "1200000000000000000000",
    "<c><v>4.4000000000000004</v></c>": "4.4",
    '<c s="1"><v>45841</v></c>': "03.07.2025",
    '<c s="2"><v>45841.378483796296</v></c>': "03.07.2025 9:05:01",
    '<c s="3"><v>45841</v></c>': "45841",
    '<c t="b"><v>1</v></c>': "1",
    "<c><f>1+1</f><v>2</v></c>": "2",
    '<c t="str"><f>A1</f><v>007</v></c>': "007",
}


def test_decodes_workbook_cells_as_strings():
    rows_xml = make_text_rows_xml(["a"]) + f"<row>{''.join(CELL_TEXTS)}</row>"
    sheet = decode_file(
        "a.xlsx", make_workbook(rows_xml, SHARED_STRINGS_XML, STYLES_XML)
    )
    assert get_sheet_rows(sheet) == [["a"], list(CELL_TEXTS.values())]


def test_sparse_sheet_preserves_row_and_column_positions():
    sheet = decode_file(
        "a.xlsx", make_workbook('<row r="4"><c r="A4"/><c r="AB4"><v>1</v></c></row>')
    )
    assert (sheet.header, list(sheet.records)) == ([], [(3, [""] * 27 + ["1"])])


def test_supports_1904_date_system():
    content = make_workbook(
        '<row><c s="1"><v>1</v></c></row>', "", STYLES_XML, '<workbookPr date1904="1"/>'
    )
    assert decode_file("a.xlsx", content).header == ["02.01.1904"]
