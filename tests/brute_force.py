"""Brute-force reference readers for drop folder files, used to verify the Spark jobs."""

import io
import re
import zipfile
from datetime import date, timedelta
from html import unescape

import pyarrow.parquet as pq

from matricula.sources.exports import EXPORTS_BY_FEED, MASTER


def parse_csv(content):
    """Parse CSV bytes cell by cell. Return (encoding, delimiter, rows), or None if malformed."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        if b"\x98" in content:
            return None
        encoding, text = "windows-1251", content.decode("cp1251")
    first_line = next((line for line in re.split("\r?\n", text) if line), "")
    delimiter = sorted(",;\t|", key=lambda candidate: -first_line.count(candidate))[0]

    quoted = r'"((?:[^"]|"")*+)"'
    unquoted = rf'(?!")((?:(?!\r?\n)[^{delimiter}])*+)'
    cell_pattern = re.compile(rf"(?:{quoted}|{unquoted})([{delimiter}]|\r?\n|\Z)")
    rows, cells, offset = [], [], 0
    while offset < len(text) or cells:
        if not (match := cell_pattern.match(text, offset)):
            return None
        cells.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        offset = match.end()
        if match[3] != delimiter:
            if len(cells) > 1 or match[2] != "":
                rows.append(cells)
            cells = []
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    return encoding, delimiter, rows


def parse_simple_workbook(content):
    """Parse XLSX rows with regexes, or return None if the content is not a valid ZIP archive.

    Only supports workbooks as simple as those in the sample season.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]

    def extract_text(xml):
        return unescape(re.sub("<.*?>", "", xml.replace("\r\n", "\n")))

    shared_strings = list(
        map(
            extract_text,
            re.findall("(?s)<si>(.*?)</si>", parts["xl/sharedStrings.xml"]),
        )
    )
    cells = {}
    cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>'
    for letters, row, attrs, xml in re.findall(cell_pattern, parts[f"xl/{sheet_path}"]):
        value = extract_text(xml)
        if 't="s"' in attrs:
            value = shared_strings[int(value)]
        elif 's="1"' in attrs:
            value = f"{date(1899, 12, 30) + timedelta(int(value)):%d.%m.%Y}"
        elif not attrs:
            value = re.sub(r"\.0*$|(\.\d*?[1-9])0+$", r"\1", value)
        cells[int(row), 26 * (len(letters) - 1) + ord(letters[-1]) - 64] = value
    n_rows, n_cols = map(max, zip(*cells))
    return [
        [cells.get((r, c), "") for c in range(1, n_cols + 1)]
        for r in range(1, n_rows + 1)
    ]


def read_files(season_dir):
    """Read the season's drop folder files, oldest first, adding `export` and `lines` to each."""
    files = pq.read_table(f"{season_dir}/drop_files.parquet").to_pylist()
    for file in files:
        name, content = file["file_name"], file["content"]
        exports = EXPORTS_BY_FEED[file["feed"]]
        matching_exports = [
            export
            for export in exports
            if name.lower().startswith(export.file_prefixes)
        ]
        is_routed = (
            matching_exports
            and "/" not in name
            and name.endswith((".csv", ".xlsx", ".xls"))
        )
        file["export"], file["lines"] = matching_exports[0] if is_routed else None, None
        if name.endswith(".xlsx"):
            file["lines"] = parse_simple_workbook(content)
        elif name.endswith(".csv") and parse_csv(content):
            file["encoding"], file["delimiter"], file["lines"] = parse_csv(content)
    return sorted(files, key=lambda file: (file["modified_at"], file["file_id"]))


def get_column_positions(file):
    """Map each export column present in the file to the index of its first matching header."""
    positions = {}
    for index, header in enumerate(file["lines"][0]):
        positions.setdefault(file["export"].column_by_header.get(header), index)
    return {column: index for column, index in positions.items() if column}


def get_loaded_files(files, feed):
    routed_files = [file for file in files if file["feed"] == feed and file["export"]]
    if feed != MASTER:
        return [file for file in routed_files if file["lines"]]
    latest_files = {(file["folder"], file["export"]): file for file in routed_files}
    loaded_ids = set()
    for folder in {file["folder"] for file in routed_files}:
        ordered_files = (
            latest_files.get((folder, export)) for export in EXPORTS_BY_FEED[feed]
        )
        for file in filter(None, ordered_files):
            if not file["lines"]:
                break
            loaded_ids.add(file["file_id"])
    return [file for file in routed_files if file["file_id"] in loaded_ids]


def get_first_records(files, feed):
    """Return (file, record_no, record) for the first record of each key, in arrival order."""
    first_records = {}
    for file in get_loaded_files(files, feed):
        export = file["export"]
        for record_no, cells in enumerate(file["lines"][1:], start=1):
            non_empty = {
                c: cells[n]
                for c, n in get_column_positions(file).items()
                if n < len(cells) and cells[n]
            }
            record = dict.fromkeys(export.columns) | non_empty
            key = tuple(record[column] for column in export.key)
            if None not in key:
                first_records.setdefault((export, key), (file, record_no, record))
    return list(first_records.values())


def expected_staged_records(files, feed, day):
    """Return the output of `get_first_records` in the schema of `fetch.read_staged_records`."""
    rows = []
    for file, record_no, record in get_first_records(files, feed):
        key = [*(record[column] for column in file["export"].key), ""][:2]
        cells = "|".join(cell or "" for cell in record.values())
        lineage = file["file_id"], record_no, file["file_name"]
        rows.append((file["export"].name, *key, *lineage, day, cells))
    return rows
