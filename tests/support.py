"""Helpers for building small test inputs and comparing results."""

import io
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DAY1 = date(2025, 7, 1)
DAY2 = date(2025, 7, 2)
DAY3 = date(2025, 7, 3)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
PRIVATE_USE = chr(0xE000)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_export_df(spark, export, *rows):
    """Build a raw export DataFrame from dicts in arrival order. `load_date` defaults to `DAY1`."""
    metadata = {"load_date": DAY1, "source_file": "export.csv"}
    records = (
        {"row_id": row_id, **metadata, **dict.fromkeys(export.columns), **row}
        for row_id, row in enumerate(rows)
    )
    return make_df(spark, export.schema, [tuple(row.values()) for row in records])


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset of tuples, rounding floats."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def as_dict(df, key, value):
    return {row[key]: row[value] for row in df.collect()}


def run_sql(season_dir, sql):
    """Run a DuckDB query over a season's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(season_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_equals_sql(df, season_dir, sql):
    columns, expected = run_sql(season_dir, sql)
    assert expected
    assert to_multiset(df.select(*columns)) == to_multiset(expected)


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return get_executed_plan(df)


def get_plan_metrics(df, node_name, metric):
    """Execute `df` and return the value of `metric` for each plan node named `node_name`."""

    def walk_plan(node):
        if node.nodeName() == node_name:
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_file_mtimes(directory):
    """Map every file under `directory`, recursively, to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def temporarily_corrupt(paths):
    """Temporarily overwrite a test's own files with zeros, so any job that reads them fails."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in originals.items():
        path.write_bytes(content)


_SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(
    rows_xml,
    strings_xml="",
    styles_xml="",
    properties_xml="",
    compression=zipfile.ZIP_DEFLATED,
):
    """Build an XLSX file with `rows_xml` in its first sheet, stored after a decoy sheet1.xml."""

    def make_relationships_xml(*relationships):
        entries = "".join(
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        return f"<Relationships>{entries}</Relationships>"

    def make_sheet_xml(sheet_data):
        return f"<worksheet {_SHEET_NS}><sheetData>{sheet_data}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SHEET_NS} xmlns:r="{_RELATIONSHIPS_NS}">{properties_xml}<sheets>'
        '<sheet name="data" sheetId="2" r:id="r1"/><sheet name="notes" sheetId="1" r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": make_sheet_xml(
            make_text_rows_xml(["decoy"], ["decoy"])
        ),
        "xl/worksheets/sheet2.xml": make_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f"<sst {_SHEET_NS}>{strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {_SHEET_NS}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_corrupt_workbook(compression):
    """Build a workbook with deliberately corrupted compressed data in its first ZIP entry."""
    content = bytearray(
        make_workbook(make_text_rows_xml(["dogovor"], ["K1"]), compression=compression)
    )
    content[46:70] = b"\xff" * 24
    return bytes(content)


def make_text_rows_xml(*rows):
    """Build worksheet row XML from inline strings, without cell references."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(v)) for v in row)}</row>"
        for row in rows
    )
