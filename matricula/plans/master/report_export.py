"""CSV export of the daily master report, with the printed form's column numbers as headers."""

from datetime import date
from itertools import count, takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matricula.filesystem import FileSystem
from matricula.functions.numbers import parse_whitespace_decimal
from matricula.functions.text import sql_literal, quote_identifier, regex_replace
from matricula.plans.master.report import read_snapshot
from matricula.sources.plain_csv import read_csv, write_csv
from matricula.sources.warehouse import Warehouse

# Maps each column number on the printed form to its name and type. The form skips 10 and 13.
FORM_COLUMNS = {
    "1": ("row_no", "int"),
    "2": ("label", "string"),
    "3": ("plan_seats", "bigint"),
    "4": ("criterion", "int"),
    "5": ("signed", "bigint"),
    "6": ("signed_prev", "bigint"),
    "7": ("signed_delta", "bigint"),
    "8": ("paid", "bigint"),
    "9": ("revenue", "decimal(38, 4)"),
    "11": ("with_loan", "bigint"),
    "12": ("with_maternity_capital", "bigint"),
    "14": ("with_discount", "bigint"),
}

# Print styles and the case-sensitive label substrings that select them. The default is 'detail'.
ROW_CLASSES = {
    "top": ("Очное обучение", "Очно-заочное", "ИТОГО"),
    "direction": ("Направление подготовки",),
}


def build_export_path(folder: str, day: date, version: int = 1) -> str:
    """Return the export path for `day`. Versions after the first get a numeric suffix."""
    return f"{folder}/master_report_{day}{f'_{version}' if version > 1 else ''}.csv"


def find_latest_export(spark: SparkSession, folder: str, day: date) -> str | None:
    """Return the path of the latest export for `day`, or None if there is none."""
    candidate_paths = (build_export_path(folder, day, version) for version in count(1))
    return [None, *takewhile(FileSystem(spark, folder).exists, candidate_paths)][-1]


def export_report(warehouse: Warehouse, day: date, folder: str) -> str | None:
    """Write the stored report for `day` to a single CSV file in `folder` and return its path.

    Empty reports are skipped. Re-exporting a day adds a numbered file instead of overwriting.
    """
    snapshot = read_snapshot(warehouse, day)
    if snapshot.isEmpty():
        return None
    when_clauses = " ".join(
        f"WHEN contains(label, {sql_literal(phrase)}) THEN '{row_class}'"
        for row_class, phrases in ROW_CLASSES.items()
        for phrase in phrases
    )
    # A single partition yields one file, and is safe because a report never exceeds its outline.
    export_df = (
        snapshot.coalesce(1)
        .sortWithinPartitions("row_no")
        .selectExpr(
            *(
                f"{name} AS {quote_identifier(number)}"
                for number, (name, _) in FORM_COLUMNS.items()
            ),
            f"CASE {when_clauses} ELSE 'detail' END AS row_class",
        )
    )

    fs = FileSystem(warehouse.spark, folder)
    temp_dir = f"{folder}/_draft-{uuid4().hex}"
    fs.make_temporary_folder(temp_dir)
    write_csv(export_df, f"{temp_dir}/form")
    candidate_paths = (build_export_path(folder, day, version) for version in count(1))
    path = next(candidate for candidate in candidate_paths if not fs.exists(candidate))
    fs.hand_over(fs.glob(f"{temp_dir}/form/part-*.csv")[0], path)
    return path


def read_report_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report in row order, restoring the report's column names.

    Tolerates spreadsheet formatting: thousands separators in numbers and non-digit characters in
    row numbers, such as '12.'. Rows without a row number sort last.
    """
    raw_df = read_csv(
        spark, path, dict.fromkeys([*FORM_COLUMNS, "row_class"], "string")
    )
    parsers = {
        "row_no": lambda expr: regex_replace(expr, "[^0-9]"),
        "label": lambda expr: expr,
    }

    def build_cast_expr(number: str, name: str, data_type: str) -> str:
        parser = parsers.get(name, lambda expr: parse_whitespace_decimal(expr, 38, 4))
        return f"try_cast({parser(quote_identifier(number))} AS {data_type}) AS {name}"

    cast_exprs = [
        build_cast_expr(number, *column_spec)
        for number, column_spec in FORM_COLUMNS.items()
    ]
    typed_df = raw_df.selectExpr(*cast_exprs, "row_class")
    return typed_df.orderBy(typed_df["row_no"].asc_nulls_last())
