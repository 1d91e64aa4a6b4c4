"""Read and write comma-separated UTF-8 files with a known schema using Spark's CSV source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matricula.functions.text import quote_identifier
from matricula.sources.exports import Export

# RFC 4180, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files, one per partition, each with a header line."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with headers, as strings unless `column_types` declares every column's type.

    A header that differs from the schema fails the read instead of being mapped by position.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    if column_types:
        reader = reader.schema(
            ", ".join(
                f"{quote_identifier(h)} {dtype}" for h, dtype in column_types.items()
            )
        )
    return reader.csv(path)


def read_fixed_export(
    spark: SparkSession,
    path: str,
    export: Export,
    leading_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an export from a fixed path and rename its source headers to column names.

    Export columns are strings, and null if missing or empty. `leading_columns` declares the names
    and types of extra columns to select before them; all other columns are dropped.
    """
    leading_columns = dict(leading_columns or {})
    headers = read_csv(spark, path).columns
    df = read_csv(
        spark,
        path,
        {header: leading_columns.get(header, "string") for header in headers},
    )
    header_by_column = {
        export.column_by_header.get(header): quote_identifier(header)
        for header in reversed(headers)
    }
    conformed = df.selectExpr(
        *map(quote_identifier, leading_columns),
        *(
            f"nullif({header_by_column.get(c, 'string(NULL)')}, '') AS {quote_identifier(c)}"
            for c in export.columns
        ),
    )
    if export.has_spacer_lines:
        return conformed.dropna(how="all", subset=export.columns)
    return conformed
