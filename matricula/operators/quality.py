"""Data quality checks that report violations of database-style constraints in Parquet tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import (
    sql_literal,
    sql_literal_list,
    quote_identifier,
    strip,
)
from matricula.operators.dedup import union_tables
from matricula.operators.joins import anti_join


class DataQualityError(ValueError):
    """Raised in strict mode when a check finds violations."""


def fail_if_any(violations: DataFrame, description: str) -> None:
    """Raise `DataQualityError` with a sample row unless `violations` is empty."""
    example = violations.first()
    if example is not None:
        raise DataQualityError(
            f"Found {violations.count()} {description}, such as {example.asDict()}"
        )


def find_key_violations(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return primary key violations as (rule, key_cells, row_count, variants).

    There is a 'repeated_key' row for each duplicated non-null key, and one 'null_key' row for all
    keys that contain a null. `variants` counts the distinct key and `value_columns` combinations.
    """
    key_not_null = " AND ".join(
        f"{quote_identifier(column)} IS NOT NULL" for column in key
    )
    key_strings = ", ".join(f"string({quote_identifier(column)})" for column in key)
    variants = df.groupBy(*dict.fromkeys([*key, *value_columns])).agg(
        F.count("*").alias("_copies")
    )
    return (
        variants.groupBy(
            F.expr(f"if({key_not_null}, array({key_strings}), NULL) AS key_cells")
        )
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variants"))
        .filter("key_cells IS NULL OR row_count > 1")
        .selectExpr("if(key_cells IS NULL, 'null_key', 'repeated_key') AS rule", "*")
    )


def orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null `foreign_key` matches no parent key."""
    parent_keys = parents.select(F.col(parent_key).alias(foreign_key)).distinct()
    return anti_join(
        children.filter(F.isnotnull(foreign_key)), parent_keys, [foreign_key]
    )


def row_counts(
    spark: SparkSession, tables: Mapping[tuple[str, ...], DataFrame | None]
) -> DataFrame:
    """Return each table's labels and row count from a single aggregation. None counts as empty."""

    def to_struct_sql(labels: tuple[str, ...]) -> str:
        return f"struct({sql_literal_list(labels)})"

    zero_counts = spark.sql(
        f"SELECT explode(array({', '.join(map(to_struct_sql, tables))})) AS label, 0 AS n"
    )
    labelled_dfs = [
        df.selectExpr(f"{to_struct_sql(labels)} AS label", "1 AS n")
        for labels, df in tables.items()
        if df is not None
    ]
    return (
        union_tables([zero_counts, *labelled_dfs])
        .groupBy("label")
        .agg(F.sum("n").alias("n"))
        .select("label.*", "n")
    )


def compute_named_counts(df: DataFrame, count_exprs: Mapping[str, str]) -> DataFrame:
    """Compute several SQL aggregates in one scan and return them as (check_name, value) rows."""
    wide_df = df.selectExpr(
        *(f"{expr} AS {quote_identifier(name)}" for name, expr in count_exprs.items())
    )
    return wide_df.unpivot([], list(count_exprs), "check_name", "value")


def profile_parse_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Report parse failures per column of `parsers`: (column_name, filled, unreadable, commonest).

    Values that parse are pre-aggregated into a single count per column before the shuffle.
    """
    columns_by_expr: dict[str, list[str]] = {}
    for column, parser in parsers.items():
        columns_by_expr.setdefault(parser("cell"), []).append(column)
    when_clauses = " ".join(
        f"WHEN column_name IN ({sql_literal_list(columns)}) THEN ({parse_expr}) IS NULL"
        for parse_expr, columns in columns_by_expr.items()
    )
    stack_args = ", ".join(
        f"{sql_literal(column)}, {quote_identifier(column)}" for column in parsers
    )
    value_counts = (
        df.selectExpr(f"stack({len(parsers)}, {stack_args}) AS (column_name, cell)")
        .filter(f"{strip('cell')} != ''")
        .groupBy(
            "column_name", F.expr(f"if(CASE {when_clauses} END, cell, NULL) AS lost")
        )
        .agg(F.count("*").alias("cells"))
    )
    zero_counts = df.sparkSession.sql(
        f"SELECT explode(array({sql_literal_list(parsers)})), string(NULL), bigint(0)"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(cells) AS filled"),
            F.expr("sum(if(lost IS NULL, 0, cells)) AS unreadable"),
            F.expr(
                "min(if(lost IS NULL, NULL, struct(-cells, lost))).lost AS commonest"
            ),
        )
    )
