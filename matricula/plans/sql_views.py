"""SQL definitions of reporting views, for this library and for clients that only use Spark SQL.

Published views are not materialized: every query reads the table's data files and commit log.
They reflect each load as soon as it completes and never need to be recreated.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matricula.functions.text import quote_identifier
from matricula.plans.star import Dimension, Fact
from matricula.sources.buckets import KEY_HASH, WRITE_NO
from matricula.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class View:
    """A query template with a placeholder, such as ``{contracts}``, for each of its `tables`."""

    name: str
    tables: Mapping[str, Dimension | Fact]
    query: str

    def __call__(self, *rows: DataFrame) -> DataFrame:
        """Apply the query to the given DataFrames, passed in the order of `tables`."""
        return rows[0].sparkSession.sql(
            self.query, **dict(zip(self.tables, rows, strict=True))
        )


def build_view_ddl(
    warehouse: Warehouse, views: Iterable[View], database: str | None = None
) -> list[str]:
    """Return DDL for the views and their source tables, temporary unless `database` is given."""
    view_type, prefix = (
        ("VIEW", f"{quote_identifier(database)}.")
        if database
        else ("TEMPORARY VIEW", "")
    )
    tables, view_queries = {}, {}
    for view in views:
        table_names = {
            alias: prefix + spec.table.replace("/", "_")
            for alias, spec in view.tables.items()
        }
        tables |= dict(zip(table_names.values(), view.tables.values()))
        view_queries[prefix + view.name] = view.query.format(**table_names)
    queries = {
        name: _build_table_query(warehouse, spec) for name, spec in tables.items()
    } | view_queries
    return [
        f"CREATE OR REPLACE {view_type} {name} AS\n    {query}"
        for name, query in queries.items()
    ]


def _build_table_query(warehouse: Warehouse, spec: Dimension | Fact) -> str:
    """Build a query for the latest row per key among the writes in the table's last log entry."""
    table = warehouse.table(spec.table)
    state = table.state()
    path = warehouse.files.qualified(table.path)
    partition_columns = [
        WRITE_NO,
        *([KEY_HASH] if state.buckets else []),
        *state.partition_by,
    ]
    if not warehouse.files.exists(
        f"{path}/rows/{'*/' * len(partition_columns)}*.parquet"
    ):
        # Clients infer the schema from a file, so give an empty table one outside its logged writes.
        placeholder_dir = "/".join(
            [f"{path}/rows", *(f"{column}=0" for column in partition_columns)]
        )
        table.read().drop(*partition_columns).limit(0).write.parquet(
            placeholder_dir, "append"
        )

    column_types = {
        quote_identifier(column.name): column.dataType.simpleString()
        for column in state.columns
    }
    latest_entry_expr = "max(from_json(value, 'entry INT, writes ARRAY<INT>'))"
    return f"""SELECT {", ".join(column_types)} FROM (
        SELECT *, rank() OVER (
            PARTITION BY {", ".join(spec.stored_key)} ORDER BY {WRITE_NO} DESC
        ) AS recency
        FROM (
            SELECT {WRITE_NO}, {", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in column_types.items())}
            FROM parquet.{quote_identifier(f"{path}/rows")}
        )
        WHERE array_contains(
            (SELECT {latest_entry_expr}.writes FROM text.{quote_identifier(f"{path}/log")}), {WRITE_NO}
        )
    ) WHERE recency = 1"""
