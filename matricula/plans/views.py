"""The twelve reporting views, available to any session with the warehouse location.

Views are queries over the stored dimensions and facts. They are not materialized, so they add no
cost to a load and always reflect the latest committed writes.
"""

from pyspark.sql import DataFrame

from matricula.plans.feeds import FEEDS
from matricula.sources.plain_csv import write_csv
from matricula.sources.warehouse import Warehouse

FILE_FORMATS = ("parquet", "csv")


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the views of every loaded feed for use in ``spark.sql`` and return them by name."""
    views = {}
    for feed in FEEDS.values():
        if all(warehouse.table(fact.table).exists() for fact in feed.facts):
            views |= feed.views(warehouse)
    warehouse.publish(views)
    return views


def export_view(
    warehouse: Warehouse, name: str, output_dir: str, file_format: str = "parquet"
) -> None:
    """Write all rows and columns of a view to a new directory."""
    views = register_views(warehouse)
    if name not in views:
        raise ValueError(
            f"Unknown view {name!r}; choose from {', '.join(views) or 'none'}"
        )
    export_rows(views[name], output_dir, file_format)


def export_rows(df: DataFrame, output_dir: str, file_format: str = "parquet") -> None:
    """Write a DataFrame to a new directory in parallel, using one of `FILE_FORMATS`."""
    if file_format == "csv":
        write_csv(df, output_dir)
    else:
        df.write.save(output_dir, file_format)
