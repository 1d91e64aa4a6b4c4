"""Entry points for all jobs and reports, each of the form ``query(spark, data_dir) -> DataFrame``.

`data_dir` contains a season's landed exports as ``<export name>.parquet``, the report outline as
``report_outline.parquet`` and the packed drop folders as ``drop_files.parquet``. Queries that
persist tables use a temporary warehouse and return the written data.

Each module has a companion ``*_sql`` module with a DuckDB SQL reference implementation that is
independent of the Spark code. The tests compare their results.
"""
