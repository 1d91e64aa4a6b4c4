"""SQL expression builders for parsing and cleaning individual values.

Each builder takes a Spark SQL expression, usually a column name, and returns another. The results
can be nested, run in generated JVM code, and work with ``selectExpr``, ``F.expr`` and ``spark.sql``.
None of them raises on invalid input, with or without ANSI mode: unparseable values become null.

Expressions are strings rather than Column objects because every Column operation is a call into the
JVM. With Columns, building the plan for one wide table takes longer than running a small load.
"""
