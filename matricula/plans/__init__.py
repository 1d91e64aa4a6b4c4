"""The admissions warehouse: table definitions, transformations and load jobs."""
