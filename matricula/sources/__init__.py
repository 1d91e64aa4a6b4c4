"""Data sources and sinks: export schemas, drop folders, warehouse tables and databases."""
