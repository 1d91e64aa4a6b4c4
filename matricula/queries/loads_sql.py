"""DuckDB SQL for the end-to-end load queries, over views named after the exports."""

from matricula.queries import bachelor_sql, master_sql
from matricula.queries.common_sql import (
    NATURAL_KEYS,
    after,
    cells,
    all_not_null,
    qualify_first_row,
    filter_loads_through,
    union_all,
    scd2_versions_sql,
)

_MID_SEASON = "2025-07-15"
_SEASON_END = "2025-08-05"

_BACHELOR_TYPED_SQL_BUILDERS = {
    "bak_applications": bachelor_sql.typed_applications_sql,
    "bak_scores": bachelor_sql.typed_scores_sql,
    "bak_contracts": bachelor_sql.typed_contracts_sql,
    "bak_criteria": bachelor_sql.typed_criteria_sql,
}
_TYPED_KEYS = NATURAL_KEYS | {"bak_applications": ["app_id"], "mag_contracts": ["code"]}


def _typed_table_sql(export: str, load_filter) -> str:
    source = load_filter(export, _MID_SEASON)
    if export in _BACHELOR_TYPED_SQL_BUILDERS:
        return _BACHELOR_TYPED_SQL_BUILDERS[export](source)
    return master_sql.typed_table_sql(export, source)


def _upserted_table_sql(export: str) -> str:
    """Return SQL for a typed table after upserting the season's second half into the first."""
    both_halves = union_all(
        [
            _typed_table_sql(export, filter_loads_through),
            _typed_table_sql(export, after),
        ]
    )
    return f"FROM ({both_halves}) {qualify_first_row(', '.join(_TYPED_KEYS[export]), 'load_date DESC')}"


def _row_counts_sql(feed: str, tables: dict[str, str]) -> str:
    staging_tables = {
        export.replace(
            feed, "stg"
        ): f"(SELECT DISTINCT {', '.join(key)} FROM {export}) "
        f"WHERE {all_not_null(key)}"
        for export, key in NATURAL_KEYS.items()
        if export.startswith(feed)
    }
    return union_all(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {source}"
        for name, source in (staging_tables | tables).items()
    )


BACHELOR_LOAD = bachelor_sql.LAYER_CTES + _row_counts_sql(
    "bak",
    {
        "ods_applications": "applications",
        "ods_scores": "scores",
        "ods_contracts": "contracts",
        "ods_criteria": f"({bachelor_sql.TYPED_CRITERIA})",
        "dim_applicants": "applicants",
        "dim_programs": "programs",
        "dim_criteria": f"({bachelor_sql.TYPED_CRITERIA}) SEMI JOIN programs "
        "ON program = program_name",
        "fact_applications": "fact_applications",
        "fact_scores": "fact_scores",
        "fact_contracts": "fact_contracts",
        "enriched_students": f"({bachelor_sql.STUDENTS})",
    },
)

MASTER_LOAD = master_sql.LAYERS + _row_counts_sql(
    "mag",
    {
        "ods_contracts": "contracts",
        "ods_schedules": "schedules",
        "ods_payments": "payments",
        "ods_criteria": "criteria",
        "ods_plan": "plan",
        "dim_applicants": "applicants",
        "dim_programs": "programs",
        "dim_criteria": "dim_criteria",
        "dim_plans": "plans",
        "fact_contracts": f"contracts WHERE {all_not_null(['applicant_code', 'specialization'])}",
        "fact_schedules": "schedules SEMI JOIN applicants USING (applicant_code)",
        "fact_payments": "payments SEMI JOIN applicants USING (applicant_code)",
        "daily_report": f"({master_sql.REPORT_OUTLINE_SECTIONS}) WHERE row_no IS NOT NULL",
    },
)

_BACHELOR_SOURCE_ROWS = union_all(
    f"""SELECT '{entity}' AS entity, {key} AS row_key,
               code_applicant, program, specialization, city,
               [{", ".join(f"{column}::VARCHAR" for column in tracked_columns)}] AS state
        FROM fact_{entity}"""
    for entity, key, tracked_columns in [
        ("applications", "app_id", ["sspvo_status", "priority"]),
        ("scores", "nomer", bachelor_sql.TRACKED_RANKS),
        ("contracts", "dogovor", ["payment_status", "total"]),
    ]
)


def _two_run_history_sql(first: str, second: str) -> str:
    source_rows = f"""SELECT *, DATE '{_MID_SEASON}' AS load_date FROM ({first})
                 UNION ALL SELECT *, DATE '{_SEASON_END}' FROM ({second})"""
    history = scd2_versions_sql(source_rows, "entity, row_key", ["state"])
    return f"SELECT * EXCLUDE (state, load_date) FROM ({history})"


BACHELOR_LOAD_WITH_RESTART = _two_run_history_sql(
    bachelor_sql.build_mid_season_ctes(filter_loads_through) + _BACHELOR_SOURCE_ROWS,
    bachelor_sql.build_layer_ctes(
        _upserted_table_sql("bak_applications"),
        _upserted_table_sql("bak_scores"),
        _upserted_table_sql("bak_contracts"),
    )
    + _BACHELOR_SOURCE_ROWS,
)


def _master_source_rows_sql(build_table_sql) -> str:
    is_known_applicant = f"""applicant_code IN (SELECT applicant_code FROM ({_typed_table_sql("mag_contracts", filter_loads_through)})
                                   UNION SELECT applicant_code FROM ({build_table_sql("mag_contracts")}))"""
    return union_all(
        f"""SELECT '{entity}' AS entity, {key}::VARCHAR AS row_key, applicant_code,
                   [{", ".join(f"{column}::VARCHAR" for column in tracked_columns)}] AS state
            FROM ({build_table_sql(f"mag_{entity}")}) WHERE {is_known_applicant} AND {condition}"""
        for entity, key, tracked_columns, condition in [
            (
                "contracts",
                "code",
                master_sql.CONTRACT_TRACKED_COLUMNS,
                "specialization IS NOT NULL",
            ),
            ("schedules", "schedule_code", master_sql.SCHEDULE_TRACKED_COLUMNS, "true"),
            ("payments", "payment_id", ["payment_amount"], "true"),
        ]
    )


MASTER_LOAD_WITH_RESTART = _two_run_history_sql(
    _master_source_rows_sql(
        lambda export: _typed_table_sql(export, filter_loads_through)
    ),
    _master_source_rows_sql(_upserted_table_sql),
)

DRY_RUN = union_all(f"""
    WITH stored AS ({_typed_table_sql(export, filter_loads_through)}), batch AS ({_typed_table_sql(export, after)})
    SELECT * EXCLUDE (rows_before), typed - would_insert AS would_overwrite,
           rows_before + would_insert AS rows_after
    FROM (
        SELECT '{export}' AS table_name,
               (SELECT count(*) FROM {after(export, _MID_SEASON)}) AS offered,
               (SELECT count(*) FROM batch) AS typed,
               (SELECT count(*) FROM batch ANTI JOIN stored USING ({", ".join(key)}))
                   AS would_insert,
               (SELECT count(*) FROM stored) AS rows_before
    )""" for export, key in _TYPED_KEYS.items())

STAGING_LOG = union_all(f"""
    SELECT '{export}' AS table_name, load_date, count(*) AS offered,
           count(*) FILTER (NOT keyed) AS rejected,
           count(*) FILTER (keyed AND place = 1) AS inserted,
           count(*) FILTER (keyed AND place > 1) AS ignored,
           (sum(inserted) OVER (ORDER BY load_date))::BIGINT AS rows_after
    FROM (
        SELECT load_date, {all_not_null(key)} AS keyed,
               row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY load_date) AS place
        FROM {export}
    ) GROUP BY load_date""" for export, key in NATURAL_KEYS.items())

_NIGHTS = ("2025-08-01", "2025-08-04", _SEASON_END)
_NIGHT_INDEX_EXPR = (
    f"(load_date > DATE '{_NIGHTS[0]}')::INT + (load_date > DATE '{_NIGHTS[1]}')::INT"
)


def _typed_as_of_night_sql(night: int, export: str) -> str:
    """Return SQL for a typed table as of a nightly run, with each run's batch typed separately."""
    runs = union_all(
        _typed_table_sql(
            export,
            lambda table, _, run=run: f"(FROM {table} WHERE {_NIGHT_INDEX_EXPR} = {run})",
        )
        for run in range(night + 1)
    )
    return f"FROM ({runs}) {qualify_first_row(', '.join(_TYPED_KEYS[export]), 'load_date DESC')}"


def _snapshot_sql(
    table: str,
    source: str,
    key: str,
    logged_columns: str,
    tracked_columns: str | None = None,
) -> str:
    """Return SQL for a full-rebuild snapshot: each row's key, logged values and tracked state."""

    def to_varchar_list(columns: str) -> str:
        return f"[{', '.join(f'{column}::VARCHAR' for column in columns.split())}]"

    return f"""SELECT '{table}' AS table_name, {to_varchar_list(key)} AS key, {cells(logged_columns)} AS cells,
        {to_varchar_list(tracked_columns or logged_columns)} AS state, {logged_columns.split()[0]}::VARCHAR AS owner FROM {source}"""


def _fact_snapshot_sql(
    table: str,
    source: str,
    key: str,
    dimension_columns: str,
    tracked_columns: list[str],
) -> str:
    return _snapshot_sql(
        table,
        source,
        key,
        " ".join([dimension_columns, *sorted(tracked_columns)]),
        " ".join(tracked_columns),
    )


def _change_log_sql(build_snapshot_sql, row_filter: str = "true") -> str:
    snapshots = union_all(
        f"SELECT *, DATE '{day}' AS load_date FROM ({build_snapshot_sql(night)})"
        for night, day in enumerate(_NIGHTS)
    )
    return f"""
    WITH nights AS MATERIALIZED ({snapshots})
    SELECT load_date AS night, table_name, key[1] AS row_key,
           CASE WHEN lag(cells) OVER kept IS NULL THEN 'insert'
                WHEN table_name LIKE 'dim%' THEN 'update' ELSE 'version' END AS action,
           lag(cells) OVER kept AS old_cells, cells AS new_cells
    FROM ({scd2_versions_sql(f"FROM nights AS o WHERE {row_filter}", "table_name, key", ["state"])})
    WINDOW kept AS (PARTITION BY table_name, key ORDER BY load_date)
    QUALIFY load_date > DATE '{_NIGHTS[0]}'"""


def _bachelor_snapshot_sql(night: int) -> str:
    tables = (
        _typed_as_of_night_sql(night, f"bak_{name}")
        for name in ("applications", "scores", "contracts")
    )
    facts = [
        ("fact_applications", "app_id", ["sspvo_status", "priority"]),
        ("fact_scores", "nomer", bachelor_sql.TRACKED_RANKS),
        ("fact_contracts", "dogovor", ["payment_status", "total"]),
    ]
    snapshots = [
        _snapshot_sql(
            "dim_applicants", "applicants", "code_applicant", "full_name city uniq_code"
        ),
        _snapshot_sql(
            "dim_programs",
            "programs",
            "program specialization city",
            "specialization city",
        ),
        *(
            _fact_snapshot_sql(t, t, key, "code_applicant program", tracked_columns)
            for t, key, tracked_columns in facts
        ),
    ]
    return bachelor_sql.build_layer_ctes(*tables) + union_all(snapshots)


def _master_snapshot_sql(night: int) -> str:
    contracts = "contracts WHERE specialization IS NOT NULL"
    facts = [
        ("fact_contracts", contracts, "code", master_sql.CONTRACT_TRACKED_COLUMNS),
        (
            "fact_schedules",
            "schedules",
            "schedule_code",
            master_sql.SCHEDULE_TRACKED_COLUMNS,
        ),
        ("fact_payments", "payments", "payment_id", ["payment_amount"]),
    ]
    snapshots = [
        _snapshot_sql(
            "dim_applicants", "applicants", "applicant_code", "full_name email"
        ),
        _snapshot_sql(
            "dim_programs", "programs", "program_name", "specialization faculty"
        ),
        _snapshot_sql(
            "dim_criteria", "dim_criteria", "program_name criteria_id", "criteria_id"
        ),
        _snapshot_sql(
            "dim_plans", "plans", "program_name", "budget_seats contract_seats"
        ),
        *(
            _fact_snapshot_sql(*fact, "applicant_code", tracked_columns)
            for *fact, tracked_columns in facts
        ),
    ]
    return master_sql.build_dimension_ctes(
        lambda name: _typed_as_of_night_sql(night, name)
    ) + union_all(snapshots)


BACHELOR_NIGHTLY_CHANGES = _change_log_sql(_bachelor_snapshot_sql)

MASTER_NIGHTLY_CHANGES = _change_log_sql(
    _master_snapshot_sql,
    """table_name LIKE 'dim%' OR EXISTS (
        FROM nights AS a
        WHERE a.table_name = 'dim_applicants' AND a.key[1] = o.owner AND a.load_date <= o.load_date
    )""",
)
