"""DuckDB SQL versions of the data quality queries, run against views named after the exports."""

from functools import partial

from matricula.queries import bachelor_sql, master_sql
from matricula.queries import common_sql as cells
from matricula.queries.common_sql import NATURAL_KEYS, all_not_null, union_all

KEY_VIOLATIONS = union_all(
    f"""
    SELECT '{export}' AS table_name, if(keyed, 'repeated_key', 'null_key') AS rule,
           if(keyed, {key[0]}, NULL) AS row_key,
           if(keyed, {key[1] if key[1:] else "NULL::VARCHAR"}, NULL) AS row_key2,
           count(*) AS row_count, count(DISTINCT content) AS variants
    FROM (
        SELECT *, {all_not_null(key)} AS keyed,
               [*COLUMNS(* EXCLUDE (row_id, load_date, source_file))] AS content
        FROM {export}
    ) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1 OR NOT bool_and(keyed)"""
    for export, key in NATURAL_KEYS.items()
)

ORPHAN_REFERENCES = master_sql.LAYERS + union_all(
    f"""SELECT '{rule}' AS rule, {child_key}::VARCHAR AS row_key, {fk_column} AS missing_value
        FROM {child} AS child WHERE {fk_column} IS NOT NULL
        AND NOT EXISTS (FROM {parent} AS parent WHERE parent.{parent_key} = child.{fk_column})"""
    for rule, (child, child_key, fk_column), (parent, parent_key) in [
        (
            "schedule_applicant",
            ("schedules", "schedule_code", "applicant_code"),
            ("applicants", "applicant_code"),
        ),
        (
            "payment_applicant",
            ("payments", "payment_id", "applicant_code"),
            ("applicants", "applicant_code"),
        ),
        (
            "payment_contract",
            ("payments", "payment_id", "contract_code"),
            ("contracts", "code"),
        ),
        (
            "contract_application",
            (f"({bachelor_sql.TYPED_CONTRACTS})", "dogovor", "id_application"),
            (f"({bachelor_sql.TYPED_APPLICATIONS})", "app_id"),
        ),
    ]
)

LAYER_COUNTS = f"""{master_sql.LAYERS}
SELECT 'stg_contracts' AS check_name, count(DISTINCT contract_code) AS value FROM mag_contracts
UNION ALL SELECT 'stg_schedules', count(DISTINCT schedule_code) FROM mag_schedules
UNION ALL SELECT 'stg_payments', count(DISTINCT payment_id) FROM mag_payments
UNION ALL SELECT 'ods_contracts', count(*) FROM contracts
UNION ALL SELECT 'ods_with_applicant', count(applicant_code) FROM contracts
UNION ALL SELECT 'ods_with_date', count(contract_date) FROM contracts
UNION ALL SELECT 'ods_distinct_applicants', count(DISTINCT applicant_code) FROM contracts
UNION ALL SELECT 'dim_applicants', count(*) FROM applicants
UNION ALL SELECT 'dim_programs', count(*) FROM programs
UNION ALL SELECT 'open_versions', count(*) FROM contract_versions WHERE is_current
UNION ALL SELECT 'closed_versions', count(*) FROM contract_versions WHERE NOT is_current"""

_parse_rank = partial(cells.parse_bachelor_decimal, kind="DECIMAL(10, 4)")

_COLUMN_PARSERS = {
    "bak_applications": {"priority": cells.parse_exact_int},
    "bak_scores": {
        "priority score_without_vi": cells.parse_exact_int,
        "all_vi_passed": cells.parse_bachelor_flag,
        " ".join(f"rank{n}" for n in range(1, 14)): _parse_rank,
    },
    "bak_contracts": {
        "contract_date": cells.parse_iso_or_day_first_date,
        "priority ege individual_achievements": cells.parse_exact_int,
        "total": partial(cells.parse_bachelor_decimal, kind="DECIMAL(14, 2)"),
    },
    "mag_contracts": {
        "has_files has_errors": cells.parse_master_flag,
        "is_active party_count": cells.parse_truncated_int,
        "contract_date start_date end_date": cells.parse_day_first_date,
        "discount_percent semester_cost total_sum": cells.parse_master_decimal,
    },
    "mag_schedules": {
        "semester_cost discount_value discount_percent": cells.parse_master_decimal
    },
    "mag_payments": {
        "payment_id": cells.parse_payment_number,
        "deletion_mark has_security_payment": cells.parse_master_flag,
        "payment_date_upload payment_date": cells.parse_day_first_date,
        "payment_amount": cells.parse_master_decimal,
    },
}

UNREADABLE_CELLS = union_all(
    f"""
    WITH filled AS (
        SELECT {column} AS cell, ({parser(column)}) IS NULL AS lost FROM {export}
        WHERE {cells.strip_whitespace(column)} <> ''
    )
    SELECT '{export}' AS table_name, '{column}' AS column_name, count(*) AS filled,
           count(*) FILTER (lost) AS unreadable,
           (SELECT cell FROM filled WHERE lost GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1)
               AS commonest
    FROM filled"""
    for export, parsers in _COLUMN_PARSERS.items()
    for columns, parser in parsers.items()
    for column in columns.split()
)

# For each export, an expression that is null when the staged key fails to parse.
_TYPED_KEYS = {
    "bak_applications": cells.normalize_application_number("id"),
    "bak_scores": cells.clean_bachelor_text("nomer"),
    "bak_contracts": cells.clean_bachelor_text("dogovor"),
    "bak_criteria": cells.clean_bachelor_text("scep"),
    "mag_contracts": cells.clean_master_text("contract_code"),
    "mag_schedules": "schedule_code",
    "mag_payments": cells.parse_payment_number("payment_id"),
    "mag_criteria": f"{cells.clean_master_text('program_name')} || {cells.parse_truncated_int('criteria_id')}",
    "mag_plan": cells.clean_master_text("program_name"),
}

_NULL_KEY_ROWS = union_all(
    f"""SELECT '{export.replace("_", "/stg_")}' AS table_name, 'null key' AS reason
        FROM {export} WHERE NOT ({all_not_null(key)})
        UNION ALL
        SELECT '{export.replace("_", "/ods_")}', 'unreadable key'
        FROM (SELECT DISTINCT {", ".join(key)} FROM {export})
        WHERE {all_not_null(key)} AND ({_TYPED_KEYS[export]}) IS NULL"""
    for export, key in NATURAL_KEYS.items()
)
_UNRESOLVED_ROWS = bachelor_sql.LAYER_CTES + union_all(
    f"""SELECT 'bak/fact_{entity}', if(code_applicant IS NULL, 'no applicant', 'no program')
        FROM {entity} WHERE code_applicant IS NULL OR program IS NULL"""
    for entity in ("applications", "scores", "contracts")
)
_INCOMPLETE_ROWS = f"""{master_sql.LAYERS}
    SELECT 'mag/fact_contracts', if(applicant_code IS NULL, 'no applicant', 'no program')
    FROM contracts WHERE applicant_code IS NULL OR specialization IS NULL"""
_ORPHAN_ROWS = master_sql.LAYERS + union_all(
    f"""SELECT 'mag/fact_{entity}', if(applicant_code IS NULL, 'no applicant', 'unknown applicant')
        FROM {entity} ANTI JOIN applicants USING (applicant_code)"""
    for entity in ("schedules", "payments")
)

QUARANTINE_SUMMARY = f"""
SELECT table_name, reason, count(*) AS row_count
FROM ({union_all([_NULL_KEY_ROWS, _UNRESOLVED_ROWS, _INCOMPLETE_ROWS, _ORPHAN_ROWS])})
GROUP BY ALL"""
