"""DuckDB SQL for the file and table queries. Omits byte decoding, which DuckDB cannot express."""

from matricula.queries.common_sql import cells, union_all
from matricula.queries.master_sql import TYPED_PAYMENTS, typed_table_sql

MANIFEST = r"""
WITH routed AS (
    SELECT file_id, feed, folder, file_name, modified_at,
           CASE WHEN NOT regexp_full_match(file_name, '[^/]*\.(csv|xlsx?)') THEN NULL
                WHEN regexp_matches(name, '^bak:(заявлени|application)') THEN 'bak_applications'
                WHEN regexp_matches(name, '^bak:(балл|ball)') THEN 'bak_scores'
                WHEN regexp_matches(name, '^bak:(договор|dogovor)') THEN 'bak_contracts'
                WHEN regexp_matches(name, '^bak:(критери|kriterii)') THEN 'bak_criteria'
                WHEN regexp_matches(name, '^mag:(договор|dogovor)') THEN 'mag_contracts'
                WHEN regexp_matches(name, '^mag:(граф|grafic)') THEN 'mag_schedules'
                WHEN regexp_matches(name, '^mag:(квитанц|kvitanc)') THEN 'mag_payments'
                WHEN regexp_matches(name, '^mag:(крит|crit)') THEN 'mag_criteria'
                WHEN regexp_matches(name, '^mag:(план|plan)') THEN 'mag_plan' END AS entity
    FROM (SELECT *, feed || ':' || lower(file_name) AS name FROM drop_files)
)
SELECT * EXCLUDE (modified_at),
       if(entity IS NULL, NULL, row_number() OVER w)::INTEGER AS file_no,
       entity IS NOT NULL AND (feed = 'bak' OR lead(file_id) OVER w IS NULL) AS selected
FROM routed WINDOW w AS (PARTITION BY folder, entity ORDER BY modified_at, file_id)"""

BULK_APPEND = """
SELECT if(load_date <= DATE '2025-07-15', 1, 2) AS batch, row_id, load_date, source_file,
       payment_id, applicant_code, payment_amount, payment_name, payment_comments
FROM mag_payments"""

DATABASE_PUBLISH = f"""
SELECT payment_id, deletion_mark, payment_amount, contract_code, applicant_code, applicant_name,
       payment_date, comments
FROM ({TYPED_PAYMENTS})"""

_EXTRACT_COLUMNS = {
    "contracts": """code has_files is_active contract_code applicant_code payment_status
        applicant_name contract_date source city specialization faculty program_name application_id
        discount_percent semester_cost total_sum email""",
    "schedules": """schedule_code owner applicant_code discount_value payment_status
        discount_percent""",
    "payments": """payment_id contract_code payment_date payment_amount applicant_code payment_name
        has_security_payment""",
    "criteria": "program_name criteria_id",
    "plan": "program_name budget_seats contract_seats",
}

DATABASE_EXTRACTS = union_all(
    f"""SELECT '{entity}' AS entity,
               row_number() OVER (ORDER BY {", ".join(columns.split()[:2])}) AS row_no,
               {cells(columns)} AS cells
        FROM ({typed_table_sql(f"mag_{entity}")})"""
    for entity, columns in _EXTRACT_COLUMNS.items()
)
