"""DuckDB SQL for the master queries, over views named after the exports. Omits surrogate keys."""

from matricula.queries.common_sql import (
    parse_day_first_date,
    qualify_first_row,
    is_total,
    qualify_latest_row,
    parse_master_decimal,
    parse_master_flag,
    match_key,
    similarity_prefilter,
    parse_payment_number,
    extract_application_number,
    shorten_program_name,
    similarity_scores_sql,
    clean_master_text,
    parse_truncated_int,
    scd2_versions_sql,
)


def _apply_to_columns(transform, columns: str) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in columns.split())


CONTRACT_SELECT_LIST = f"""
    {clean_master_text("contract_code")} AS code, {parse_master_flag("has_files")} AS has_files,
    {parse_truncated_int("is_active")} AS is_active,
    {_apply_to_columns(clean_master_text, "contract_code applicant_code payment_status applicant_name")},
    {parse_day_first_date("contract_date")} AS contract_date,
    {_apply_to_columns(clean_master_text, "source city specialization faculty program_name")},
    {extract_application_number("application_text")} AS application_id,
    {_apply_to_columns(clean_master_text, "application_text contract_index")}, {parse_master_flag("has_errors")} AS has_errors,
    {_apply_to_columns(clean_master_text, "submission_type payment_method")}, {parse_truncated_int("party_count")} AS party_count,
    {_apply_to_columns(clean_master_text, "customer_type ip_status")}, {_apply_to_columns(parse_day_first_date, "start_date end_date")},
    {_apply_to_columns(clean_master_text, "comments responsible")}, {_apply_to_columns(parse_master_decimal, "discount_percent")},
    {clean_master_text("link")} AS link, {_apply_to_columns(parse_master_decimal, "semester_cost total_sum")},
    {_apply_to_columns(clean_master_text, "customer_name customer_email email")}"""

SCHEDULE_SELECT_LIST = f"""
    schedule_code, {clean_master_text("owner")} AS owner, {_apply_to_columns(parse_master_decimal, "semester_cost")},
    {_apply_to_columns(clean_master_text, "applicant_name applicant_code discount_text")},
    {_apply_to_columns(parse_master_decimal, "discount_value")}, {_apply_to_columns(clean_master_text, "payment_status reg_number")},
    {_apply_to_columns(parse_master_decimal, "discount_percent")}"""

PAYMENT_SELECT_LIST = f"""
    {parse_payment_number("payment_id")} AS payment_id, {parse_master_flag("deletion_mark")} AS deletion_mark,
    {_apply_to_columns(parse_day_first_date, "payment_date_upload")}, {_apply_to_columns(parse_master_decimal, "payment_amount")},
    {clean_master_text("contract_code_ref")} AS contract_code, {clean_master_text("payment_name")} AS payment_name,
    {clean_master_text("specialization_payment")} AS specialization, {_apply_to_columns(clean_master_text, "applicant_code")},
    {_apply_to_columns(parse_master_flag, "has_security_payment")}, {_apply_to_columns(clean_master_text, "applicant_name")},
    {_apply_to_columns(parse_day_first_date, "payment_date")}, {clean_master_text("payment_comments")} AS comments,
    {clean_master_text("payment_type")} AS payment_type, {clean_master_text("payment_responsible")} AS responsible"""

_PLAN_SELECT_LIST = f"{_apply_to_columns(clean_master_text, 'program_name')}, {_apply_to_columns(parse_truncated_int, 'budget_seats contract_seats')}"
_CRITERIA_SELECT_LIST = f"{_apply_to_columns(clean_master_text, 'program_name')}, {_apply_to_columns(parse_truncated_int, 'criteria_id')}"

# Maps each export to its (select list, raw key, typed key).
_TYPED_TABLE_SPECS = {
    "mag_contracts": (CONTRACT_SELECT_LIST, "contract_code", "code"),
    "mag_schedules": (SCHEDULE_SELECT_LIST, "schedule_code", "schedule_code"),
    "mag_payments": (PAYMENT_SELECT_LIST, "payment_id", "payment_id"),
    "mag_criteria": (
        _CRITERIA_SELECT_LIST,
        "program_name, criteria_id",
        "program_name, criteria_id",
    ),
    "mag_plan": (_PLAN_SELECT_LIST, "program_name", "program_name"),
}


def typed_table_sql(export: str, source: str | None = None, batch: str = "0") -> str:
    """Return SQL for typed rows, deduplicated per batch: first by raw key, then last by typed key."""
    select_list, raw_key, typed_key = _TYPED_TABLE_SPECS[export]
    batched = f"SELECT *, {batch} AS batch FROM {source or export}"
    staged = f"FROM ({batched}) {qualify_first_row(f'batch, {raw_key}')}"
    key_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in typed_key.split(",")
    )
    return f"""FROM (SELECT {select_list}, load_date, row_id, batch FROM ({staged}))
               WHERE {key_not_null} {qualify_latest_row(f"batch, {typed_key}")}"""


CONTRACT_TRACKED_COLUMNS = ["payment_status", "discount_percent", "semester_cost"]
SCHEDULE_TRACKED_COLUMNS = ["discount_value", "payment_status"]

_CONTRACT_SOURCE_ROWS = f"""
    SELECT code AS ods_contract_code, applicant_code,
           {shorten_program_name("specialization")} AS program_name,
           application_id, contract_date, has_files, is_active, payment_status, discount_percent,
           semester_cost, total_sum, load_date
    FROM contract_loads WHERE applicant_code IS NOT NULL AND specialization IS NOT NULL"""

_SCHEDULE_SOURCE_ROWS = f"""
    SELECT schedule_code, applicant_code, owner, discount_value, payment_status, load_date
    FROM ({typed_table_sql("mag_schedules", batch="load_date")})
    SEMI JOIN applicants USING (applicant_code)"""

_PAYMENT_SOURCE_ROWS = f"""
    SELECT payment_id::VARCHAR AS payment_id, applicant_code, contract_code, payment_date,
           payment_amount, payment_name, has_security_payment, load_date
    FROM ({typed_table_sql("mag_payments", batch="load_date")}) SEMI JOIN applicants USING (applicant_code)"""

_DIMENSION_CTES = f"""
applicants AS (
    SELECT applicant_code, applicant_name AS full_name, email FROM contracts
    WHERE applicant_code IS NOT NULL {qualify_first_row("applicant_code", "code DESC")}
),
dim_criteria AS (
    SELECT DISTINCT {shorten_program_name("program_name")} AS program_name, criteria_id FROM criteria AS c
    WHERE NOT {is_total("c.program_name")}
),
plans AS (
    SELECT {shorten_program_name("program_name")} AS program_name, budget_seats, contract_seats FROM plan AS p
    WHERE NOT {is_total("p.program_name")}
    {qualify_first_row(shorten_program_name("p.program_name"), "p.program_name DESC")}
),
programs AS (
    FROM (
        SELECT {shorten_program_name("c.specialization")} AS program_name, c.program_name AS specialization,
               faculty
        FROM contracts AS c WHERE c.specialization IS NOT NULL
        {qualify_first_row(shorten_program_name("c.specialization"), "code")}
    ) FULL JOIN (SELECT program_name FROM dim_criteria UNION SELECT program_name FROM plans)
    USING (program_name)
)"""


def build_dimension_ctes(build_table_sql) -> str:
    """Build CTEs for the typed tables and dimensions, calling `build_table_sql` for each export."""
    entities = ("contracts", "schedules", "payments", "criteria", "plan")
    return f"WITH {''.join(f'{e} AS ({build_table_sql(f"mag_{e}")}), ' for e in entities)}{_DIMENSION_CTES}"


LAYERS = f"""{build_dimension_ctes(typed_table_sql)},
contract_loads AS ({typed_table_sql("mag_contracts", batch="load_date")}),
contract_versions AS ({scd2_versions_sql(_CONTRACT_SOURCE_ROWS, "ods_contract_code", CONTRACT_TRACKED_COLUMNS)}),
schedule_versions AS ({scd2_versions_sql(_SCHEDULE_SOURCE_ROWS, "schedule_code", SCHEDULE_TRACKED_COLUMNS)}),
payment_versions AS ({scd2_versions_sql(_PAYMENT_SOURCE_ROWS, "payment_id", ["payment_amount"])}),
upserted AS (
    SELECT code, applicant_code, specialization, is_active, payment_status, payment_method,
           has_files, has_errors, contract_date, discount_percent, semester_cost, total_sum, email,
           min(load_date) OVER (PARTITION BY code) AS created_on, load_date AS updated_on
    FROM contract_loads {qualify_latest_row("code")}
)"""

TYPED_CONTRACTS = (
    f"SELECT * EXCLUDE (row_id, batch) FROM ({typed_table_sql('mag_contracts')})"
)
TYPED_SCHEDULES = (
    f"SELECT * EXCLUDE (row_id, batch) FROM ({typed_table_sql('mag_schedules')})"
)
TYPED_PAYMENTS = (
    f"SELECT * EXCLUDE (row_id, batch) FROM ({typed_table_sql('mag_payments')})"
)
TYPED_CRITERIA = (
    f"SELECT program_name, criteria_id FROM ({typed_table_sql('mag_criteria')})"
)
TYPED_PLAN = f"SELECT program_name, budget_seats, contract_seats FROM ({typed_table_sql('mag_plan')})"
TYPED_CONTRACT_UPSERT = f"{LAYERS} FROM upserted"

PROGRAM_NAME_FORMS = f"""{LAYERS}
SELECT name, {shorten_program_name("name")} AS short_name, {is_total("name")} AS is_total,
       {match_key("name")} AS match_key
FROM (SELECT specialization AS name FROM contracts
      UNION SELECT program_name FROM criteria UNION SELECT program_name FROM plan)
WHERE name IS NOT NULL"""

DIM_APPLICANTS = f"{LAYERS} FROM applicants"
DIM_PROGRAMS = f"{LAYERS} FROM programs"
DIM_CRITERIA = f"{LAYERS} FROM dim_criteria"
DIM_PLANS = f"{LAYERS} FROM plans"

CONTRACT_VERSIONS = f"{LAYERS} SELECT * EXCLUDE (load_date) FROM contract_versions"
SCHEDULE_VERSIONS = f"{LAYERS} SELECT * EXCLUDE (load_date) FROM schedule_versions"
PAYMENT_VERSIONS = f"{LAYERS} SELECT * EXCLUDE (load_date) FROM payment_versions"

CONTRACT_VIEW = f"""{LAYERS}
SELECT ods_contract_code, application_id, applicant_code, full_name, email, program_name,
       specialization, faculty, payment_status, discount_percent, semester_cost, total_sum,
       has_files, is_active, valid_from, valid_to, is_current, load_date
FROM contract_versions
LEFT JOIN applicants USING (applicant_code) LEFT JOIN programs USING (program_name)
WHERE is_current"""

PAYMENT_VIEW = f"""{LAYERS}
SELECT payment_id, contract_code, p.applicant_code, full_name, program_name, specialization,
       payment_date, payment_amount, payment_name, has_security_payment,
       c.payment_status AS contract_status, c.discount_percent AS contract_discount,
       p.valid_from, p.valid_to, p.is_current, p.load_date
FROM payment_versions AS p LEFT JOIN applicants USING (applicant_code)
LEFT JOIN contract_versions AS c ON c.ods_contract_code = contract_code AND c.is_current
LEFT JOIN programs USING (program_name)
WHERE p.is_current"""

ADMISSION_STATS = f"""{LAYERS}
SELECT program_name, specialization, faculty, payment_status,
       count(DISTINCT applicant_code) AS applicant_count, count(*) AS contract_count,
       coalesce(sum(total_sum), 0) AS total_revenue,
       coalesce(avg(discount_percent), 0) AS avg_discount,
       coalesce(sum(semester_cost), 0) AS total_semester_cost, budget_seats, contract_seats
FROM contract_versions LEFT JOIN programs USING (program_name) LEFT JOIN plans USING (program_name)
WHERE is_current GROUP BY ALL"""

CONTRACT_HISTORY = f"""{LAYERS}
SELECT ods_contract_code, application_id, applicant_code, full_name, program_name, specialization,
       faculty, payment_status, discount_percent, semester_cost, valid_from, valid_to, is_current,
       load_date,
       (rank() OVER (PARTITION BY ods_contract_code ORDER BY valid_from))::INTEGER AS version_num
FROM contract_versions
LEFT JOIN applicants USING (applicant_code) LEFT JOIN programs USING (program_name)"""

SCHEDULE_SUMMARY = f"""{LAYERS}
SELECT schedule_code, owner, s.applicant_code, full_name, payment_status, discount_value,
       count(payment_id) AS payment_count, coalesce(sum(payment_amount), 0) AS total_paid,
       coalesce(max(payment_date), DATE '1900-01-01') AS last_payment_date,
       s.valid_from, s.valid_to, s.is_current
FROM schedule_versions AS s LEFT JOIN applicants USING (applicant_code)
LEFT JOIN payment_versions AS p ON p.applicant_code = s.applicant_code AND p.is_current
WHERE s.is_current GROUP BY ALL"""

APPLICANT_SUMMARY = f"""{LAYERS}
SELECT a.applicant_code, full_name, email,
       count(DISTINCT ods_contract_code) FILTER (c.is_current) AS active_contracts,
       count(DISTINCT (ods_contract_code, c.valid_from)) FILTER (NOT c.is_current)
           AS closed_contracts,
       count(DISTINCT payment_id) AS payments_count,
       string_agg(DISTINCT program_name, ', ' ORDER BY program_name) AS programs,
       coalesce(sum(payment_amount), 0) AS total_paid
FROM applicants AS a LEFT JOIN contract_versions AS c USING (applicant_code)
LEFT JOIN payment_versions AS p ON p.applicant_code = a.applicant_code AND p.is_current
GROUP BY ALL"""

CONTRACT_BOOK_BY_LOAD = f"""{LAYERS}
SELECT as_of, program_name, payment_status, count(*) AS contracts,
       count(DISTINCT applicant_code) AS applicants, coalesce(sum(total_sum), 0) AS total_sum
FROM (SELECT DISTINCT load_date AS as_of FROM mag_contracts)
JOIN contract_versions ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
GROUP BY ALL"""

PAYMENT_STATUS_TRANSITIONS = f"""{LAYERS},
spells AS (
    FROM contract_versions WINDOW w AS (PARTITION BY ods_contract_code ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR payment_status IS DISTINCT FROM lag(payment_status) OVER w
),
moves AS (
    SELECT ods_contract_code, lag(payment_status) OVER w AS from_status,
           payment_status AS to_status, valid_from - lag(valid_from) OVER w AS days
    FROM spells WINDOW w AS (PARTITION BY ods_contract_code ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT ods_contract_code) AS contracts,
       sum(days)::DOUBLE / count(*) AS avg_days, max(days)::INTEGER AS max_days
FROM moves WHERE days IS NOT NULL GROUP BY ALL"""

CONTRACT_PAYMENT_RECONCILIATION = f"""{LAYERS}
SELECT coalesce(code, p.contract_code) AS contract_code, semester_cost,
       coalesce(n, 0) AS payments, coalesce(amount, 0) AS paid, semester_cost - paid AS balance,
       CASE WHEN code IS NULL THEN 'no_contract' WHEN balance IS NULL THEN 'no_cost'
            WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
            WHEN paid <= 0 THEN 'unpaid' ELSE 'underpaid' END AS state
FROM contracts FULL JOIN (
    SELECT contract_code, count(*) AS n, sum(payment_amount) AS amount FROM payments
    WHERE contract_code IS NOT NULL AND NOT coalesce(deletion_mark, false) GROUP BY ALL
) AS p ON p.contract_code = code"""

STAGING_LOST_CHANGES = f"""{LAYERS}
SELECT code, k.load_date AS kept_on, updated_on AS latest_on,
       k.payment_status AS kept_status, l.payment_status AS latest_status,
       k.is_active AS kept_active, l.is_active AS latest_active,
       k.discount_percent AS kept_discount, l.discount_percent AS latest_discount,
       k.semester_cost AS kept_cost, l.semester_cost AS latest_cost
FROM contracts AS k JOIN upserted AS l USING (code)
WHERE (kept_status, kept_active, kept_discount, kept_cost)
    IS DISTINCT FROM (latest_status, latest_active, latest_discount, latest_cost)"""

CONTRACT_COUNTS = """
    count(*) FILTER (is_active = 2) AS signed,
    count(*) FILTER (payment_status <> 'Не оплачен') AS paid,
    count(*) FILTER (is_active = 2 AND payment_method ILIKE '%Кредит%') AS with_loan,
    count(*) FILTER (is_active = 2 AND payment_method ILIKE '%Материнский капитал%')
        AS with_maternity_capital"""

_METRICS = f"""
SELECT batch, {match_key("specialization")} AS match_key, {CONTRACT_COUNTS},
       coalesce(sum(received) FILTER (is_active = 2), 0) AS revenue,
       count(*) FILTER (is_active = 2 AND discounted) AS with_discount
FROM (
    SELECT *,
           (SELECT sum(payment_amount) FROM payments AS p
            WHERE p.batch = c.batch AND p.applicant_code = c.applicant_code) AS received,
           EXISTS (FROM schedules AS s WHERE s.batch = c.batch AND s.discount_percent > 0
                   AND s.reg_number = c.applicant_code) AS discounted
    FROM contracts AS c
) GROUP BY ALL"""

PROGRAM_METRICS = f"""{LAYERS}
SELECT match_key, signed, paid, revenue, with_loan, with_maternity_capital, with_discount
FROM ({_METRICS})"""

REVENUE_COUNTED_ONCE = f"""{LAYERS},
placed AS (
    SELECT {match_key("c.specialization")} AS match_key, payment_amount
    FROM payments AS p JOIN contracts AS c USING (applicant_code)
    WHERE is_active = 2 AND NOT coalesce(deletion_mark, false)
    {qualify_first_row("payment_id", "code IS DISTINCT FROM p.contract_code, code")}
)
SELECT m.match_key, revenue AS reported, coalesce(sum(payment_amount), 0) AS counted_once,
       reported - counted_once AS overcount
FROM ({_METRICS}) AS m LEFT JOIN placed ON placed.match_key IS NOT DISTINCT FROM m.match_key
GROUP BY m.match_key, revenue"""

REPORT_OUTLINE_SECTIONS = """
WITH numbered AS (
    SELECT row_id, try_cast(row_num AS BIGINT) AS row_num, coalesce(label, '') AS label,
           CASE WHEN label ILIKE '%ИТОГО%' THEN 0
                WHEN label IN ('Очное обучение', 'Очно-заочное обучение') THEN 1
                WHEN label LIKE 'Направление подготовки%' THEN 2 ELSE 3 END AS level
    FROM report_outline
    WHERE regexp_full_match(row_num, ' *[0-9]+ *') AND try_cast(row_num AS BIGINT) IS NOT NULL
)
SELECT *,
       (SELECT count(*) FROM numbered WHERE level < 2 AND row_num <= line.row_num)::INTEGER
           AS form_no,
       (SELECT count(*) FROM numbered WHERE level < 3 AND row_num <= line.row_num)::INTEGER
           AS direction_no,
       if(trim(label, ' ') = '', NULL, row_number() OVER (
           PARTITION BY trim(label, ' ') = '' ORDER BY row_num, row_id))::INTEGER AS row_no
FROM numbered AS line"""

_REPORT_LINES = (
    f"SELECT *, {match_key('label')} AS match_key FROM ({REPORT_OUTLINE_SECTIONS})"
)

_SUGGESTION_PAIRS = f"""
SELECT DISTINCT l.match_key AS candidate, g.match_key AS value
FROM gaps AS g JOIN listed AS l ON {similarity_prefilter("l.match_key", "g.match_key", 0.88)}
WHERE outline_lines = 0"""

REPORT_COVERAGE_GAPS = f"""{LAYERS},
listed AS (FROM ({_REPORT_LINES}) WHERE level = 3),
gaps AS (
    SELECT *, (SELECT count(*) FROM listed WHERE match_key = k.match_key) AS outline_lines
    FROM (
        SELECT {match_key("specialization")} AS match_key, count(*) AS contracts,
               count(*) FILTER (is_active = 2) AS signed
        FROM contracts WHERE specialization IS NOT NULL GROUP BY ALL
    ) AS k
)
SELECT match_key, if(outline_lines = 0, 'missing', 'repeated') AS problem, outline_lines,
       contracts, signed, candidate AS suggestion
FROM gaps LEFT JOIN ({similarity_scores_sql(_SUGGESTION_PAIRS)}) ON value = match_key AND similarity >= 0.88
WHERE outline_lines <> 1 {qualify_first_row("match_key", "similarity DESC, candidate DESC")}"""


def _report_snapshots_sql(runs: str) -> str:
    """Return SQL for each (report_date, cutoff) snapshot, rebuilt from raw rows up to the cutoff."""

    def typed_as_of_sql(export: str) -> str:
        return typed_table_sql(
            export, f"{export} JOIN runs ON load_date <= cutoff", batch="report_date"
        )

    def sum_columns(*columns: str) -> str:
        return ", ".join(f"coalesce(sum(d.{c}), 0)::BIGINT AS {c}" for c in columns)

    return f"""
    WITH runs AS ({runs}), lines AS ({_REPORT_LINES}),
    contracts AS ({typed_as_of_sql("mag_contracts")}), schedules AS ({typed_as_of_sql("mag_schedules")}),
    payments AS ({typed_as_of_sql("mag_payments")}), criteria AS ({typed_as_of_sql("mag_criteria")}),
    plan AS ({typed_as_of_sql("mag_plan")}),
    dated AS (SELECT *, unnest((SELECT list(report_date) FROM runs)) AS batch FROM lines),
    details AS (
        FROM dated LEFT JOIN ({_METRICS}) USING (batch, match_key)
        LEFT JOIN (SELECT batch, {match_key("program_name")} AS match_key,
                          max(contract_seats) AS plan_seats FROM plan GROUP BY ALL)
            USING (batch, match_key)
        LEFT JOIN (SELECT batch, {match_key("program_name")} AS match_key,
                          max(criteria_id) AS criterion FROM criteria GROUP BY ALL)
            USING (batch, match_key)
        WHERE level = 3
    ),
    snapshots AS (
        SELECT l.batch AS report_date, l.row_no, l.label,
               max(d.criterion) FILTER (l.level = 3) AS criterion,
               coalesce(sum(d.revenue), 0) AS revenue,
               {sum_columns("plan_seats", "signed", "paid")},
               {sum_columns("with_loan", "with_maternity_capital", "with_discount")}
        FROM dated AS l LEFT JOIN details AS d ON d.batch = l.batch AND CASE l.level
            WHEN 0 THEN true WHEN 1 THEN d.form_no = l.form_no
            WHEN 2 THEN d.direction_no = l.direction_no ELSE d.row_id = l.row_id END
        WHERE l.row_no IS NOT NULL GROUP BY ALL
    )
    SELECT report_date, row_no, label, plan_seats, criterion, signed, signed_prev,
           signed - signed_prev AS signed_delta, paid, revenue, with_loan, with_maternity_capital,
           with_discount
    FROM (
        SELECT *, coalesce((
            SELECT signed FROM snapshots WHERE label = s.label AND report_date < s.report_date
            ORDER BY report_date DESC, row_no DESC LIMIT 1), 0) AS signed_prev
        FROM snapshots AS s
    )"""


REPORT_BACKFILL = _report_snapshots_sql(
    "SELECT DISTINCT load_date AS report_date, load_date AS cutoff FROM mag_contracts"
)

_LAST_TWO_RUNS = """FROM (VALUES (DATE '2025-07-29', DATE '2025-07-29'),
                                 (DATE '2025-08-05', DATE 'infinity')) AS t(report_date, cutoff)"""

DAILY_REPORT = f"""
SELECT * EXCLUDE (report_date) FROM ({_report_snapshots_sql(_LAST_TWO_RUNS)})
WHERE report_date = DATE '2025-08-05'"""

REPORT_EXPORT = f"""
SELECT *, CASE WHEN regexp_matches(label, 'Очное обучение|Очно-заочное|ИТОГО') THEN 'top'
               WHEN label LIKE '%Направление подготовки%' THEN 'direction'
               ELSE 'detail' END AS row_class
FROM ({DAILY_REPORT}) ORDER BY row_no"""
