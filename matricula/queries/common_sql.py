"""Shared DuckDB SQL builders for value parsing, SCD Type 2 history and string similarity."""

_WHITESPACE_PATTERN = r"[\t-\r \x85\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME_PATTERN = "( ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"

# Each export's natural key.
NATURAL_KEYS = {
    "bak_applications": ["id"],
    "bak_scores": ["nomer"],
    "bak_contracts": ["dogovor"],
    "bak_criteria": ["scep"],
    "mag_contracts": ["contract_code"],
    "mag_schedules": ["schedule_code"],
    "mag_payments": ["payment_id"],
    "mag_criteria": ["program_name", "criteria_id"],
    "mag_plan": ["program_name"],
}


def filter_loads_through(table: str, day: str) -> str:
    return f"(FROM {table} WHERE load_date <= DATE '{day}')"


def after(table: str, day: str) -> str:
    return f"(FROM {table} WHERE load_date > DATE '{day}')"


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def all_not_null(columns: list[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def cells(columns: str) -> str:
    """Concatenate a space-separated list of columns into one pipe-delimited string."""
    string_exprs = (f"coalesce({column}::VARCHAR, '')" for column in columns.split())
    return f"concat_ws('|', {', '.join(string_exprs)})"


def qualify_first_row(partition: str, order: str = "load_date, row_id") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition} ORDER BY {order}) = 1"


def qualify_latest_row(partition: str) -> str:
    return qualify_first_row(partition, "load_date DESC, row_id DESC")


def strip_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_bachelor_text(cell: str, limit: int | None = None) -> str:
    text = rf"regexp_replace(nullif({strip_whitespace(cell)}, ''), '[\x{{FFFD}}\p{{Co}}]', '', 'g')"
    return f"left({text}, {limit})" if limit else text


def clean_master_text(cell: str) -> str:
    return f"if({cell} IN ('', 'None'), NULL, {strip_whitespace(cell)})"


def _parse_number(text: str, kind: str) -> str:
    return f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}'), try_cast({text} AS {kind}), NULL)"


def parse_exact_int(cell: str) -> str:
    value = _parse_number(strip_whitespace(cell), "DOUBLE")
    return f"if({value} = floor({value}), try_cast({value} AS INTEGER), NULL)"


def parse_truncated_int(cell: str) -> str:
    value = _parse_number(f"translate({strip_whitespace(cell)}, ', ', '.')", "DOUBLE")
    return f"try_cast(trunc({value}) AS INTEGER)"


def parse_bachelor_decimal(cell: str, kind: str) -> str:
    return _parse_number(
        f"replace(regexp_replace({cell}, '{_WHITESPACE_PATTERN}', '', 'g'), ',', '.')",
        kind,
    )


def parse_master_decimal(cell: str) -> str:
    return _parse_number(
        f"translate({strip_whitespace(cell)}, ', ', '.')", "DECIMAL(20, 4)"
    )


def parse_bachelor_flag(cell: str) -> str:
    normalized = f"lower({strip_whitespace(cell)})"
    return f"if({normalized} IN ('да', 'yes', '1'), true, if({normalized} IN ('нет', 'no', '0'), false, NULL))"


def parse_master_flag(cell: str) -> str:
    true_false_expr = f"CASE lower({strip_whitespace(cell)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"coalesce({parse_bachelor_flag(cell)}, {true_false_expr})"


def _parse_date(cell: str, pattern: str, date_format: str) -> str:
    parsed_date = f"try_strptime(split_part({strip_whitespace(cell)}, ' ', 1), '{date_format}')::DATE"
    return f"if(regexp_full_match({strip_whitespace(cell)}, '{pattern}{_TIME_PATTERN}'), {parsed_date}, NULL)"


def parse_day_first_date(cell: str) -> str:
    return _parse_date(cell, r"\d{1,2}\.\d{1,2}\.\d{4}", "%d.%m.%Y")


def parse_iso_or_day_first_date(cell: str) -> str:
    return f"coalesce({_parse_date(cell, r'\d{4}-\d{1,2}-\d{1,2}', '%Y-%m-%d')}, {parse_day_first_date(cell)})"


def normalize_application_number(cell: str) -> str:
    text = strip_whitespace(cell)
    value = _parse_number(text, "DOUBLE")
    return f"""CASE
        WHEN {text} IN ('', 'nan', 'None') THEN NULL
        WHEN regexp_full_match({text}, '00-[0-9]+')
            THEN '00-' || right('000000000' || {text}[4:], greatest(9, len(ltrim({text}[4:], '0'))))
        WHEN isfinite({value}) THEN printf('00-%09.0f', trunc({value}) + 0.0)
        ELSE {text} END"""


def extract_application_number(cell: str) -> str:
    return f"nullif(regexp_extract({cell}, 'Заявление{_WHITESPACE_PATTERN}+([0-9]+-[0-9]+)', 1), '')"


def parse_payment_number(cell: str) -> str:
    text = strip_whitespace(cell)
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def parse_person_number(cell: str) -> str:
    return f"try_cast(round_even({_parse_number(strip_whitespace(cell), 'DOUBLE')}, 0) AS BIGINT)"


def shorten_program_name(name: str) -> str:
    without_english_title = f"regexp_replace({name}, '{_WHITESPACE_PATTERN}*/{_WHITESPACE_PATTERN}*[A-Za-z].*', '', 'g')"
    return strip_whitespace(
        rf"regexp_replace({without_english_title}, '{_WHITESPACE_PATTERN}*\((онлайн|online)\)', '', 'gi')"
    )


def is_total(name: str) -> str:
    return rf"regexp_matches(lower({shorten_program_name(name)}), '^(всего|итого)($|[^\pL\pN_])')"


def match_key(name: str) -> str:
    without_parentheses = rf"regexp_replace(split_part({name}, '/', 1), '(?s){_WHITESPACE_PATTERN}*\(.*\)', '')"
    normalized = f"regexp_replace(regexp_replace({without_parentheses}, '^[0-9.]+', ''), '{_WHITESPACE_PATTERN}+', ' ', 'g')"
    return f"if({name} IS NULL, NULL, lower(trim({normalized}, ' ')))"


def scd2_versions_sql(source_sql: str, key: str, tracked_columns: list[str]) -> str:
    """Build an SCD Type 2 history query from a source with one row per key and load date."""
    changed = " OR ".join(
        f"{c} IS DISTINCT FROM lag({c}) OVER loads" for c in tracked_columns
    )
    return f"""
    SELECT *, load_date AS valid_from,
           lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) AS valid_to,
           valid_to IS NULL AS is_current
    FROM (
        FROM ({source_sql})
        WINDOW loads AS (PARTITION BY {key} ORDER BY load_date)
        QUALIFY row_number() OVER loads = 1 OR {changed}
    )"""


def similarity_prefilter(candidate: str, value: str, cutoff: float) -> str:
    """Build a predicate that rejects only pairs sharing too few characters to reach `cutoff`."""
    min_shared_chars = f"{cutoff} * (len({candidate}) + len({value})) / 2"
    shared_chars = f"""list_sum([
        least(len({candidate}) - len(replace({candidate}, letter, '')),
              len({value}) - len(replace({value}, letter, '')))
        FOR letter IN list_distinct(string_split({value}, ''))])"""
    return f"""CASE WHEN least(len({candidate}), len({value})) < {min_shared_chars} THEN false
        WHEN len({value}) - len(translate({value}, {candidate}, '')) < {min_shared_chars} THEN false
        ELSE {shared_chars} >= {min_shared_chars} END"""


def similarity_scores_sql(pairs: str) -> str:
    """Score distinct (candidate, value) pairs by recursive longest common substring matching."""
    return f"""
    WITH RECURSIVE pieces AS (
        SELECT candidate, value, candidate AS a, value AS b, 0::BIGINT AS matched FROM ({pairs})
        UNION ALL
        SELECT candidate, value,
               unnest([left(a, i - 1), substr(a, i + n)]),
               unnest([left(b, j - 1), substr(b, j + n)]),
               unnest([n, 0])
        FROM (
            SELECT *, list_max(runs) AS n, list_position(runs, n) AS i,
                   strpos(b, substr(a, i, n)) AS j
            FROM (
                SELECT *, [len([k FOR k IN range(1, len(a) - s + 2) IF substr(a, s, k) IN b])
                           FOR s IN range(1, len(a) + 1)] AS runs
                FROM pieces WHERE a <> '' AND b <> ''
            )
        ) WHERE n > 0
    )
    SELECT candidate, value, 2 * sum(matched)::DOUBLE / (len(candidate) + len(value)) AS similarity
    FROM pieces GROUP BY candidate, value"""
