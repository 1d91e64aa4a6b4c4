"""Parsers for the date formats used in the exports. None depends on the session time zone."""

from datetime import date

from matricula.functions.text import extract_full_match, strip, regex_replace

_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"
_DAY_FIRST = rf"([0-9]{{1,2}}\.[0-9]{{1,2}}\.{_YEAR}){_TIME}"
_YEAR_FIRST = rf"({_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}){_TIME}"


def parse_day_first_date(cell: str) -> str:
    """A real day.month.year, optionally followed by a full time: '3.7.2025 9:05:01'."""
    date_text = extract_full_match(strip(cell), _DAY_FIRST, group=1)
    reordered = regex_replace(date_text, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    return f"try_cast({reordered} AS DATE)"


def parse_day_or_year_first_date(cell: str) -> str:
    """Like `parse_day_first_date`, but also accept year-month-day."""
    year_first = (
        f"try_cast({extract_full_match(strip(cell), _YEAR_FIRST, group=1)} AS DATE)"
    )
    return f"coalesce({year_first}, {parse_day_first_date(cell)})"


def placeholder_date(key: str, first: date, last: date) -> str:
    """Derive a date from `first` to `last` by hashing `key`, so that reruns are deterministic."""
    key_hash = f"CAST(conv(substring(md5({key}), 1, 8), 16, 10) AS BIGINT)"
    return (
        f"date_add(DATE '{first}', CAST({key_hash} % {(last - first).days + 1} AS INT))"
    )
