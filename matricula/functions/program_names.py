"""Normalization of master program names, which each office formats differently."""

from matricula.functions.text import sql_literal, strip, regex_replace

# Suffixes removed from a program's short name, and the words that start a total row.
_ENGLISH_TITLE = r"(?U)\s*/\s*[A-Za-z][^\n]*"
_ONLINE_SUFFIX = r"(?iU)\s*\((?:онлайн|online)\)"
_TOTAL_WORD = r"(?iU)\A(?:всего|итого)\b"


def normalize_program_name(name: str) -> str:
    """Return the name used in dimensions: English title and online suffix removed, case preserved."""
    return strip(regex_replace(regex_replace(name, _ENGLISH_TITLE), _ONLINE_SUFFIX))


def is_total_row(name: str) -> str:
    """True for a spreadsheet's total line, like 'ИТОГО: 5', but not for 'Итоговый проект'."""
    return f"coalesce({normalize_program_name(name)} RLIKE {sql_literal(_TOTAL_WORD)}, false)"


def match_key(name: str) -> str:
    """Build the looser join key that the daily report uses to match program names.

    Removes text after a slash, text in parentheses and any leading code, then lowercases the rest:
    '38.04.01  Финансы (онлайн)' gives 'финансы'.
    """
    without_parens = regex_replace(
        f"substring_index({name}, '/', 1)", r"(?sU)\s*\(.*\)"
    )
    without_code = f"trim(LEADING '0123456789.' FROM {without_parens})"
    single_spaced = regex_replace(without_code, r"(?U)\s+", " ")
    return f"lower(trim({single_spaced}))"
