"""Spark SQL expression builders for text cleaning, plus quoting helpers shared by all rules."""

from collections.abc import Iterable

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Artifacts of decoding with the wrong charset: the replacement character and private-use characters.
_DECODING_ARTIFACTS = r"[\x{FFFD}\p{Co}]"
# Fast path: most values use a European alphabet and start and end with a visible character, so
# they need no cleaning. This check takes a third of the time that cleaning does.
_VISIBLE_CHAR = r"[!-~\xA1-\x{52F}]"
_CLEAN_TEXT_PATTERN = rf"{_VISIBLE_CHAR}[ -\x{{52F}}]*+(?<={_VISIBLE_CHAR})"


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Return a comma-separated list of string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(sql_literal, values))


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def concat_columns(columns: Iterable[str]) -> str:
    """Cast columns to strings and join them with '|'. Nulls become empty strings."""
    return f"array_join(array({', '.join(f'string({quote_identifier(c)})' for c in columns)}), '|', '')"


def strip(cell: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({cell}, {sql_literal(WHITE_SPACE)})"


def regex_replace(cell: str, pattern: str, replacement: str = "") -> str:
    """Replace every match of a regular expression."""
    return f"regexp_replace({cell}, {sql_literal(pattern)}, {sql_literal(replacement)})"


def matches(cell: str, pattern: str) -> str:
    """Check whether the entire value matches a regular expression."""
    return f"({cell} RLIKE {_anchor_pattern(pattern)})"


def extract_full_match(cell: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group if the entire value matches, otherwise return an empty string."""
    return f"regexp_extract({cell}, {_anchor_pattern(pattern)}, {group})"


def _anchor_pattern(pattern: str) -> str:
    return sql_literal(rf"\A(?:{pattern})\z")


def sanitize_text(cell: str, limit: int | None = None) -> str:
    """Strip whitespace, remove decoding artifacts and truncate to `limit` characters.

    Blank values become null. The steps run once, in that order, so the result can be empty or end
    in a space.
    """
    text = f"""CASE WHEN {matches(cell, _CLEAN_TEXT_PATTERN)} THEN {cell}
        WHEN {strip(cell)} != '' THEN {regex_replace(strip(cell), _DECODING_ARTIFACTS)} END"""
    return text if limit is None else f"substring({text}, 1, {limit})"


def trim_text(cell: str) -> str:
    """Convert exactly '' and 'None' to null and strip other values, which may leave ''."""
    return f"CASE WHEN {cell} NOT IN ('', 'None') THEN {strip(cell)} END"


def contains_ignore_case(cell: str, substring: str) -> str:
    """Check whether the value contains `substring`, ignoring case (Unicode-aware)."""
    return f"contains(lower({cell}), {sql_literal(substring.lower())})"
