"""SQL expressions for string literals and text normalization."""

from collections.abc import Iterable


def quoted(value: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format Python strings as a SQL array literal."""
    return f"array({', '.join(map(quoted, values))})"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether the text exactly matches one of the values."""
    return f"{text} IN ({', '.join(map(quoted, values))})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return rf"btrim({text}, ' \t\r\n')"


def normalize_code(text: str) -> str:
    """Trim and uppercase an airport, airline or aircraft code, returning null if it is empty."""
    return f"nullif(upper({trim_whitespace(text)}), '')"


def normalize_movement(text: str) -> str:
    """Trim and lowercase a movement, expanding ``dep`` and ``arr``. Empty values become null."""
    normalized = f"lower({trim_whitespace(text)})"
    return f"""CASE
        WHEN {text} IN ('departure', 'arrival') THEN {text}
        WHEN {normalized} = 'dep' THEN 'departure'
        WHEN {normalized} = 'arr' THEN 'arrival'
        WHEN {normalized} <> '' THEN {normalized} END"""
