"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favour clarity over scalability and use brute-force joins. The tests compare each
query with its definition. Every file in ``sql/`` is a single ``SELECT`` over the input tables and
other definitions, which it references as tables. Timestamps are timezone-naive UTC, and
``parse_utc(text)`` is a macro that expands to ``_PARSE_UTC_SQL``.
"""

import re
from functools import cache
from importlib.resources import files

_PARSE_UTC_SQL = r"""list_transform([trim({text}, e' \t\r\n')], lambda t: CASE
    WHEN t NOT LIKE '0000%' AND regexp_full_match(t,
        '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
        || '(Z|[+-]((0\d|1[0-7])(:[0-5]\d)?|18(:00)?))?)?')
    THEN TRY_CAST(t[:10] || regexp_extract(t[11:], '^[^Z+-]*') AS TIMESTAMP) - to_minutes(
        CASE WHEN t[11:] LIKE '%-%' THEN -1 ELSE 1 END
        * (60 * CAST('0' || regexp_extract(t[11:], '[+-](\d\d)', 1) AS INT)
           + CAST('0' || regexp_extract(t[11:], '[+-]\d\d:(\d\d)', 1) AS INT)))
    END)[1]"""
_PARSE_UTC_CALL_PATTERN = re.compile(r"parse_utc\(([^()]*)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Return a self-contained SQL statement for the named definition."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a CTE for each definition the statement depends on, and expand ``parse_utc``."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    full_sql = f"WITH {ctes}\n{statement}"
    return _PARSE_UTC_CALL_PATTERN.sub(
        lambda match: _PARSE_UTC_SQL.replace("{text}", match[1]), full_sql
    )
