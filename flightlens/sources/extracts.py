"""Parsers for the legacy flight feed: flat JSON or CSV records whose column names vary by run.

Both formats are parsed into an array of column names and an array of values per record, which
are then mapped to the ten typed columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlens.functions.numbers import parse_number
from flightlens.functions.text import quoted
from flightlens.functions.times import parse_utc
from flightlens.operators.columns import conform_to_schema, with_columns, select_columns
from flightlens.operators.series import with_global_row_number
from flightlens.schemas import EXTRACT_RECORD_SCHEMA
from flightlens.sources.folders import Folder, escape_glob
from flightlens.sources.payloads import (
    json_starts_with,
    repartition_small_scan,
    with_parsed_json,
)
from flightlens.sources.scratch import materialize

# Maps source column aliases (case-insensitive) to canonical column names.
COLUMN_ALIASES = {
    "flight_no": "flight_number",
    "airline": "airline_code",
    "origin": "origin_airport",
    "departure_airport": "origin_airport",
    "destination": "destination_airport",
    "arrival_airport": "destination_airport",
    "scheduled_departure": "scheduled_departure_utc",
    "scheduled_arrival": "scheduled_arrival_utc",
    "actual_departure": "actual_departure_utc",
    "actual_arrival": "actual_arrival_utc",
    "delay": "delay_minutes",
}

_EXTRACT_COLUMNS = ("extract_id", "received_at")
_PARSERS = {"string": str, "timestamp": parse_utc, "double": parse_number}
# Matches a comma and the next field: either quoted (with "" escapes) or up to the next comma.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*+)'
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_RECORD_TYPE = "map<string, string>"


def json_records(extracts: DataFrame) -> DataFrame:
    """Parse each API response (a JSON array or a single object) into one row per record."""
    return _to_typed_columns(
        _parse_json_fields(repartition_small_scan(extracts, "extract_id")),
        "extract_id",
        "record_no",
    )


def parse_csv_records(extracts: DataFrame) -> DataFrame:
    """Parse each CSV extract into one row per non-empty line after the header."""
    return _to_typed_columns(
        _parse_csv_fields(repartition_small_scan(extracts, "extract_id")),
        "extract_id",
        "record_no",
    )


def parse_extract_records(extracts: DataFrame) -> DataFrame:
    """Parse each extract's API records, or its CSV if there are none, and add ``record_source``."""
    extracts = repartition_small_scan(extracts, "extract_id")
    with_api_counts = _with_api_records(
        extracts.filter("csv_text IS NOT NULL"), "struct<status: string>"
    )
    csv_fallbacks = with_api_counts.filter("n_records = 0")
    records = _parse_json_fields(extracts).unionByName(_parse_csv_fields(csv_fallbacks))
    return _to_typed_columns(
        records,
        "extract_id",
        "record_no",
        "record_source",
        "received_at AS ingested_at",
    )


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file of any size in parallel splits. Return no rows if the file is missing."""
    if not Folder(spark, path).exists():
        return conform_to_schema(
            spark.range(0), {"record_no": "int", **EXTRACT_RECORD_SCHEMA}
        )
    lines = spark.read.text(escape_glob(path)).filter("value <> ''")
    with_positions = select_columns(
        lines,
        "value",
        block="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )
    numbered = with_global_row_number(
        materialize(with_positions), ["block", "place"], "line_no"
    )
    header = with_positions.selectExpr("min_by(value, struct(block, place))").first()[0]
    data_lines = numbered.filter("line_no > 1").withColumn("header", lit(header or ""))
    names = _normalize_column_names(_split_csv_line("header"))
    fields = _split_csv_line("value")
    return _to_typed_columns(
        with_columns(data_lines, names=names, fields=fields),
        "int(line_no - 1) AS record_no",
    )


def _parse_json_fields(extracts: DataFrame) -> DataFrame:
    """Explode API responses into one row per record, with ``names`` and ``fields`` arrays.

    An array with a non-object element fails the typed parse and is parsed element by element.
    Element types are checked on a copy with all strings emptied, so that a string containing JSON
    is not mistaken for an object.
    """
    masked_payload = f"""regexp_replace(api_payload, r'{_JSON_STRING_PATTERN}', '""')"""
    parsed_elements = f"""zip_with(
        from_json(api_payload, 'array<string>'), from_json({masked_payload}, 'array<string>'),
        (text, shape) -> IF(startswith(shape, '{{'), from_json(text, '{_RECORD_TYPE}'), NULL))"""
    record_array = f"IF(n_records > 0, coalesce(document, {parsed_elements}), NULL)"
    records = _with_api_records(extracts, _RECORD_TYPE).selectExpr(
        *_EXTRACT_COLUMNS, f"posexplode({record_array}) AS (position, record)"
    )
    return select_columns(
        records,
        *_EXTRACT_COLUMNS,
        record_no="position + 1",
        record_source="'api'",
        names=_normalize_column_names("map_keys(record)"),
        fields="map_values(record)",
    )


def _parse_csv_fields(extracts: DataFrame) -> DataFrame:
    files = select_columns(
        extracts, *_EXTRACT_COLUMNS, lines=r"split(csv_text, '\r?\n')"
    )
    with_header = with_columns(
        files, names=_normalize_column_names(_split_csv_line("get(lines, 0)"))
    )
    data_lines = "filter(lines, (line, number) -> number > 0 AND line <> '')"
    return select_columns(
        with_header.selectExpr(
            *_EXTRACT_COLUMNS, "names", f"posexplode({data_lines}) AS (position, line)"
        ),
        *_EXTRACT_COLUMNS,
        record_no="position + 1",
        record_source="'csv'",
        names="names",
        fields=_split_csv_line("line"),
    )


def _with_api_records(extracts: DataFrame, record_type: str) -> DataFrame:
    """Add the parsed ``document`` and its record count, ``n_records``.

    A top-level object is wrapped in an array, and is valid only if no other value follows it.
    """
    is_object = json_starts_with("api_payload", "{")
    array_payload = f"IF({is_object}, '[' || api_payload || ']', api_payload)"
    parsed = with_parsed_json(extracts, f"array<{record_type}>", array_payload)
    record_count = (
        f"coalesce(array_size(document), json_array_length({array_payload}), 0)"
    )
    is_valid = f"well_formed AND NOT ({is_object} AND {record_count} > 1)"
    return with_columns(parsed, n_records=f"IF({is_valid}, {record_count}, 0)")


def _split_csv_line(line: str) -> str:
    """Return SQL that splits a line into any number of unquoted fields. Empty fields are null."""
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform(regexp_extract_all(',' || {line}, r'{_CSV_FIELD_PATTERN}', 1), field -> CASE
        WHEN field IN ('', '""') THEN NULL
        WHEN startswith(field, '"') AND endswith(field, '"') THEN {unquoted}
        ELSE field END)"""


def _normalize_column_names(names: str) -> str:
    alias_pairs = ", ".join(
        f"{quoted(alias)}, {quoted(column)}" for alias, column in COLUMN_ALIASES.items()
    )
    return f"transform({names}, name -> coalesce(map({alias_pairs})[lower(name)], lower(name)))"


def _to_typed_columns(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Map fields to typed columns by name, using the first field if a name is duplicated."""
    untyped = select_columns(
        records,
        *passthrough_columns,
        **{
            column: f"get(fields, int(array_position(names, {quoted(column)})) - 1)"
            for column in EXTRACT_RECORD_SCHEMA
        },
    )
    return with_columns(
        untyped,
        **{
            name: _PARSERS[dtype](name) for name, dtype in EXTRACT_RECORD_SCHEMA.items()
        },
    )
