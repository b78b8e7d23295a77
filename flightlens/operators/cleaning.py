"""Clean the two legacy feeds and convert them to and from archived JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, struct, to_json

from flightlens.functions.text import trim_whitespace
from flightlens.functions.times import JSON_TIMESTAMP_OPTIONS, utc_date, format_utc
from flightlens.operators.columns import conform_to_schema, with_columns
from flightlens.operators.keyed import first_per_key, merge_versions
from flightlens.schemas import (
    CLEANED_FLIGHTS_SCHEMA,
    CLEANED_OBSERVATIONS_SCHEMA,
    EXTRACT_RECORD_SCHEMA,
    TableSchema,
    to_ddl,
)

REQUIRED_FIELDS = (
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_utc",
    "scheduled_arrival_utc",
)


def clean_flight_records(raw_df: DataFrame) -> DataFrame:
    """Drop incomplete records and deduplicate by ``source_id``, keeping the last one received.

    The feed encodes missing strings as ``nan``. Delays are truncated to whole minutes.
    """
    string_columns = [
        name for name, dtype in EXTRACT_RECORD_SCHEMA.items() if dtype == "string"
    ]
    normalized_df = with_columns(
        raw_df,
        **{
            name: f"nullif(nullif({trim_whitespace(name)}, ''), 'nan')"
            for name in string_columns
        },
    )
    departure_expr = format_utc("scheduled_departure_utc")
    natural_key = (
        f"flight_number, {departure_expr}, origin_airport, destination_airport"
    )
    keyed_df = with_columns(
        normalized_df.dropna(subset=list(REQUIRED_FIELDS)),
        source_id=f"concat_ws('_', {natural_key})",
        created_at="ingested_at",
        last_seen="struct(ingested_at AS received_at, extract_id, record_no)",
    )
    return _deduplicate_records(conform_to_schema(keyed_df, CLEANED_FLIGHTS_SCHEMA))


def merge_flight_records(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert cleaned records, keeping the latest in any run order and preserving ``created_at``."""
    return _deduplicate_records(existing_df.unionByName(batch))


def clean_observations(raw_df: DataFrame) -> DataFrame:
    """Return the latest observation per location and time within each run (a UTC day of polls)."""
    normalized_df = with_columns(
        raw_df,
        location_code=trim_whitespace("location_code"),
        run_date=utc_date("ingested_at"),
    )
    latest_df = first_per_key(
        normalized_df.filter("location_code <> '' AND recorded_at IS NOT NULL"),
        ["run_date", "location_code", "recorded_at"],
        "ingested_at DESC, poll_id DESC",
    )
    return latest_df.select(*CLEANED_OBSERVATIONS_SCHEMA)


def to_documents(df: DataFrame) -> DataFrame:
    """Serialize distinct rows to a JSON ``document`` with explicit nulls. Drops all-null rows."""
    options = {**JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    distinct_df = df.dropna(how="all").distinct()
    return distinct_df.select(to_json(struct("*"), options).alias("document"))


def from_documents(documents_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse archived JSON documents into typed columns."""
    parsed_col = from_json("document", to_ddl(schema), JSON_TIMESTAMP_OPTIONS)
    return documents_df.select(parsed_col.alias("row")).select("row.*")


def _deduplicate_records(records_df: DataFrame) -> DataFrame:
    return merge_versions(
        records_df, ["source_id"], ["created_at"], "created_at", "last_seen"
    )
