"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlens.llm.partitioning import BROADCAST_BYTES_KEY
from tests.building import make_df, read_input
from tests.comparing import assert_tables_equal

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "key salt our_key their_key document position part count rank copy mix runs removed template "
    "digest fingerprint size line vector host payload canonical draw a.b"
).split()


def make_df_with_extra_columns(
    spark: SparkSession, schema: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples, adding any ``CONFLICTING_COLUMNS`` not in the schema."""
    df = make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema}
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return make_df_with_extra_columns(spark, DOCUMENT_SCHEMA, rows)


def assert_extra_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"extra"} for name in CONFLICTING_COLUMNS
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random pseudo-words, a few of which occur frequently."""
    syllables = "ba ne ri to lu sa me ki do fa an er".split()
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches a DuckDB query run on the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.register(name, read_input(data_dir, name))
    assert_tables_equal(result.toArrow(), connection.sql(sql).to_arrow_table())
