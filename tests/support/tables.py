"""Write and read small test datasets, and compare results ignoring row order."""

import uuid
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sheetfeed.operators.lookups import BROADCAST_SETTING, HOT_KEY_SETTING
from sheetfeed.sources.tables import SCHEMAS
from sheetfeed.sql_definitions import with_shared_ctes
from tests.support.specs import ITEM_COLUMNS

Rows = DataFrame | pa.Table | Iterable[tuple]

# Disable broadcasts and lower the hot-key threshold so joins are planned as on very large tables.
NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: "-1",
    HOT_KEY_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
ALL_SCHEMAS = SCHEMAS | {
    "hosted_records": "record_id bigint, feed string, loaded_at timestamp, "
    + ", ".join(f"{name} string" for name in ITEM_COLUMNS)
}


def utc_timestamp(month: int, day: int = 1, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, month, day, hour, minute, tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    types = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or a table name. Omitted values are null."""
    return spark.createDataFrame(
        make_arrow_table(ALL_SCHEMAS.get(schema, schema), rows)
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Append the rows to each named table in ``data_dir`` as one new Parquet file."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(ALL_SCHEMAS[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained statement in DuckDB, with the tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for name in ALL_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return connection.sql(sql).to_arrow_table()


def fetch_query_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs."""
    return list(
        to_row_multiset(run_duckdb_sql(data_dir, with_shared_ctes(query))).elements()
    )


def to_row_multiset(result: Rows) -> Counter:
    """Convert rows to a multiset of tuples, converting list values to tuples as well."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in result
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"
