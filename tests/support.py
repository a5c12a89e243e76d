"""Helpers for building small test inputs and comparing results against DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.cleaning import clean_behaviors
from shoptrail.domain import EXPORT_DAYS
from shoptrail.sources.inputs import SCHEMAS

START = EXPORT_DAYS.first_second
END = EXPORT_DAYS.last_second

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def arrow_table(
    schema: str, records: Iterable[Sequence], timezone: str | None = None
) -> pa.Table:
    """Build an Arrow table from a flat Spark DDL schema. Timestamps are UTC, but timezone-naive in raw tables."""
    types = {**_ARROW_TYPES, "timestamp": pa.timestamp("us", timezone)}
    arrow_schema = pa.schema(
        [(name, types[dtype]) for name, dtype in map(str.split, schema.split(","))]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in records],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow, so that evaluating it needs no Python worker."""
    return spark.createDataFrame(arrow_table(schema, records, "UTC"))


def behaviors(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a cleaned behavior DataFrame from ``user, item, category, type, epoch seconds`` records."""
    return clean_behaviors(make_df(spark, SCHEMAS["behavior_log"], records))


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the raw tables as Parquet and return their directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str], end: str = "\r\n") -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path.parent)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(result: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert a result to a multiset of rows, with floats rounded."""
    records = rows(result) if isinstance(result, DataFrame | pa.Table) else result
    return Counter(tuple(map(_normalize_value, row)) for row in records)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
