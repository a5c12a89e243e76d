"""Helper for running the corpus queries' reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` against the ``documents`` table in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))
