"""Raw input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.topics import MESSAGE_SCHEMA

# Explicit schemas avoid a schema-inference job. Timestamps are stored as UTC without a time zone; reading them as
# ``timestamp`` preserves the stored instant regardless of the session time zone.
SCHEMAS = {
    "behavior_log": (
        "user_id string, item_id string, category_id string, behavior_type string, behavior_timestamp int"
    ),
    "behavior_lines": "line_id bigint, file_name string, line_text string",
    "category_codes": "code string, name string",
    "category_lines": "line_no bigint, line_text string",
    "behavior_topic": MESSAGE_SCHEMA,
    "submit_requests": (
        "request_id bigint, requested_at timestamp, user_id string, item_id string, category_id string, "
        "pv string, fav string, cart string, buy string"
    ),
    "lookup_requests": "request_id bigint, requested_at timestamp, category string, user_id string",
    "orders": "o_custkey bigint, o_orderdate timestamp, o_totalprice double",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
