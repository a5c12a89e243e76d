"""Access to a data directory for the named queries."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.categories import build_category_lookup, get_latest_names
from shoptrail.analytics.cleaning import clean_behaviors, filter_valid_behaviors
from shoptrail.sources.csv_files import parse_category_lines, write_line_files
from shoptrail.sources.inputs import input_path, read_input
from shoptrail.sources.scratch import scratch_path, scratch_root
from shoptrail.sources.topics import FolderTopic
from shoptrail.sources.warehouse import Warehouse


class Dataset:
    """The raw tables in a directory, common DataFrames derived from them, and an empty output warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.topic = FolderTopic(input_path(data_dir, "behavior_topic"))
        self._warehouse_name = f"warehouse-{uuid.uuid4().hex}"

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def csv_folder(self, name: str) -> str:
        """Write a table of raw lines to a new directory of CSV files and return its path."""
        return write_line_files(self.table(name), scratch_path(self.spark, name))

    def store_names(self) -> DataFrame:
        """Write and return the category lookup table used by the streaming jobs."""
        return self.warehouse.category_id_desc.replace(self.names)

    @cached_property
    def warehouse(self) -> Warehouse:
        """A new warehouse on shared storage, created lazily so that read-only queries need no such storage."""
        return Warehouse(
            self.spark, f"{scratch_root(self.spark)}/{self._warehouse_name}"
        )

    @cached_property
    def clean(self) -> DataFrame:
        """The export's complete rows within the valid date range, deduplicated."""
        return clean_behaviors(self.table("behavior_log"))

    @cached_property
    def valid(self) -> DataFrame:
        """The export's complete rows within the valid date range, before deduplication."""
        return filter_valid_behaviors(self.table("behavior_log"))

    @cached_property
    def categories(self) -> DataFrame:
        """The current category table, including duplicate codes."""
        return self.table("category_codes")

    @cached_property
    def names(self) -> DataFrame:
        """A lookup with one description per code, built from the current category table."""
        return build_category_lookup(self.categories)

    @cached_property
    def newer_names(self) -> DataFrame:
        """A lookup with one description per code, built from the newer category file."""
        return get_latest_names(parse_category_lines(self.table("category_lines")))
