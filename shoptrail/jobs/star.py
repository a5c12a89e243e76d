"""Star schema for BI tools: a behavior fact table and user, item and category dimensions with stable surrogate keys."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.cleaning import deduplicate_behaviors
from shoptrail.jobs.deliveries import insert_missing
from shoptrail.operators.incremental import get_new_rows
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import with_running_aggregates
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import Warehouse

DIMENSIONS = ("user", "item", "category")

_FACT_COLUMNS = (
    *(f"{name}_key" for name in DIMENSIONS),
    "behavior_type",
    "behavior_timestamp",
)
_SURROGATE_KEY_BUCKETS = 1 << 14


def _insert_dimension_members(
    warehouse: Warehouse,
    behaviors: DataFrame,
    names: DataFrame,
    load: int,
    dimension: str,
) -> None:
    """Insert new ids into a dimension, assigning sequential surrogate keys in parallel across hash buckets."""
    table = warehouse.table(f"{dimension}_dimension")
    members = table.read()
    max_key = members.agg(F.max("member_key")).first()[0] or 0
    source_ids = behaviors.select(
        F.col(f"{dimension}_id").alias("source_id")
    ).distinct()
    bucketed_ids = materialize(
        get_new_rows(source_ids, members, ["source_id"])
    ).withColumns(
        {
            "lane": F.pmod(F.xxhash64("source_id"), F.lit(_SURROGATE_KEY_BUCKETS)),
            "member_key": F.lit(1),
        }
    )
    numbered_ids = with_running_aggregates(
        bucketed_ids, [], ["lane", "source_id"], F.col("lane"), {"member_key": F.sum}
    )
    new_members = numbered_ids.withColumns(
        {"member_key": F.col("member_key") + max_key, "first_load": F.lit(load)}
    )
    if dimension == "category":
        new_members = join_lookup(
            new_members,
            names.withColumnRenamed("category_id", "source_id"),
            ["source_id"],
            "left",
        )
    table.append(new_members, uuid.uuid4().hex)


def load_facts(
    warehouse: Warehouse, behaviors: DataFrame, names: DataFrame, load: int
) -> None:
    """Insert new dimension members, then insert the deduplicated behaviors missing from the fact table.

    New members are tagged with the ``load`` number, and new category names are looked up in ``names``. Each step
    inserts only missing rows, so a load is idempotent and safe to rerun after an interruption.
    """
    dimension_tasks = (
        partial(_insert_dimension_members, warehouse, behaviors, names, load, name)
        for name in DIMENSIONS
    )
    run_concurrently(warehouse.spark, *dimension_tasks)
    facts = deduplicate_behaviors(behaviors)
    for name in DIMENSIONS:
        key_lookup = (
            warehouse.table(f"{name}_dimension")
            .read()
            .select("source_id", "member_key")
        )
        facts = join_lookup(
            facts, key_lookup.toDF(f"{name}_id", f"{name}_key"), [f"{name}_id"]
        )
    facts_by_day = facts.select(*_FACT_COLUMNS, "day").hint("rebalance", "day")
    insert_missing(
        warehouse.behavior_facts, facts_by_day, _FACT_COLUMNS, uuid.uuid4().hex
    )


def read_dimension_members(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three dimension tables, with a ``dimension`` column identifying each row's source."""
    dimension_dfs = (
        warehouse.table(f"{name}_dimension").read().withColumn("dimension", F.lit(name))
        for name in DIMENSIONS
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dimension_dfs
    )


def count_facts_per_member(warehouse: Warehouse) -> DataFrame:
    """Count the fact rows referencing each dimension member, returning ``dimension, member_key, fact_rows``."""
    keys_by_dimension = F.create_map(
        *(col for name in DIMENSIONS for col in (F.lit(name), f"{name}_key"))
    )
    foreign_keys = warehouse.behavior_facts.read().select(
        F.explode(keys_by_dimension).alias("dimension", "member_key")
    )
    return foreign_keys.groupBy("dimension", "member_key").agg(
        F.count("*").alias("fact_rows")
    )
