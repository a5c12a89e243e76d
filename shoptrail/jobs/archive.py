"""Merge archived streaming behaviors into batch tables while counting each message exactly once.

Batch counters that include archived rows record this in their label. It holds the cutoff and the version of a table
that sums the increments from exactly the same messages (the retired increments). The serving views subtract that
sum. Counters and label are published atomically, so a reader sees either the old or the new totals. A late-arriving
message from before the cutoff is in neither the batch counters nor the retired sum, so it is visible immediately.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.categories import join_named_listings
from shoptrail.analytics.cleaning import deduplicate_behaviors
from shoptrail.domain import BEHAVIOR_COLUMNS, BEHAVIORS, HOUR, MESSAGE_KEY
from shoptrail.functions.counters import sum_columns
from shoptrail.sources.tables import Table
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.runner import last_batch


class ArchiveCutoff(NamedTuple):
    """The exclusive cutoff for archived behaviors in epoch seconds, and the retired increments table version."""

    cut_second: int
    retired_version: int

    @property
    def label(self) -> str:
        return f"cut_{self.cut_second}_{self.retired_version}"


def parse_archive_cutoff(label: str) -> ArchiveCutoff | None:
    """Parse the archive cutoff from a write label, or return None if it has none."""
    match = re.search(r"cut_(-?\d+)_(\d+)", label)
    return ArchiveCutoff(*map(int, match.groups())) if match else None


def union_archived(behaviors: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Union batch and archived streaming behaviors and deduplicate the result."""
    return deduplicate_behaviors(
        behaviors.select(*BEHAVIOR_COLUMNS).union(archived_df.select(*BEHAVIOR_COLUMNS))
    )


def _read_at_common_batch(
    archive: Table, increments: Table
) -> tuple[DataFrame, DataFrame]:
    """Read both tables as of their last common micro-batch. The stream may be running or have failed mid-batch."""
    archive_batch = last_batch(archive)
    increments_batch = last_batch(increments)
    if not archive_batch:
        return archive.read(0), increments.read(0)
    job, batch_id = archive_batch
    # If no increments are committed yet, those for the archive's last batch may still be pending, so skip it.
    label = f"{job}_{min(batch_id, increments_batch[1]) if increments_batch else batch_id - 1}"
    has_gaps = any(
        increments.version(batch) and not archive.version(batch)
        for batch in (f"{job}_0", label)
    )
    if has_gaps or (increments_batch and increments_batch[0] != job):
        raise ValueError(
            "a reload needs an archive that the counting job has kept from its start"
        )
    return archive.read(archive.version(label)), increments.read(
        increments.version(label), merged=False
    )


def prepare_archive_merge(
    warehouse: Warehouse,
    increments: Table,
    retired: Table,
    cut_second: int,
    categories: DataFrame | None = None,
) -> tuple[DataFrame, ArchiveCutoff]:
    """Retire the increments before the cutoff and return the matching archived behaviors and ``ArchiveCutoff``.

    If the batch counts are restricted to ``categories``, redriven messages with other category IDs are not retired.
    """
    if cut_second % HOUR:
        raise ValueError("increments are kept per hour, so the cut must be on the hour")
    archived_df, deltas_df = _read_at_common_batch(warehouse.archive, increments)
    archived_df = archived_df.filter(F.col("behavior_timestamp") < cut_second)
    included_df = (
        archived_df
        if categories is None
        else join_named_listings(archived_df, categories)
    )
    redriven_df = warehouse.recovered_messages.read().join(
        included_df, list(MESSAGE_KEY), "left_semi"
    )
    retired_df = deltas_df.unionByName(redriven_df.select(*deltas_df.columns)).filter(
        F.col("hour_second") < cut_second
    )
    retired.replace(retired_df.groupBy(*retired.key).agg(*sum_columns(*BEHAVIORS)))
    return archived_df, ArchiveCutoff(cut_second, retired.version())
