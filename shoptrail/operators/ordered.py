"""Order-dependent operators that avoid processing all rows of a key in a single task.

A standard window sorts all rows of a key in one task. These operators split each key's rows into slices
(contiguous ranges of the sort order), process the slices in parallel, and combine the results using one or
two summary rows per slice. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import round_down
from shoptrail.operators.joins import join_lookup

Aggregates = Mapping[str, Callable[[str], Column]]

# How each supported aggregate combines two partial results, either of which may be null.
_COMBINE = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    aggregates: Aggregates,
    wanted: Column | None = None,
) -> DataFrame:
    """Replace columns with their running ``F.sum``, ``F.max`` or ``F.min`` per key, including the current row.

    ``slice_by`` must be non-decreasing when sorted by ``order_by``. All rows are aggregated, but only those
    matching the ``wanted`` predicate are returned.
    """
    wanted = F.lit(True) if wanted is None else wanted
    # This column order gives both uses of ``sliced_df`` the same plan, so they reuse the shuffle upstream of ``df``.
    sliced_df = df.select(slice_by.alias("_slice"), wanted.alias("_wanted"), "*")
    slice_keys = [*keys, "_slice"]
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {name: f"_carried_{name}" for name in aggregates}

    prefix_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            F.max("_wanted").alias("_wanted"),
            *(agg(name).alias(name) for name, agg in aggregates.items()),
        )
        .withColumns(
            {
                prefix_cols[name]: agg(name).over(prior_slices_window)
                for name, agg in aggregates.items()
            }
        )
        .filter("_wanted")
        .select(*slice_keys, *prefix_cols.values())
        .dropna(how="all", subset=list(prefix_cols.values()))
    )
    return (
        sliced_df.withColumns(
            {name: agg(name).over(running_window) for name, agg in aggregates.items()}
        )
        .filter("_wanted")
        .transform(join_lookup, prefix_df, slice_keys, "left")
        .withColumns(
            {
                name: _COMBINE[agg](F.col(name), F.col(prefix_cols[name]))
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns)
    )


def aggregate_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    aggregates: Aggregates,
) -> DataFrame:
    """Add to each probe row the aggregates of events with the same keys at or before its time, or null if none.

    ``time_col`` names an integer column in both DataFrames. Rows with the same keys and time are pre-aggregated
    before sorting, so a slice holds at most ``width`` rows regardless of how many events share a key.
    """
    timeline_df = (
        events_df.select(*keys, time_col, *aggregates)
        .unionByName(
            probes_df.select(*keys, time_col, F.lit(True).alias("_probed")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, time_col)
        .agg(
            *(agg(name).alias(name) for name, agg in aggregates.items()),
            F.max("_probed").alias("_probed"),
        )
    )
    running_df = with_running_aggregates(
        timeline_df,
        keys,
        [time_col],
        round_down(time_col, width),
        aggregates,
        wanted=F.col("_probed"),
    )
    return join_lookup(probes_df, running_df.drop("_probed"), [*keys, time_col], "left")


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns, plus a ``next`` struct of the next row's ``order_by`` values.

    ``next`` is null for the last row of a key. ``slice_by`` must be non-decreasing when sorted by ``order_by``.
    """
    next_row = F.lead(F.struct(*order_by))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    lead_df = df.select(*keys, *order_by, slice_by.alias("_slice")).select(
        *keys,
        *order_by,
        next_row.over(slice_window).alias("next"),
        (F.row_number().over(slice_window) == 1).alias("_opens"),
    )
    is_slice_end = F.col("next").isNull()
    boundary_window = Window.partitionBy(*keys).orderBy(*order_by, "_closes")
    slice_ends_df = (
        lead_df.filter(F.col("_opens") | is_slice_end)
        .withColumn("_closes", is_slice_end)
        .withColumn("next", next_row.over(boundary_window))
        .filter("_closes")
    )
    return (
        lead_df.filter(~is_slice_end)
        .unionByName(slice_ends_df.drop("_closes"))
        .drop("_opens")
    )
