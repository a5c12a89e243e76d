"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    join_attributes,
    with_running_total,
    make_temp_column_names,
    uniform,
    text_or_empty,
    word_count,
)
from shoptrail.sources.scratch import materialize

_MIN_QUALITY = 1e-6


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up source weights by name. Unlisted sources, including null, get ``default_weight``."""
    cases = [
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default_weight)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def prose_quality(text: Column) -> Column:
    """Return a sampling weight that is 1 for plain prose and decreases with the symbol ratio, reaching 1/2 at 5%."""
    n_symbols = F.regexp_count(text, F.lit(r"[!#$%&*<>@^_|~]"))
    return 1 / (1 + 20 * n_symbols / F.greatest(F.octet_length(text), F.lit(1)))


def with_source_targets(
    sources: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size to a DataFrame with one ``source, source_size`` row per source.

    ``budget`` times the total size is allocated by weight. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed by weight (water-filling), so each gets ``min(cap, level * weight)``. Sources
    saturate in order of ``cap / weight``, and the level is the maximum over all prefixes of saturated sources.
    The unpartitioned windows process one row per source, never per document.
    """
    cap = F.col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    allocated = F.coalesce(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    remaining_weight = F.sum("weight").over(global_window) - F.coalesce(
        F.sum("weight").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0.0),
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * budget - allocated, remaining_weight
    )
    return (
        sources.withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("level", F.when(F.col("weight") > 0, level).otherwise(0.0))
        .withColumn(
            "target", F.least(cap, F.max("level").over(global_window) * F.col("weight"))
        )
        .drop("weight", "level")
    )


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 4,
    size_fn: Callable[[Column], Column] = word_count,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and ``repeats``, the row's count in the mixture.

    ``weight`` is an expression over ``source``, such as ``named_weights``; ``with_source_targets`` converts it to
    targets. Each source first contributes as many full epochs as fit in its target. For the remainder, each document
    gets the random key ``-ln(u) / quality``, and documents are selected in key order until their total size is closest
    to the remainder. This samples without replacement, weighted by ``quality`` (default ``prose_quality``). Documents
    are never split, so a source misses its target by at most half a document.

    Null, NaN and non-positive qualities are clamped to just above zero. Rows with the same id, source and text
    all count toward the size, and are selected or skipped together. The result is deterministic for a given seed.
    """
    quality = prose_quality(text_or_empty()) if quality is None else quality
    quality = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    key_columns = {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64(text_or_empty()),
    }
    projection = {
        **key_columns,
        "size": size_fn(text_or_empty()).cast("long"),
        "quality": quality,
    }
    doc_stats = materialize(
        docs.select(*(column.alias(name) for name, column in projection.items()))
        .groupBy(*key_columns)
        .agg(
            F.max("size").alias("size"),
            F.sum("size").alias("amount"),
            F.max("quality").alias("quality"),
        )
    )
    sources = doc_stats.groupBy("source").agg(
        F.sum("amount").alias("source_size"), F.avg("quality").alias("usual")
    )
    targets = materialize(with_source_targets(sources, weight, budget, max_epochs))

    sample_key = -F.log(uniform(seed, "doc_id", "text_hash")) / F.col("quality")
    # This transform preserves key order and makes the keys roughly uniform between 0 and 1.
    normalized_key = -F.expm1(-sample_key * F.col("usual"))
    with_targets = join_attributes(doc_stats, targets, {"source": F.col("source")})
    with_totals = with_running_total(
        with_targets,
        F.col("source"),
        normalized_key,
        [sample_key, "doc_id", "text_hash"],
        F.col("amount"),
        "queue",
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_sampled = F.col("queue.before") + F.col("amount") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    plan = with_totals.select(
        *key_columns,
        "size",
        "source_size",
        "target",
        (full_epochs + is_sampled.cast("long")).alias("repeats"),
    )
    return join_attributes(docs, plan, key_columns)


def apply_mixture(plan: DataFrame) -> DataFrame:
    """Replicate each row of the plan ``repeats`` times, adding a zero-based ``epoch``."""
    (epoch_col,) = make_temp_column_names(plan, "epoch")
    exploded = plan.filter(F.col("repeats") > 0).withColumn(
        epoch_col, F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return exploded.withColumn("epoch", F.col(epoch_col) - 1).drop(epoch_col)
