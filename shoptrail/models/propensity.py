"""Predict a user's purchase probability for a given day with logistic regression on the preceding days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.domain import BEHAVIORS
from shoptrail.functions.counters import total, type_counts
from shoptrail.sources.scratch import materialize


def _build_examples(
    behaviors: DataFrame, target_day: date, training_days: int
) -> DataFrame:
    """Build one row per recent cutoff date (``morning``) and user seen before it.

    Each row holds the user's activity before that date and whether the user made a purchase on it.
    """
    before_cutoff = F.col("day") < F.col("morning")
    bought = F.col("buy") > 0
    cutoff_dates = F.sequence(
        F.greatest("day", F.lit(target_day - timedelta(days=training_days))),
        F.lit(target_day),
    )
    return (
        behaviors.filter(F.col("day") <= target_day)
        .groupBy("user_id", "day")
        .agg(*type_counts())
        .withColumn("morning", F.explode(cutoff_dates))
        .groupBy("user_id", "morning")
        .agg(
            *(
                total(F.when(before_cutoff, F.col(behavior))).alias(behavior)
                for behavior in BEHAVIORS
            ),
            F.count_if(before_cutoff).alias("active_days"),
            F.count_if(before_cutoff & bought).alias("buying_days"),
            F.min("day").alias("first_seen"),
            F.max(F.when(before_cutoff, F.col("day"))).alias("last_seen"),
            F.bool_or(~before_cutoff & bought).alias("bought"),
        )
        .filter(F.col("active_days") > 0)
    )


def _with_features(examples: DataFrame, history_start: date) -> DataFrame:
    """Add ``features``, normalizing counts to daily rates so that short and long histories are comparable."""
    history_days = F.datediff("morning", F.lit(history_start))
    rates = [
        F.log1p(F.col(name) / history_days)
        for name in (*BEHAVIORS, "active_days", "buying_days")
    ]
    return examples.withColumn(
        "features",
        array_to_vector(F.array(*rates, F.log(F.datediff("morning", "last_seen")))),
    )


def buy_probability(
    behaviors: DataFrame, target_day: date, training_days: int = 4
) -> DataFrame:
    """Predict the ``probability`` of a purchase on ``target_day`` for every user seen before it.

    The model is trained on the last ``training_days`` days, each with features from its own prior history. Rows
    from the target day only populate the ``bought`` column, which can be used to evaluate the predictions.
    """
    examples = materialize(_build_examples(behaviors, target_day, training_days))
    training = examples.filter(F.col("morning") < target_day).withColumn(
        "label", F.col("bought").cast("double")
    )
    users = examples.filter(F.col("morning") == target_day)
    num_rows, positives, history_start = training.agg(
        F.count("*"), F.count_if("bought"), F.min("first_seen")
    ).first()

    if 0 < positives < num_rows:
        # Regularization weakens as the training set grows, like a fixed prior on the weights.
        model = LogisticRegression(regParam=20 / num_rows, maxIter=50).fit(
            _with_features(training, history_start)
        )
        users = model.transform(_with_features(users, history_start))
        prob = vector_to_array(F.col("probability"))[1]
    else:
        prob = F.lit((positives + 1) / (num_rows + 2))
    return users.select(
        "user_id",
        F.col("buy").alias("earlier_buys"),
        "bought",
        F.round(prob, 6).alias("probability"),
    )
