"""Encoding, decoding and validation of streaming behavior messages.

A message value is a JSON object with the three ids as strings and one boolean flag per behavior. The
functions work the same way on a retained topic, a stream and a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.categories import with_category_name
from shoptrail.analytics.cleaning import with_dates
from shoptrail.domain import FLAGS, HOUR, ID_COLUMNS, MESSAGE_KEY, MICROS_PER_SECOND
from shoptrail.functions.counters import any_flag, flag_increments
from shoptrail.functions.parsing import with_computed_once, with_json_object
from shoptrail.functions.text import all_non_empty
from shoptrail.functions.times import round_down
from shoptrail.operators.ordered import with_running_aggregates

# Flags are parsed as variants, so a flag of the wrong type reads as false without affecting other fields.
RECORD_SCHEMA = ", ".join(
    [f"{name} string" for name in ID_COLUMNS]
    + [f"{flag} variant" for flag in FLAGS.values()]
)

# Matches the exact format that ``encode_forms`` produces when no id needs escaping.
_PLAIN_FIELD_PATTERNS = [
    *(rf'"{name}":"[\w-]*+"' for name in ID_COLUMNS),
    *(f'"{flag}":(?:true|false)' for flag in FLAGS.values()),
]
_PLAIN_MESSAGE_PATTERN = r"\A\{" + ",".join(_PLAIN_FIELD_PATTERNS) + r"\}\z"
# Index of each field's value after splitting such a message on double quotes.
_FIELD_POSITIONS = {
    "user_id": 3,
    "item_id": 7,
    "category_id": 11,
    "pv_val": 14,
    "fav_val": 16,
    "cart_val": 18,
    "buy_val": 20,
}

# Log prefixes for unknown-category and counted messages. The ids are appended without a leading space.
_UNKNOWN_CATEGORY_LOG_PREFIX = "No category for id"
_COUNTED_LOG_PREFIX = "finished increment for"

_MESSAGE_COLUMNS = (*MESSAGE_KEY, "msg_time", "msg_value")
_OFFSETS_PER_SLICE = 1 << 16


def encode_forms(forms: DataFrame) -> DataFrame:
    """Encode each form with all three ids as a message. Any non-empty checkbox value, even ``0``, sets its flag."""
    record = F.struct(
        *ID_COLUMNS,
        *(all_non_empty(checkbox).alias(flag) for checkbox, flag in FLAGS.items()),
    )
    return forms.filter(all_non_empty(*ID_COLUMNS)).select(
        "request_id", "requested_at", F.to_json(record).alias("msg_value")
    )


def get_rejected_forms(forms: DataFrame) -> DataFrame:
    """Return the forms that ``encode_forms`` drops, with their missing id columns listed in ``missing``."""
    missing_ids = F.concat_ws(
        ",", *(F.when(~all_non_empty(name), name) for name in ID_COLUMNS)
    )
    return forms.filter(~all_non_empty(*ID_COLUMNS)).select(
        "request_id", *ID_COLUMNS, missing_ids.alias("missing")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message into ids, flags, ``well_formed``, and the timestamps ``sent_micros`` and ``sent_second``.

    Only the JSON literal ``true`` sets a flag. A value that is not a single complete JSON object yields null
    ids and false flags.

    Nearly all messages exactly match the format that the shop publishes. These take a fast path that splits
    on double quotes, and only the rest fall back to the slower JSON parser.
    """
    value, is_plain, record, tokens = map(
        F.col, ("msg_value", "plain", "record", "pieces")
    )
    parsed = (
        messages.transform(
            with_computed_once,
            "plain",
            value.rlike(_PLAIN_MESSAGE_PATTERN).eqNullSafe(True),
        )
        .transform(with_json_object, F.when(~is_plain, value), RECORD_SCHEMA, "record")
        .transform(with_computed_once, "pieces", F.when(is_plain, F.split(value, '"')))
    )

    def is_flag_set(flag: str) -> Column:
        return F.coalesce(
            tokens[_FIELD_POSITIONS[flag]].startswith(":true"),
            F.to_json(record[flag]).eqNullSafe("true"),
        )

    return parsed.select(
        *_MESSAGE_COLUMNS,
        F.unix_micros("msg_time").alias("sent_micros"),
        F.unix_seconds("msg_time").alias("sent_second"),
        (is_plain | record.isNotNull()).alias("well_formed"),
        *(
            F.coalesce(tokens[_FIELD_POSITIONS[name]], record[name]).alias(name)
            for name in ID_COLUMNS
        ),
        *(is_flag_set(flag).alias(flag) for flag in FLAGS.values()),
    )


def is_valid_record() -> Column:
    """Check that a decoded message has user and category ids, the only ids the counters require."""
    return all_non_empty("user_id", "category_id")


def is_valid_item_record() -> Column:
    """Check that a decoded message has user, item and category ids."""
    return all_non_empty(*ID_COLUMNS)


def resolve_categories(records: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Add ``category_desc`` to decoded messages, and the first rejection ``reason`` to those that update no counter.

    Only rejected messages keep their ``msg_value``, since it accounts for most of a message's size.
    """
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~is_valid_record(), "missing_id")
        .when(F.col("category_desc").isNull(), "unknown_category")
        .when(~any_flag(), "no_flags")
    )
    resolved = with_category_name(records, category_lookup, "left").withColumn(
        "reason", reason
    )
    return resolved.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )


def _format_log_message() -> Column:
    reason = F.col("reason")
    return (
        F.when(
            reason.isNull(),
            F.concat(F.lit(_COUNTED_LOG_PREFIX), "category_id", F.lit(" "), "user_id"),
        )
        .when(
            reason == "unknown_category",
            F.concat(F.lit(_UNKNOWN_CATEGORY_LOG_PREFIX), "category_id"),
        )
        .alias("note")
    )


def to_increments(resolved: DataFrame) -> DataFrame:
    """Convert resolved messages that passed validation into counter increments, each with its hour bucket."""
    return resolved.filter(F.col("reason").isNull()).select(
        *MESSAGE_KEY,
        "sent_micros",
        round_down("sent_second", HOUR).alias("hour_second"),
        "category_desc",
        "user_id",
        *flag_increments(),
    )


def get_rejected_messages(resolved: DataFrame) -> DataFrame:
    """Return the resolved messages that ``to_increments`` drops, with their raw payload and rejection reason."""
    return resolved.filter(F.col("reason").isNotNull()).select(
        *_MESSAGE_COLUMNS, "reason", _format_log_message()
    )


def receipts(resolved: DataFrame) -> DataFrame:
    """Return each resolved message's processing ``outcome``: ``counted`` or its rejection reason."""
    outcome = F.coalesce("reason", F.lit("counted")).alias("outcome")
    return resolved.select(
        *MESSAGE_KEY, outcome, "category_desc", _format_log_message()
    )


def to_behaviors(records: DataFrame) -> DataFrame:
    """Explode decoded messages with all three ids into one behavior row per set flag, timestamped at send time."""
    behavior_types = F.array(
        *(F.when(F.col(flag), behavior) for behavior, flag in FLAGS.items())
    )
    exploded = records.filter(is_valid_item_record()).select(
        *MESSAGE_KEY,
        *ID_COLUMNS,
        F.explode(behavior_types).alias("behavior_type"),
        F.col("sent_second").alias("behavior_timestamp"),
    )
    return with_dates(exploded.filter(F.col("behavior_type").isNotNull()))


def compute_lateness(
    messages: DataFrame, late_seconds: int = 2, very_late_seconds: int = HOUR
) -> DataFrame:
    """Summarize per partition how far messages lag behind the running maximum event time, in offset order."""
    sent_micros = F.unix_micros("msg_time")
    event_times = messages.select(
        *MESSAGE_KEY, sent_micros.alias("sent"), sent_micros.alias("latest")
    )
    offset_bucket = round_down("msg_offset", _OFFSETS_PER_SLICE)
    delay_micros = F.col("latest") - F.col("sent")
    return (
        with_running_aggregates(
            event_times,
            ["msg_partition"],
            ["msg_offset"],
            offset_bucket,
            {"latest": F.max},
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(delay_micros > late_seconds * MICROS_PER_SECOND).alias(
                "late_count"
            ),
            F.count_if(delay_micros > very_late_seconds * MICROS_PER_SECOND).alias(
                "very_late_count"
            ),
            F.max(delay_micros).alias("max_late_micros"),
        )
    )
