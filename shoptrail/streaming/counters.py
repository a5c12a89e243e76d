"""Core steps of the live job. Each takes a micro-batch of messages with resolved categories."""

from __future__ import annotations

from shoptrail.analytics import messages
from shoptrail.streaming.runner import MicroBatch, parallel_steps


def count_categories(batch: MicroBatch) -> None:
    """Increment counters by category description and event-time hour. Late messages update their original hour."""
    batch.append(
        batch.warehouse.category_increments, messages.to_increments(batch.rows)
    )


def count_users(batch: MicroBatch) -> None:
    """Increment counters by user and event-time hour. Like the category counters, these skip unknown categories."""
    batch.append(batch.warehouse.user_increments, messages.to_increments(batch.rows))


count_both = parallel_steps(count_categories, count_users)


def set_aside_rejects(batch: MicroBatch) -> None:
    """Quarantine messages that increment no counter, along with the rejection reason."""
    batch.append(
        batch.warehouse.rejected_messages, messages.get_rejected_messages(batch.rows)
    )


def archive_behaviors(batch: MicroBatch) -> None:
    """Archive messages as behavior rows for later batch runs."""
    batch.append(batch.warehouse.archive, messages.to_behaviors(batch.rows))


def keep_receipts(batch: MicroBatch) -> None:
    """Record each message's processing status so producers can look it up by offset."""
    batch.append(batch.warehouse.receipts, messages.receipts(batch.rows))


def print_sample(batch: MicroBatch) -> None:
    """Print the processing status of ten messages in the batch, for monitoring a running job."""
    messages.receipts(batch.rows).show(10, truncate=False)
