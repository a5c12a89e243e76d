"""Structured Streaming jobs.

Messages can arrive more than a day late and must still be counted, so no job uses a watermark. Counter jobs are
stateless: each micro-batch is reduced to mergeable partial aggregates. Stateful jobs keep keyed state on disk, in
RocksDB, and access only the keys in the current batch. In both cases the result is appended to a warehouse table
with the batch ID as its idempotency key. Replaying a committed batch is a no-op, which together with Spark's
checkpoint gives exactly-once semantics.
"""
