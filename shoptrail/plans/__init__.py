"""Named queries: functions of ``(spark, data_dir)`` that run one job or analysis on a directory of raw tables.

A query that persists its output writes to a new warehouse under ``spark.checkpoint.dir`` and returns the
rows read back from it. Where an exact result can be expressed in SQL, the ``<QUERY>_SQL`` constant below the
function holds the DuckDB reference query, and the tests compare the two.
"""
