"""Batch and streaming analytics for an online shop's clickstream, built on PySpark."""
