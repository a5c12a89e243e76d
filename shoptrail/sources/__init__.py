"""Data sources and sinks: input tables, CSV directories, topics and the warehouse."""
