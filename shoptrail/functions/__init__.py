"""Column expressions. All use Spark built-ins, so no rows are sent to a Python worker."""
