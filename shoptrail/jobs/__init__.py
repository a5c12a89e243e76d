"""Batch jobs that maintain the warehouse tables. Each is safe to rerun after an interruption at any point."""
