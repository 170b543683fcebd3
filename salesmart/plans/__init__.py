"""Batch jobs that write warehouse tables. Each can be rerun after an interruption without losing or duplicating rows."""
