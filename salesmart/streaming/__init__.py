"""Structured Streaming jobs.

Sales can arrive weeks late and must not be dropped, so no job uses a watermark. Small, bounded state
is kept in Spark's state store. State that grows with sales volume is kept in warehouse tables, which
are read and updated incrementally.
"""
