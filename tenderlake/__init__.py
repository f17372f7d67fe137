"""Procurement open-data analytics on Spark DataFrames.

Operators take and return DataFrames. Every report, merge and gold table is a
declarative plan, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation before each shuffle.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
