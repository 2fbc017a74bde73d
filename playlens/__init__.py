"""playlens: listening-log, roster and manifest analytics on Spark.

Every operator is a plain function from DataFrames to a DataFrame built on
Spark's public DataFrame API, so Catalyst plans each query end to end.
Query entry points that read a folder of Parquet tables live in
``playlens.plans``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
