"""pacelake: daily per-person activity metrics on Spark.

The library loads daily activity-tracker records (JSON exports, staged CSV batches or a flat
table), computes each person's change since their previous record, activity-level percentages,
ranked averages and trend series, and keeps a warehouse target up to date incrementally from a
date watermark.  Everything is a DataFrame function built on Spark's own operators, so the same
code runs on one machine or a cluster.
"""

__all__ = ["schemas", "workspace"]
