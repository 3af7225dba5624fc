"""gridflow: a PySpark engine for hourly electricity-grid data.

Raw API responses are landed as they arrive (bronze), validated and pivoted
into one row per hour and region that later responses overwrite (hourly
table), and summed per UTC day and region (daily tables).  Every step is a
DataFrame transformation, so Catalyst plans it and the work spreads over the
cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
