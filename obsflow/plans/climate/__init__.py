"""Climate statistics for surface stations.

These jobs first deduplicate observations to one row per station and day with a map-side aggregate. A station
then has at most 366 rows per year regardless of refetches, so windows partitioned by station are safe from skew.
"""
