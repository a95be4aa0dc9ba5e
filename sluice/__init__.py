"""sluice: incremental analytics on service-request records with Spark.

Raw API records are landed per day, typed into an append-only bronze table, merged into a silver
table of one current row per request, and aggregated into a gold table of daily volume and
resolution time. Every step is a DataFrame transformation planned by Spark.
"""

__version__ = "0.1.0"
