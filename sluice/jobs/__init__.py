"""Ready-to-run jobs over a folder of the service-request tables.

Every job takes a SparkSession and the folder holding the tables (``<folder>/<table>.parquet``)
and returns a DataFrame. Jobs that write tables create a fresh lake under the cluster's shared
``spark.checkpoint.dir`` and return what they read back from it.
"""
