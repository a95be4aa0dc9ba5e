"""What the Python functions of this package need from a session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import ship_code

#: Rows that Spark hands to a Python function at once. Texts can be long, and a batch lies in memory
#: on both sides, so it is smaller than Spark's default of 10,000.
BATCH_ROWS = 1000
#: Bytes after which a batch is closed early, so that a run of very long texts does not lie in memory at once.
BATCH_BYTES = 32 << 20


def prepare(df: DataFrame) -> None:
    ship_code()
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
