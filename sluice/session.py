"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (zoneless business times stay wall-clock),
# adaptive execution (runtime join choice, partition coalescing, skew splitting).
REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in REQUIRED.items():
        spark.conf.set(k, v)
    ship_code()
    return spark


def ship_code() -> None:
    """Python functions that run on executors (the API source, Pandas UDFs) are serialised with
    their code, so executors need not have this package installed."""
    import sluice
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sluice)


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests. On a cluster, use the cluster's session and
    call :func:`configure`; spark.checkpoint.dir then comes from the cluster."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sluice")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in REQUIRED.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ship_code()
    if checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                               or spark.sparkContext.getCheckpointDir()):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
