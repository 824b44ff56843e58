"""Session settings the jobs rely on, and locations taken from the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects; applied by :func:`configure` without touching
# anything the cluster administrator already set.
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_DEFAULTS` to settings that the application was started without."""
    started_with = spark.sparkContext.getConf()
    for key, value in JOB_DEFAULTS.items():
        if not started_with.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "campuslake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC clock)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where tables are written by default."""
    return spark.conf.get("spark.sql.warehouse.dir")
