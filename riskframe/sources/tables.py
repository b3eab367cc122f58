"""Access to the stored tables of a data folder, and session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def append_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to table ``name`` in ``data_dir``, which is created if missing.

    A table stored as a single file cannot be appended to.
    """
    df.write.mode("append").parquet(table_path(data_dir, name))


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so formatted times and dates are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it arrives in fewer partitions than cores.

    A large table arrives in many partitions and is returned unchanged; a
    small one stored as a single row group would otherwise be parsed by one
    task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
