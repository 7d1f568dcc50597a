"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.session import scratch_path, ship_library


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps read stored rows, so nothing is computed twice, row numbers
    stay fixed, and a lost executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` rows at a time in this session.

    Spark's default of 10,000 whole documents costs each worker hundreds of
    megabytes, which it keeps for later tasks.  A smaller limit that is already set stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers and bound the batches they get."""
    ship_library(spark)
    limit_batches(spark)
