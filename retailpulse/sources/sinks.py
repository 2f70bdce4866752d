"""Writing result tables.

Tables that a job computes whole per partition use dynamic partition overwrite:
partitions without new rows are never touched, and a re-run never appends
twice.  Spark sizes the writers from the data (a rebalance before the write), so a
large partition gets many files and a small one gets one.  Tables that keep
the rows of earlier runs are in :mod:`retailpulse.sources.upserts`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partition column of the tables that are stored batch by batch.
PERIOD = "period"
#: Conditions that Spark reports for a folder nothing was written to.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in ``df`` and keep every other partition."""
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole (small) table, such as the store master."""
    df.write.mode("overwrite").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet.

    Any other failure is raised: a table that cannot be read is not an empty one.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if (error.getCondition() or "").partition(".")[0] in NOTHING_WRITTEN:
            return None
        raise


def month_of(day: Column) -> Column:
    """The period of a day or timestamp: its month, or ``none``."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))
