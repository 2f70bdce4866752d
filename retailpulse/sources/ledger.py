"""Reading the ledger and message tables with declared schemas.

Tables live as ``<base>/<name>.parquet`` (extract layout) or, after
:func:`retailpulse.sources.ingest.ledger_ingest`, as date-partitioned folders
``<base>/<name>/<date column>=...``.  Both read the same way: a declared
schema and Parquet, so filters on the business date prune files and reach the
scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.sources import schemas


def table_path(base_dir: str, name: str, suffix: str = ".parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, base_dir: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one table by name with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name, suffix))


@dataclass
class Ledger:
    """The five ledger tables as lazy DataFrames."""

    stores: DataFrame
    tickets: DataFrame
    cancellations: DataFrame
    credits: DataFrame
    payments: DataFrame


def read_ledger(spark: SparkSession, base_dir: str, suffix: str = ".parquet") -> Ledger:
    return Ledger(
        stores=read_table(spark, base_dir, "stores", suffix),
        tickets=read_table(spark, base_dir, "sale_tickets", suffix),
        cancellations=read_table(spark, base_dir, "cancellations", suffix),
        credits=read_table(spark, base_dir, "credits", suffix),
        payments=read_table(spark, base_dir, "payments", suffix),
    )


def scan_ledger(spark: SparkSession, base_dir: str, dates: Iterable[date], suffix: str = ".parquet") -> DataFrame:
    """Ticket rows for a set of report dates, all columns unchanged, repeats kept.

    The dates become a literal ``IN`` list on ``sale_date``: Parquet row groups
    outside it are skipped by their statistics, and a date-partitioned table
    reads only the asked folders.
    """
    wanted = sorted(set(dates))
    tickets = read_table(spark, base_dir, "sale_tickets", suffix)
    return tickets.where(F.col("sale_date").isin(*[F.lit(d) for d in wanted]))
