"""Ledger ingest: raw extracts to typed, normalised, date-partitioned tables.

Codes are upper-cased and right-trimmed once here (empty stays empty, null
stays null), so every later filter on a code is a plain comparison.  Fact
tables are written partitioned by their business date with dynamic
partition overwrite: re-running an extract replaces the dates it holds and
never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.functions.codes import norm_code
from retailpulse.sources.ledger import read_table
from retailpulse.sources.schemas import BUSINESS_DATE
from retailpulse.sources.sinks import overwrite_partitions, overwrite_table

# Code columns normalised per table.
CODE_COLUMNS = {
    "stores": ("store_id",),
    "sale_tickets": ("store_id", "sale_type"),
    "cancellations": ("cause",),
    "credits": ("jurisdiction", "collector"),
    "payments": ("pay_point", "collector"),
}


def normalize(df: DataFrame, table: str) -> DataFrame:
    for c in CODE_COLUMNS[table]:
        df = df.withColumn(c, norm_code(c))
    return df


def ledger_ingest(spark: SparkSession, extract_dir: str, ledger_dir: str) -> DataFrame:
    """Load the five extracts, write the ledger tables, return the tickets of this extract.

    Written layout: ``<ledger_dir>/<table>/<business date column>=<day>/`` for
    tickets, cancellations and payments; stores and credits as whole tables.
    Days of earlier extracts stay in the ledger and are not returned.
    """
    for table in CODE_COLUMNS:
        df = normalize(read_table(spark, extract_dir, table), table)
        target = f"{ledger_dir.rstrip('/')}/{table}"
        if table in BUSINESS_DATE:
            overwrite_partitions(df, target, [BUSINESS_DATE[table]])
        else:
            overwrite_table(df, target)
    return normalize(read_table(spark, extract_dir, "sale_tickets"), "sale_tickets")
