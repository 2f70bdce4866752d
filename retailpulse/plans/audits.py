"""Data quality audits of the raw extracts.

Each audit is a handful of aggregations; none pulls rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.codes import norm_code
from retailpulse.sources.ledger import Ledger


def _count_as(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(check).alias("check"), "rows")


def orphan_records_audit(ledger: Ledger) -> DataFrame:
    """Counts of rows whose references lead nowhere; always five rows."""
    tickets = ledger.tickets.select("sale_id")
    credits = ledger.credits.select("sale_id")
    stores = ledger.stores.select(norm_code("store_id").alias("store_key")).distinct()
    t = ledger.tickets.select(norm_code("store_id").alias("store_key"))
    checks = [
        _count_as(ledger.cancellations.join(tickets, "sale_id", "left_anti"), "cancellation_without_ticket"),
        _count_as(ledger.credits.join(tickets, "sale_id", "left_anti"), "credit_without_ticket"),
        _count_as(ledger.payments.join(tickets, "sale_id", "left_anti"), "payment_without_ticket"),
        _count_as(ledger.payments.join(credits, "sale_id", "left_anti"), "payment_without_credit"),
        _count_as(t.join(stores, "store_key", "left_anti"), "ticket_without_store"),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats and keys (first column) seen more than once."""
    parts = []
    for name, df in tables.items():
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        key = df.columns[0]
        keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
        parts.append(whole.select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                                  F.lit(None).cast("long").alias("repeated_keys")))
        parts.append(keys.select(F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("rows"),
                                 F.lit(None).cast("long").alias("distinct_rows"), "repeated_keys"))
    stats = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("rows"),
        F.max("distinct_rows").cast("long").alias("distinct_rows"),
        F.max("repeated_keys").cast("long").alias("repeated_keys"),
    )
    return stats.select(
        "table_name", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "repeated_keys",
    )


def late_arrivals_by_day(ledger: Ledger) -> DataFrame:
    """How many days after their business date rows reach the extract."""
    sources = [
        ("sale_tickets", ledger.tickets, "sale_date"),
        ("cancellations", ledger.cancellations, "cancel_date"),
        ("payments", ledger.payments, "pay_date"),
    ]
    parts = []
    for name, df, col in sources:
        lateness = F.datediff(F.to_date("loaded_at"), F.col(col))
        parts.append(
            df.select(F.lit(name).alias("table_name"), F.col(col).alias("business_date"), lateness.alias("late"))
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("table_name", "business_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late") >= 1).alias("late_rows"),
        F.max("late").cast("int").alias("max_lateness_days"),
    )
