"""Declared schemas of the ledger and message tables.

Every reader uses these, so no job infers a schema from data.  Timestamps are
wall-clock readings without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

SALE_TICKETS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_time_s", T.IntegerType()),
    T.StructField("sale_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CANCELLATIONS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("cancel_date", T.DateType()),
    T.StructField("cause", T.StringType()),
    T.StructField("refund_down", MONEY),
    T.StructField("refund_down_rest", MONEY),
    T.StructField("refund_principal", MONEY),
    T.StructField("refund_interest", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CREDITS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("down_payment", MONEY),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("collector", T.StringType()),
    T.StructField("term_weeks", T.IntegerType()),
])

PAYMENTS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("pay_date", T.DateType()),
    T.StructField("pay_point", T.StringType()),
    T.StructField("collector", T.StringType()),
    T.StructField("principal", MONEY),
    T.StructField("interest", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REPORT_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("basis", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

ATTEMPTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("account_rank", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("is_last", T.BooleanType()),
])

ACKS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("acked_at", T.TimestampNTZType()),
])

TABLES: dict[str, T.StructType] = {
    "stores": STORES,
    "sale_tickets": SALE_TICKETS,
    "cancellations": CANCELLATIONS,
    "credits": CREDITS,
    "payments": PAYMENTS,
    "report_runs": REPORT_RUNS,
    "raw_tasks": RAW_MESSAGES,
    "raw_requests": RAW_MESSAGES,
    "attempts": ATTEMPTS,
    "acks": ACKS,
}

# Business date column of each date-partitioned ledger table.
BUSINESS_DATE = {
    "sale_tickets": "sale_date",
    "cancellations": "cancel_date",
    "payments": "pay_date",
}
