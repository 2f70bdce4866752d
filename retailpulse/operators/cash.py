"""Cash-flow operators: money taken at sale, refunds and instalment collections.

Cash flow keeps tax, ignores store activity and scope, and has no positive
amount test.  A null part of a refund or payment voids that row's value, and
sums skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.codes import norm_code, starts_with_any
from retailpulse.operators.sales import CANCEL_COLUMNS, HOUR_SECONDS, TICKET_COLUMNS, cash_cancellations


def sale_bucket(sale_type: Column) -> Column:
    """Cash-flow bucket of a normalised sale type; null for types that take no cash."""
    return (
        F.when(sale_type == "0E", F.lit("cash"))
        .when(sale_type == "0T", F.lit("card"))
        .when(sale_type == "0D", F.lit("cash_balance"))
        .when(sale_type.startswith("1"), F.lit("down_payments"))
    )


def sales_with_credit(tickets: DataFrame, credits: DataFrame) -> DataFrame:
    """Every ticket row with its credit's down payment (null without a credit)."""
    c = credits.select("sale_id", "down_payment")
    return tickets.select(*TICKET_COLUMNS).join(c, "sale_id", "left").select(*TICKET_COLUMNS, "down_payment")


def sale_receipts(tickets: DataFrame, credits: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cash taken at sale per ticket: full amount for cash and card, down payment otherwise.

    ``carry`` names more ticket columns to keep.
    """
    t = tickets.select("sale_id", "sale_date", "sale_time_s", norm_code("sale_type").alias("sale_type"), "amount", *carry)
    t = t.withColumn("bucket", sale_bucket(F.col("sale_type"))).where(F.col("bucket").isNotNull())
    c = credits.select("sale_id", "down_payment")
    joined = t.join(c, "sale_id", "left")
    value = F.when(F.col("bucket").isin("cash", "card"), F.col("amount")).otherwise(F.col("down_payment"))
    return joined.select("sale_id", "sale_date", "sale_time_s", "bucket", value.cast("decimal(14,2)").alias("value"), *carry)


def refund_outflows(cancellations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Refunds of non-A1 cancellations, negated, in the original sale type's bucket."""
    c = cash_cancellations(cancellations).select(*CANCEL_COLUMNS)
    t = tickets.select("sale_id", "sale_time_s", sale_bucket(norm_code("sale_type")).alias("bucket")).where(
        F.col("bucket").isNotNull()
    )
    parts = F.col("refund_down") + F.col("refund_down_rest") + F.col("refund_principal") + F.col("refund_interest")
    return c.join(t, "sale_id", "inner").select(
        "sale_id", "cancel_date", "sale_time_s", "bucket", (-parts).cast("decimal(14,2)").alias("value")
    )


def payments_with_account(payments: DataFrame, credits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each payment with its credit account and every ticket row of its sale."""
    p = payments.select("sale_id", "pay_date", "pay_point", "collector", "principal", "interest")
    c = credits.select(
        "sale_id", "jurisdiction", F.col("collector").alias("credit_collector"), "down_payment"
    )
    t = tickets.select("sale_id", "store_id", "sale_type")
    return p.join(c, "sale_id", "inner").join(t, "sale_id", "inner")


def eligible_payments(payments: DataFrame, credits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Payments counted as collections: not taken at a call centre or CD02, on a TC store ticket."""
    p = payments.where(
        ~starts_with_any(norm_code("pay_point"), rules.EXCLUDED_PAY_POINT_PREFIXES)
        & ~norm_code("pay_point").isin(*rules.EXCLUDED_PAY_POINTS)
    )
    t = tickets.select("sale_id", "store_id").where(norm_code("store_id").startswith(rules.COLLECTION_STORE_PREFIX))
    c = credits.select("sale_id", "jurisdiction", F.col("collector").alias("credit_collector"))
    return (
        p.select("sale_id", "pay_date", "pay_point", "collector", "principal", "interest")
        .join(c, "sale_id", "inner")
        .join(t, "sale_id", "inner")
    )


def channel_bucket(jurisdiction: Column, collector: Column, credit_collector: Column) -> Column:
    """Collection channel of a payment.

    Jurisdiction I goes to the adjudicated portfolio.  Otherwise the payment's
    collector, or the credit's when the payment's is empty, picks the channel
    by its first letter.  A null jurisdiction or null chosen collector has no
    channel.
    """
    j = norm_code(jurisdiction)
    pay = norm_code(collector)
    chosen = F.when(pay == "", norm_code(credit_collector)).otherwise(pay)
    letter = F.substring(chosen, 1, 1)
    by_letter = F.lit(rules.OTHER_CHANNEL)
    for code, name in reversed(rules.CHANNEL_BY_LETTER):
        by_letter = F.when(letter == code, F.lit(name)).otherwise(by_letter)
    return (
        F.when(j.isNull(), F.lit(None).cast("string"))
        .when(j == rules.ADJUDICATED_JURISDICTION, F.lit(rules.ADJUDICATED_CHANNEL))
        .when(chosen.isNull(), F.lit(None).cast("string"))
        .otherwise(by_letter)
    )


def collection_channels(payments: DataFrame, credits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Eligible payments with their channel and value (principal + interest)."""
    e = eligible_payments(payments, credits, tickets)
    return e.select(
        "sale_id",
        "pay_date",
        norm_code("pay_point").alias("pay_point"),
        channel_bucket(F.col("jurisdiction"), F.col("collector"), F.col("credit_collector")).alias("bucket"),
        (F.col("principal") + F.col("interest")).cast("decimal(14,2)").alias("value"),
    )


# Hour given to whole-day collections in the cash hour grid: before any sale
# hour, so a report at any hour counts the day's collections.
WHOLE_DAY_HOUR = -1


def cash_rows(tickets: DataFrame, cancellations: DataFrame, payments: DataFrame, credits: DataFrame,
              lookup_tickets: DataFrame | None = None) -> DataFrame:
    """Every cash movement as (day, hour, bucket, value), looking tickets up once.

    Receipts come from the tickets themselves.  Refunds and collections both
    need the ticket they refer to (its type and time, or its store), so they
    are unioned and joined to the tickets in a single join.  Refunds carry
    their ticket's sale hour; collections carry ``WHOLE_DAY_HOUR``.
    ``lookup_tickets`` (default ``tickets``) is where refunds and payments
    find their tickets.  ``loaded_at`` is when the last row that a movement
    needs was loaded; credits do not count for it.
    """
    lookup = tickets if lookup_tickets is None else lookup_tickets
    receipts = sale_receipts(tickets, credits, ("loaded_at",)).select(
        F.col("sale_date").alias("day"), "sale_time_s", "bucket", "value", "loaded_at"
    )
    refunds = cash_cancellations(cancellations).select(
        "sale_id",
        F.col("cancel_date").alias("day"),
        F.lit(True).alias("at_sale_time"),
        F.lit(None).cast("string").alias("channel"),
        (-(F.col("refund_down") + F.col("refund_down_rest") + F.col("refund_principal") + F.col("refund_interest")))
        .cast("decimal(14,2)")
        .alias("value"),
        F.col("loaded_at").alias("row_loaded_at"),
    )
    pay = payments.where(
        ~starts_with_any(norm_code("pay_point"), rules.EXCLUDED_PAY_POINT_PREFIXES)
        & ~norm_code("pay_point").isin(*rules.EXCLUDED_PAY_POINTS)
    ).join(credits.select("sale_id", "jurisdiction", F.col("collector").alias("credit_collector")), "sale_id", "inner")
    collections = pay.select(
        "sale_id",
        F.col("pay_date").alias("day"),
        F.lit(False).alias("at_sale_time"),
        channel_bucket(F.col("jurisdiction"), F.col("collector"), F.col("credit_collector")).alias("channel"),
        (F.col("principal") + F.col("interest")).cast("decimal(14,2)").alias("value"),
        F.col("loaded_at").alias("row_loaded_at"),
    )
    t = lookup.select(
        "sale_id",
        "loaded_at",
        "sale_time_s",
        sale_bucket(norm_code("sale_type")).alias("type_bucket"),
        norm_code("store_id").startswith(rules.COLLECTION_STORE_PREFIX).alias("collection_store"),
    )
    referred = refunds.unionByName(collections).join(t, "sale_id", "inner")
    referred = referred.where(
        F.when(F.col("at_sale_time"), F.col("type_bucket").isNotNull()).otherwise(F.coalesce("collection_store", F.lit(False)))
    ).select(
        "day",
        F.when(F.col("at_sale_time"), F.col("sale_time_s")).alias("sale_time_s"),
        F.when(F.col("at_sale_time"), F.col("type_bucket")).otherwise(F.col("channel")).alias("bucket"),
        "value",
        F.greatest("loaded_at", "row_loaded_at").alias("loaded_at"),
        "at_sale_time",
    )
    return receipts.withColumn("at_sale_time", F.lit(True)).unionByName(referred).select(
        "day",
        F.when(F.col("at_sale_time"), F.floor(F.col("sale_time_s") / HOUR_SECONDS)).otherwise(F.lit(WHOLE_DAY_HOUR))
        .cast("int")
        .alias("hour"),
        "sale_time_s",
        "at_sale_time",
        "bucket",
        "value",
        "loaded_at",
    )
