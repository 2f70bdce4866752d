"""Outstanding and overdue credit at every month end.

An account's instalments are due in equal weekly parts of the financed amount.
Payments are first summed per account and month; each account then carries
its own months, so its balance at every month end is computed within the row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.codes import norm_code
from retailpulse.functions.money import money
from retailpulse.operators.sales import cash_cancellations
from retailpulse.sources.ledger import Ledger

CENTS = "decimal(18,2)"


def credit_accounts(ledger: Ledger) -> DataFrame:
    """Credit accounts with a ticket: what was financed, over how many weeks, since when and by which store.

    Repeated ticket rows count once.  Accounts without a term or a financed
    amount are left out.
    """
    credits = ledger.credits.where("term_weeks > 0").select("sale_id", "down_payment", "term_weeks")
    tickets = ledger.tickets.select("sale_id", "store_id", "sale_date", "amount").join(credits, "sale_id", "left_semi")
    tickets = tickets.groupBy("sale_id").agg(
        *[F.min(c).alias(c) for c in ("sale_date", "amount")], F.min(norm_code("store_id")).alias("store_id"))
    financed = (F.col("amount") - F.col("down_payment")).cast(CENTS)
    return credits.join(tickets, "sale_id").withColumn("financed", financed).where("financed > 0").select(
        "sale_id", "store_id", "sale_date", "term_weeks", "financed")


def paid_by_month(payments: DataFrame, last: date) -> DataFrame:
    """Principal paid per account, as an array of months with their sums."""
    monthly = payments.where(F.col("pay_date") <= F.last_day(F.lit(last))).groupBy(
        "sale_id", F.last_day("pay_date").alias("month_end")).agg(F.sum("principal").cast(CENTS).alias("principal"))
    return monthly.where("principal is not null").groupBy("sale_id").agg(
        F.collect_list(F.struct("month_end", "principal")).alias("paid_months"))


def amount_due(financed: Column, sale_date: Column, term_weeks: Column, at: Column) -> Column:
    """The part of the financed amount due by a day: one equal share for each full week since the sale."""
    weeks = F.least(F.floor(F.datediff(at, sale_date) / 7).cast("int"), term_weeks)
    return F.round(financed * weeks / term_weeks, 2).cast(CENTS)


def credit_arrears(ledger: Ledger, first: date, last: date) -> DataFrame:
    """Open accounts, their balance and what of it is overdue, per month end and store.

    An account is open from its sale until it is paid off or its sale is
    cancelled with a refund.  Months run from that of ``first`` to that of
    ``last``.  Tickets without a store form a group of their own.
    """
    cancelled = cash_cancellations(ledger.cancellations).groupBy("sale_id").agg(F.min("cancel_date").alias("cancelled"))
    accounts = credit_accounts(ledger).join(cancelled, "sale_id", "left").join(
        paid_by_month(ledger.payments, last), "sale_id", "left")
    start = F.trunc(F.greatest("sale_date", F.lit(first)), "month")
    months = F.sequence(start, F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    end = F.col("month_end")
    balances = accounts.where(F.col("sale_date") <= F.last_day(F.lit(last))).withColumn(
        "month_end", F.explode(F.transform(months, F.last_day))).where(
        F.col("cancelled").isNull() | (F.col("cancelled") > end))
    nothing = F.lit(0).cast(CENTS)
    paid = F.aggregate(F.coalesce("paid_months", F.array()), nothing, lambda total, m: F.when(
        m["month_end"] <= end, (total + m["principal"]).cast(CENTS)).otherwise(total))
    due = amount_due(F.col("financed"), F.col("sale_date"), F.col("term_weeks"), end)
    balances = balances.withColumn("paid", paid).where("paid < financed").withColumn(
        "arrears", F.greatest(due - F.col("paid"), nothing))
    return balances.groupBy("month_end", "store_id").agg(
        F.count("*").alias("accounts"),
        money(F.sum(F.col("financed") - F.col("paid"))).alias("outstanding"),
        F.count_if(F.col("arrears") > 0).alias("late_accounts"),
        money(F.sum("arrears")).alias("overdue"))
