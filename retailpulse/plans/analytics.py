"""Management analytics on the ledger beyond the four scheduled reports.

Close-rule figures (store, week, month, growth) reuse the signed legs of the
reports.  Money is summed as exact gross per tax divisor and rounded once.
Approximate figures use Spark's sketches (``percentile_approx`` and
``approx_count_distinct``), which merge partial results across partitions
and keep a bounded state per group however large the group grows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.calendar import WEEKDAY_LAG_DAYS, report_week, report_week_year
from retailpulse.functions.codes import norm_code
from retailpulse.functions.money import RESULT_MONEY, gross_split, is_reduced_rate, net_from_gross, zero_money
from retailpulse.operators import cash as cash_ops
from retailpulse.operators import sales as sales_ops
from retailpulse.operators.sales import Scope
from retailpulse.sources.ledger import Ledger

QUANTILE_ACCURACY = 10000  # rank error about 1 / 10000 of the group
DISTINCT_RSD = 0.01


def close_legs(ledger: Ledger, scope: Scope = rules.SHIPPED_SCOPE,
               days: Callable[[Column], Column] | None = None) -> DataFrame:
    """Legs of the close; ``days`` tests the business day and so limits the scans of both legs."""
    legs = sales_ops.signed_legs(ledger.tickets, ledger.cancellations, ledger.stores, scope)
    return sales_ops.close_legs(legs if days is None else legs.where(days(F.col("day"))))


def _net(cond: Column | None = None) -> Column:
    """Exact signed net of the legs matching ``cond``, rounded once (null when none)."""
    std, red = gross_split(F.col("sign") * F.col("amount"), F.col("reduced"), cond)
    return net_from_gross(std, red)


def _type_columns(zero_when_none: bool) -> list[Column]:
    cols = []
    for name, code in rules.TYPE_COLUMNS:
        net = _net(F.col("sale_type") == code)
        cols.append((F.coalesce(net, zero_money()) if zero_when_none else net).alias(name))
    cols.append(F.coalesce(_net(), zero_money()).alias("total"))
    return cols


def store_daily_close(ledger: Ledger, days: Callable[[Column], Column] | None = None) -> DataFrame:
    """Close figures per store and day; a cancellation counts in its ticket's store."""
    legs = close_legs(ledger, days=days)
    return legs.groupBy("store_id", "day").agg(*_type_columns(zero_when_none=True))


def weekly_sales_summary(ledger: Ledger) -> DataFrame:
    """Close net per report week, against the same week number a year earlier."""
    legs = close_legs(ledger).withColumn("week_year", report_week_year(F.col("day"))).withColumn(
        "week", report_week(F.col("day"))
    )
    w = legs.groupBy("week_year", "week").agg(
        F.coalesce(_net(), zero_money()).alias("net"),
        F.sum("sign").cast("long").alias("operations"),
        F.count_distinct("day").cast("int").alias("days"),
    )
    # The same week number a year earlier is the previous row of its week
    # number when years are consecutive; one window, no self-join.
    by_week = Window.partitionBy("week").orderBy("week_year")
    prior = F.when(F.lag("week_year").over(by_week) == F.col("week_year") - 1, F.lag("net").over(by_week))
    return w.withColumn("prior_net", prior)


def monthly_sales_by_type(ledger: Ledger) -> DataFrame:
    """Close net per month and (normalised) sale type, unlisted types included."""
    legs = close_legs(ledger)
    return legs.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "sale_type").agg(
        F.coalesce(_net(), zero_money()).alias("net"), F.sum("sign").cast("long").alias("operations")
    )


def store_growth_top10(ledger: Ledger, year: int = 2014, top: int = 10) -> DataFrame:
    """Per day of a year, the stores whose close total grew most against 364 days earlier."""
    first, last = date(year, 1, 1), date(year, 12, 31)
    compared = store_daily_close(ledger, lambda day: day.between(first - timedelta(days=WEEKDAY_LAG_DAYS), last))
    totals = compared.select("store_id", "day", "total")
    # Each store-day total counts as the current total of its day and as the
    # prior total of the day 364 days later; one aggregation pairs them.
    roles = F.array(
        F.struct(F.col("day").alias("d"), F.col("total").alias("cur"), F.lit(None).cast(RESULT_MONEY).alias("pri")),
        F.struct(F.date_add("day", WEEKDAY_LAG_DAYS).alias("d"), F.lit(None).cast(RESULT_MONEY).alias("cur"),
                 F.col("total").alias("pri")),
    )
    pairs = (
        totals.select("store_id", F.explode(roles).alias("r"))
        .select("store_id", "r.*")
        .where(F.year("d") == year)
        .groupBy("store_id", F.col("d").alias("day"))
        .agg(F.max("cur").alias("cur"), F.max("pri").alias("pri"))
    )
    # Days of the year with any close rows: some store has a current total.
    day_has_rows = F.max(F.col("cur").isNotNull().cast("int")).over(Window.partitionBy("day"))
    pairs = pairs.withColumn("_day_has_rows", day_has_rows).where("_day_has_rows = 1").select(
        "day",
        "store_id",
        F.coalesce("cur", zero_money()).cast(RESULT_MONEY).alias("total"),
        F.coalesce("pri", zero_money()).cast(RESULT_MONEY).alias("prior_total"),
    ).withColumn("growth", (F.col("total") - F.col("prior_total")).cast(RESULT_MONEY))
    order = Window.partitionBy("day").orderBy(F.col("growth").desc(), F.col("store_id").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int"), "store_id", "total", "prior_total", "growth")


def store_hourly_sales(ledger: Ledger, scope: Scope = rules.SHIPPED_SCOPE) -> DataFrame:
    """Intraday net per day, hour and store, against the same weekday a year earlier.

    A row exists for each store with counted rows in that hour on either day,
    on days when any store has some.
    """
    legs = sales_ops.signed_legs(ledger.tickets, ledger.cancellations, ledger.stores, scope)
    legs = legs.where(F.col("sale_time_s") < sales_ops.DAY_SECONDS)
    hour = F.floor(F.col("sale_time_s") / sales_ops.HOUR_SECONDS).cast("int").alias("hour")
    nets = legs.groupBy("day", hour, "store_id").agg(F.coalesce(_net(), zero_money()).alias("net"))
    none = F.lit(None).cast(RESULT_MONEY)
    roles = F.array(
        F.struct("day", F.col("net").cast(RESULT_MONEY).alias("net"), none.alias("prior")),
        F.struct(F.date_add("day", WEEKDAY_LAG_DAYS).alias("day"), none.alias("net"),
                 F.col("net").cast(RESULT_MONEY).alias("prior")))
    pairs = nets.select("hour", "store_id", F.explode(roles).alias("r")).groupBy(
        F.col("r.day").alias("day"), "hour", "store_id").agg(
        F.max("r.net").alias("current"), F.max("r.prior").alias("prior"))
    open_days = Window.partitionBy("day")
    pairs = pairs.withColumn("_open", F.max(F.col("current").isNotNull()).over(open_days)).where("_open")
    net, prior = F.coalesce("current", zero_money()), F.coalesce("prior", zero_money())
    return pairs.select("day", "hour", "store_id", net.cast(RESULT_MONEY).alias("net"),
                        prior.cast(RESULT_MONEY).alias("prior_net"), (net - prior).cast(RESULT_MONEY).alias("delta"))


def _eligible_active(ledger: Ledger) -> DataFrame:
    return sales_ops.active_store_sales(sales_ops.eligible_sales(ledger.tickets), ledger.stores)


def cancellation_rate_by_store(ledger: Ledger) -> DataFrame:
    """Share of each store's monthly sales later cancelled for commercial reasons."""
    sales = _eligible_active(ledger).select("sale_id", "store_id", "sale_date").distinct()
    cancelled = (
        sales_ops.commercial_cancellations(ledger.cancellations).select("sale_id").distinct().withColumn("c", F.lit(1))
    )
    s = sales.join(cancelled, "sale_id", "left")
    g = s.groupBy("store_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count_distinct("sale_id").alias("sales"),
        F.count_distinct(F.when(F.col("c") == 1, F.col("sale_id"))).alias("cancelled"),
    )
    return g.withColumn("rate", F.col("cancelled") / F.col("sales"))


def tax_rate_summary(ledger: Ledger) -> DataFrame:
    """Gross, net and tax per store, year and tax rate."""
    t = _eligible_active(ledger)
    reduced = is_reduced_rate(F.col("store_id"), F.col("sale_date"))
    t = t.withColumn("rate", F.when(reduced, rules.REDUCED_RATE_PCT).otherwise(rules.STANDARD_RATE_PCT))
    g = t.groupBy("store_id", F.year("sale_date").alias("year"), "rate").agg(
        F.sum("amount").cast(RESULT_MONEY).alias("gross"), F.count(F.lit(1)).alias("tickets")
    )
    divisor = F.lit(1) + F.col("rate").cast("decimal(5,2)") / F.lit(100)
    net = F.round(F.col("gross") / divisor, 2).cast(RESULT_MONEY)
    return g.select(
        "store_id", "year", F.col("rate").cast("int"), "gross", net.alias("net"),
        (F.col("gross") - net).cast(RESULT_MONEY).alias("tax"), "tickets",
    )


def collections_by_channel_day(ledger: Ledger) -> DataFrame:
    """Collections per day and channel over the whole history."""
    c = cash_ops.collection_channels(ledger.payments, ledger.credits, ledger.tickets).where(F.col("bucket").isNotNull())
    return c.groupBy("pay_date", "bucket").agg(
        F.sum("value").cast(RESULT_MONEY).alias("value"), F.count(F.lit(1)).alias("payments")
    )


def collections_by_pay_point(ledger: Ledger) -> DataFrame:
    """Raw instalment intake per reception point and month."""
    p = ledger.payments.withColumn("pay_point", norm_code("pay_point"))
    return p.groupBy("pay_point", F.year("pay_date").alias("year"), F.month("pay_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("principal"), zero_money()).cast(RESULT_MONEY).alias("principal"),
        F.coalesce(F.sum("interest"), zero_money()).cast(RESULT_MONEY).alias("interest"),
        F.count_distinct("sale_id").alias("accounts"),
    )


def account_payment_summary(ledger: Ledger) -> DataFrame:
    """Payment history per credit account (accounts without payments included)."""
    p = ledger.payments.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("principal").alias("principal"),
        F.sum("interest").alias("interest"),
        F.min("pay_date").alias("first_pay"),
        F.max("pay_date").alias("last_pay"),
    )
    c = ledger.credits.select("sale_id", "down_payment").join(p, "sale_id", "left")
    return c.select(
        "sale_id",
        "down_payment",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("principal", zero_money()).cast(RESULT_MONEY).alias("principal"),
        F.coalesce("interest", zero_money()).cast(RESULT_MONEY).alias("interest"),
        "first_pay",
        "last_pay",
    )


def cancellation_lag_quantiles(ledger: Ledger) -> DataFrame:
    """Approximate median and p90 of days from sale to cancellation, per cause."""
    pairs = sales_ops.cancelled_sales(ledger.cancellations, ledger.tickets)
    pairs = pairs.withColumn("lag", F.datediff("cancel_date", "sale_date")).withColumn("cause", norm_code("cause"))
    return pairs.groupBy("cause").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("lag", 0.5, QUANTILE_ACCURACY).cast("int").alias("p50"),
        F.percentile_approx("lag", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90"),
    )


def ticket_amount_quantiles(ledger: Ledger) -> DataFrame:
    """Approximate median and p90 ticket amount per store and month."""
    t = _eligible_active(ledger)
    return t.groupBy("store_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("amount", 0.5, QUANTILE_ACCURACY).cast("decimal(14,2)").alias("p50"),
        F.percentile_approx("amount", 0.9, QUANTILE_ACCURACY).cast("decimal(14,2)").alias("p90"),
    )


def approx_paying_accounts(ledger: Ledger) -> DataFrame:
    """Payments per day and the approximate number of distinct paying accounts."""
    return ledger.payments.groupBy("pay_date").agg(
        F.count(F.lit(1)).alias("payments"), F.approx_count_distinct("sale_id", DISTINCT_RSD).alias("accounts")
    )
