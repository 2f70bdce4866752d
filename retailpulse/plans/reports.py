"""The four management reports, answered for any number of runs in one job.

Each report reduces the ledger to a small per-day (and per-hour) frame
first, then joins the runs to it on the run's day and hour.  The join sides
are bounded by the calendar, not by the ledger, and adaptive execution
broadcasts them once their real size is known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.money import RESULT_MONEY, net_from_gross, zero_money
from retailpulse.operators import cash as cash_ops
from retailpulse.operators.grids import TYPE_BUCKETS, cash_grid, intraday_grid, sales_grid, type_grid
from retailpulse.operators.sales import Scope, signed_legs
from retailpulse.plans.render import by_type_text, cash_flow_text, intraday_text
from retailpulse.plans.runs import distinct_runs, with_calendar, with_labels
from retailpulse.session import checkpoint_dir
from retailpulse.sources.ledger import Ledger


@dataclass
class SalesFacts:
    """Hour grids of the sales reports, built from one set of legs.

    A grid with a column ``as_of`` holds the figures as known at that instant,
    and each run reads those of its own.
    ``grid``, if given, holds both grids (at most 25 rows per day); jobs that
    answer several reports compute it once.
    """

    atoms: DataFrame | None = None
    grid: DataFrame | None = None

    @property
    def intraday(self) -> DataFrame:
        return intraday_grid(self.atoms) if self.grid is None else self.grid.where(F.col("hour") <= 23)

    @property
    def by_type(self) -> DataFrame:
        return type_grid(self.atoms) if self.grid is None else self.grid


def compared_days(runs: DataFrame) -> DataFrame:
    """The distinct days that runs report on or compare with."""
    days = with_calendar(runs).select(F.explode(F.array("report_day", "prior_day")).alias("day"))
    return days.where(F.col("day").isNotNull()).distinct()


def on_days(df: DataFrame, date_col: str, days: DataFrame | None) -> DataFrame:
    """Rows dated on one of the days; on a date-partitioned table only those folders are read."""
    if days is None:
        return df
    return df.join(days.select(F.col("day").alias(date_col)), date_col, "left_semi").select(df.columns)


def sales_legs(ledger: Ledger, scope: Scope = rules.SHIPPED_SCOPE,
               days: DataFrame | None = None) -> DataFrame:
    """Signed legs booked on the given days; cancellations find their tickets of any date."""
    return signed_legs(
        on_days(ledger.tickets, "sale_date", days),
        on_days(ledger.cancellations, "cancel_date", days),
        ledger.stores,
        scope,
        reversal_tickets=None if days is None else ledger.tickets,
    )


def sales_facts(
    ledger: Ledger, scope: Scope = rules.SHIPPED_SCOPE, days: DataFrame | None = None
) -> SalesFacts:
    """Facts of a single sales report, limited to the days it asks for."""
    legs = sales_legs(ledger, scope, days)
    return SalesFacts(atoms=legs.select("day", "sign", "sale_time_s", "sale_type", "reduced", F.lit(1).alias("n"),
                                        F.col("amount").alias("gross")))


def shared_sales_facts(
    ledger: Ledger, scope: Scope = rules.SHIPPED_SCOPE, days: DataFrame | None = None
) -> SalesFacts:
    """Facts for several sales reports: both hour grids, computed once and checkpointed."""
    checkpoint_dir(ledger.tickets.sparkSession)
    return SalesFacts(grid=sales_grid(sales_legs(ledger, scope, days)).checkpoint())


def _pct(current: Column, prior: Column) -> Column:
    """(current / prior - 1) * 100 as a double; null when prior is 0 or null."""
    ratio = F.try_divide(current.cast("double"), F.when(prior != 0, prior.cast("double")))
    return (ratio - 1.0) * 100.0


# ---------------------------------------------------------------- intraday


INTRADAY_COLUMNS = [
    "run_id",
    "report_day",
    "prior_day",
    "report_hour",
    "current_net",
    "prior_net",
    "delta",
    "pct",
    "message",
]


def known_at(grid: DataFrame) -> list[str]:
    """The column that says when a grid's figures were known, if it has one."""
    return [c for c in grid.columns if c == "as_of"]


def both_days(runs: DataFrame, grid: DataFrame, grid_hour: Column, columns: list[str]) -> DataFrame:
    """Grid figures of each run's report day and prior day, joined to the grid once.

    Each run becomes two (day, grid hour) keys, the keys are joined to the
    grid in one join, and the figures fold back to one row per run as
    ``<col>`` (report day) and ``prior_<col>``.  Reading the grid once keeps
    the ledger scan under it to a single pass.
    """
    instant = known_at(grid)
    keys = runs.select(
        "run_id",
        *instant,
        grid_hour.alias("_grid_hour"),
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("_current"), F.col("report_day").alias("day")),
                F.struct(F.lit(False).alias("_current"), F.col("prior_day").alias("day")),
            )
        ).alias("_k"),
    ).select("run_id", *instant, "_grid_hour", "_k.*")
    g = grid.select("day", *instant, F.col("hour").alias("_grid_hour"), *columns)
    joined = keys.join(g, ["day", "_grid_hour", *instant], "left")
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("_current"), F.col(c))).alias(c))
        aggs.append(F.max(F.when(~F.col("_current"), F.col(c))).alias(f"prior_{c}"))
    return joined.groupBy("run_id").agg(*aggs)


def intraday_totals(runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Adds current_net / prior_net (and operations) to runs with report_day, prior_day, report_hour."""
    figures = both_days(runs, grid, F.col("report_hour") - 1, ["running_net", "running_ops"])
    r = runs.join(figures, "run_id", "left")
    return r.withColumns(
        {
            "current_net": F.coalesce("running_net", zero_money()).cast(RESULT_MONEY),
            "prior_net": F.coalesce("prior_running_net", zero_money()).cast(RESULT_MONEY),
            "current_ops": F.coalesce("running_ops", F.lit(0)).cast("long"),
            "prior_ops": F.coalesce("prior_running_ops", F.lit(0)).cast("long"),
        }
    ).drop("running_net", "prior_running_net", "running_ops", "prior_running_ops")


def intraday_sales(
    ledger: Ledger,
    report_runs: DataFrame,
    scope: Scope = rules.SHIPPED_SCOPE,
    facts: SalesFacts | None = None,
    labels: rules.Labels = rules.LABELS,
) -> DataFrame:
    """Per intraday run: net sales less commercial cancellations before the run's hour."""
    asked = distinct_runs(report_runs, "intraday")
    facts = facts or sales_facts(ledger, scope, compared_days(asked))
    runs = with_labels(with_calendar(asked), labels)
    r = intraday_totals(runs, facts.intraday)
    delta = (F.col("current_net") - F.col("prior_net")).cast(RESULT_MONEY)
    r = r.withColumns({"delta": delta, "pct": _pct(F.col("current_net"), F.col("prior_net"))})
    message = intraday_text(
        F.col("report_hour"),
        F.col("legend"),
        F.year("prior_day"),
        F.year("report_day"),
        F.col("current_net"),
        F.col("prior_net"),
        F.col("delta"),
        F.col("pct"),
        labels,
    )
    return r.withColumn("message", message).select(*INTRADAY_COLUMNS)


def intraday_message(ledger: Ledger, report_runs: DataFrame) -> DataFrame:
    """The chat text of each intraday result."""
    return intraday_sales(ledger, report_runs).select("run_id", "message")


def zero_fill_periods(ledger: Ledger, report_runs: DataFrame, facts: SalesFacts | None = None) -> DataFrame:
    """Both compared days of each intraday run, zero when a day has no rows."""
    asked = distinct_runs(report_runs, "intraday")
    facts = facts or sales_facts(ledger, days=compared_days(asked))
    runs = with_calendar(asked)
    r = intraday_totals(runs, facts.intraday)
    roles = F.array(
        F.struct(F.lit("current").alias("role"), F.col("report_day").alias("day"),
                 F.col("current_ops").alias("operations"), F.col("current_net").alias("net")),
        F.struct(F.lit("prior").alias("role"), F.col("prior_day").alias("day"),
                 F.col("prior_ops").alias("operations"), F.col("prior_net").alias("net")),
    )
    return r.select("run_id", F.explode(roles).alias("p")).select("run_id", "p.*")


def period_variation(ledger: Ledger, report_runs: DataFrame, facts: SalesFacts | None = None) -> DataFrame:
    """Difference, percent, sign and show-percent flag of each intraday run."""
    z = zero_fill_periods(ledger, report_runs, facts)
    r = z.groupBy("run_id").agg(
        F.max(F.when(F.col("role") == "current", F.col("net"))).alias("current"),
        F.max(F.when(F.col("role") == "prior", F.col("net"))).alias("prior"),
    )
    delta = (F.col("current") - F.col("prior")).cast(RESULT_MONEY)
    return r.select(
        "run_id",
        "current",
        "prior",
        delta.alias("delta"),
        _pct(F.col("current"), F.col("prior")).alias("pct"),
        F.when(delta > 0, F.lit("+")).otherwise(F.lit("")).alias("sign"),
        ((F.col("current") >= 0) & (F.col("prior") >= 0)).alias("show_pct"),
    )


def hourly_running_totals(ledger: Ledger, facts: SalesFacts | None = None) -> DataFrame:
    """Dense hour grid per day: net in each hour and the running total through it."""
    facts = facts or sales_facts(ledger)
    return facts.intraday.select("day", "hour", "hour_net", "running_net")


# ------------------------------------------------------------ by type / close

TYPE_NAMES = [name for name, _ in rules.TYPE_COLUMNS]


def type_figures(grid: DataFrame, prefix: str) -> DataFrame:
    """Grid rows as rounded type figures; every figure null where no rows counted."""
    cols = [F.col("day"), F.col("hour"), *known_at(grid)]
    for b in TYPE_BUCKETS:
        net = net_from_gross(F.col(f"{b}_std"), F.col(f"{b}_red"))
        cols.append(F.when(F.col("rows") > 0, net).cast(RESULT_MONEY).alias(f"{prefix}{b}"))
    return grid.select(*cols)


def sales_by_type(ledger: Ledger, facts: SalesFacts | None = None) -> DataFrame:
    """Whole-day net sales per type column and in total, for every day with rows."""
    facts = facts or sales_facts(ledger)
    f = type_figures(facts.by_type.where(F.col("hour") == 24), "")
    return f.where(F.col("total").isNotNull()).select("day", *TYPE_NAMES, "total")


BY_TYPE_FIGURES = [f"prior_{b}" for b in TYPE_BUCKETS] + list(TYPE_BUCKETS)


def type_report(runs: DataFrame, grid: DataFrame, hour_of_run: Column) -> DataFrame:
    """Runs with both days' type figures read at a grid hour, plus delta and pct."""
    figures = both_days(runs, type_figures(grid, ""), hour_of_run, list(TYPE_BUCKETS))
    r = runs.join(figures, "run_id", "left")
    return r.withColumns(
        {
            "delta": (F.col("total") - F.col("prior_total")).cast(RESULT_MONEY),
            "pct": _pct(F.col("total"), F.col("prior_total")),
        }
    )


def intraday_sales_by_type(
    ledger: Ledger,
    report_runs: DataFrame,
    scope: Scope = rules.SHIPPED_SCOPE,
    facts: SalesFacts | None = None,
    labels: rules.Labels = rules.LABELS,
) -> DataFrame:
    """Per by-type intraday run: type figures before the run's hour for both days."""
    asked = distinct_runs(report_runs, "intraday_by_type")
    facts = facts or sales_facts(ledger, scope, compared_days(asked))
    runs = with_labels(with_calendar(asked), labels)
    r = type_report(runs, facts.by_type, F.col("report_hour") - 1)
    r = r.withColumn("message", by_type_text(F.col("report_hour"), F.col("legend"), labels))
    return r.select("run_id", "report_day", "prior_day", "report_hour", *BY_TYPE_FIGURES, "delta", "pct", "message")


def daily_close(
    ledger: Ledger,
    report_runs: DataFrame,
    scope: Scope = rules.SHIPPED_SCOPE,
    facts: SalesFacts | None = None,
    labels: rules.Labels = rules.LABELS,
) -> DataFrame:
    """Per close run: whole-day type figures for both days and their difference."""
    asked = distinct_runs(report_runs, "close")
    facts = facts or sales_facts(ledger, scope, compared_days(asked))
    runs = with_labels(with_calendar(asked), labels)
    r = type_report(runs, facts.by_type, F.lit(24))
    r = r.withColumn("message", by_type_text(None, F.col("legend"), labels))
    return r.select("run_id", "report_day", "prior_day", *BY_TYPE_FIGURES, "delta", "pct", "message")


# ------------------------------------------------------------------ cash flow


@dataclass
class CashFacts:
    """Hour grid (day, hour -1..23) of the eleven cash buckets, perhaps per instant at which it was known."""

    grid: DataFrame


def cash_facts(ledger: Ledger, days: DataFrame | None = None, lookup_tickets: DataFrame | None = None) -> CashFacts:
    """Hour grid of sale-time cash and the day's collections by channel.

    ``days`` limits the facts to some business days; it filters each fact
    table on its own date, while refunds and payments still find their tickets
    of any date (in ``lookup_tickets`` when given).
    """
    rows = cash_ops.cash_rows(
        on_days(ledger.tickets, "sale_date", days),
        on_days(ledger.cancellations, "cancel_date", days),
        on_days(ledger.payments, "pay_date", days),
        ledger.credits,
        lookup_tickets=ledger.tickets if lookup_tickets is None else lookup_tickets,
    )
    return CashFacts(grid=cash_grid(rows))


CASH_COLUMNS = list(rules.CASH_BUCKETS) + ["total"]


def cash_report_figures(frame: DataFrame, facts: CashFacts, day_col: str, grid_hour: Column) -> DataFrame:
    """Rows of ``frame`` with the eleven cash buckets of their day at a grid hour, and the total."""
    frame = frame.withColumn("_grid_hour", grid_hour)
    grid = facts.grid.withColumnsRenamed({"day": day_col, "hour": "_grid_hour"})
    r = frame.join(grid, [day_col, "_grid_hour", *known_at(grid)], "left")
    buckets = {b: F.coalesce(F.col(b), zero_money()).cast(RESULT_MONEY) for b in rules.CASH_BUCKETS}
    total = sum(buckets.values(), F.lit(0)).cast(RESULT_MONEY)
    return r.withColumns(buckets).withColumn("total", total)


def cash_flow(ledger: Ledger, report_runs: DataFrame, facts: CashFacts | None = None,
              labels: rules.Labels = rules.LABELS) -> DataFrame:
    """Per cash-flow run: the day's cash so far in eleven buckets and a total."""
    runs = with_calendar(distinct_runs(report_runs, "cash_flow"))
    facts = facts or cash_facts(ledger, runs.select(F.col("report_day").alias("day")).distinct())
    r = cash_report_figures(runs, facts, "report_day", F.col("report_hour") - 1)
    r = r.withColumn("message", cash_flow_text(labels))
    return r.select("run_id", "report_day", "report_hour", *CASH_COLUMNS, "message")


def cash_totals(ledger: Ledger, facts: CashFacts | None = None) -> DataFrame:
    """Whole-day cash-flow totals for every day some ticket, cancellation or payment is dated."""
    facts = facts or cash_facts(ledger)
    days = (
        ledger.tickets.select(F.col("sale_date").alias("day"))
        .union(ledger.cancellations.select(F.col("cancel_date").alias("day")))
        .union(ledger.payments.select(F.col("pay_date").alias("day")))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    r = cash_report_figures(days, facts, "day", F.lit(23))
    return r.select("day", *CASH_COLUMNS)
