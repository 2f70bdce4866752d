"""The daily close for several tasks at once.

Each task brings its own range of days, its own comparison day and its own
condition on tickets.  The ledger is read once: every leg is tested against all
tasks, and one aggregation per day gives each task its total.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.money import RESULT_MONEY, gross_split, net_from_gross
from retailpulse.operators.sales import Scope, close_legs, normalize_tickets, scope_condition, signed_legs
from retailpulse.session import checkpoint_dir
from retailpulse.sources.ledger import Ledger


@dataclass(frozen=True)
class CloseTask:
    """One task: its days, the comparison day (so many days back, or None for a year) and its tickets.

    ``scope`` is a store scope, SQL text or a condition on the ticket's columns,
    with codes upper-cased and right-trimmed.
    """

    name: str
    first: date
    last: date
    days_back: int | None
    scope: Scope | str = rules.SHIPPED_SCOPE

    def condition(self) -> Column:
        scope = F.expr(self.scope) if isinstance(self.scope, str) else self.scope
        return scope_condition(F.col("store_id"), scope)

    def prior(self, day: Column) -> Column:
        return F.add_months(day, -12) if self.days_back is None else F.date_sub(day, self.days_back)

    def reads(self, day: Column) -> Column:
        """Whether the task needs a business day."""
        back = 366 if self.days_back is None else self.days_back
        oldest = self.first - timedelta(days=back), self.last - timedelta(days=min(back, 365))
        return day.between(self.first, self.last) | day.between(*oldest)


def scoped_close(spark: SparkSession, ledger: Ledger, tasks: list[CloseTask]) -> DataFrame:
    """One row per task and day of its range: both days' close totals and their difference.

    A total is null where no row counts, as in the daily close; a cancellation
    is tested on its ticket.
    """
    passes = F.array(*[t.condition() for t in tasks])
    tickets = normalize_tickets(ledger.tickets).withColumn("_passes", passes)
    legs = close_legs(signed_legs(tickets, ledger.cancellations, ledger.stores, None, carry=("_passes",)))
    totals, figures = [], []
    for k, task in enumerate(tasks):
        counts = F.col("_passes")[k] & task.reads(F.col("day"))
        std, red = gross_split(F.col("sign") * F.col("amount"), F.col("reduced"), counts)
        totals += [F.count_if(counts).alias(f"n{k}"), F.coalesce(std, F.lit(0)).alias(f"std{k}"),
                   F.coalesce(red, F.lit(0)).alias(f"red{k}")]
        net = net_from_gross(F.col(f"std{k}"), F.col(f"red{k}")).cast(RESULT_MONEY)
        figures.append(F.struct(F.lit(k).alias("task_no"), F.when(F.col(f"n{k}") > 0, net).alias("total")))
    needed = F.lit(False)
    for task in tasks:
        needed = needed | task.reads(F.col("day"))
    checkpoint_dir(spark)
    daily = legs.where(needed).groupBy("day").agg(*totals).select("day", F.inline(F.array(*figures))).checkpoint()

    days = None
    for k, task in enumerate(tasks):
        own = spark.range(1).select(F.lit(k).alias("task_no"), F.lit(task.name).alias("task"),
                                    F.explode(F.sequence(F.lit(task.first), F.lit(task.last))).alias("day"))
        own = own.withColumn("prior_day", task.prior(F.col("day")))
        days = own if days is None else days.unionByName(own)
    prior = daily.select("task_no", F.col("day").alias("prior_day"), F.col("total").alias("prior_total"))
    r = days.join(daily, ["task_no", "day"], "left").join(prior, ["task_no", "prior_day"], "left")
    ratio = F.try_divide(F.col("total").cast("double"), F.when(F.col("prior_total") != 0, F.col("prior_total").cast("double")))
    return r.select("task", "day", "prior_day", "total", "prior_total",
                    (F.col("total") - F.col("prior_total")).cast(RESULT_MONEY).alias("delta"),
                    ((ratio - 1) * 100).alias("pct"))
