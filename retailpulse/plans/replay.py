"""What each run could have sent when it fired, and whether it would send the same today.

Ledger rows arrive late, and tasks are redefined.  A replay answers every run
with the rows and the definition that had arrived by its ``as_of``.

The ledger is read once for all runs.  Each day has the few instants at which
some run looks at it.  A row gets its place among them, ``seen``: the number of
runs that looked before it arrived.  Rows are summed by day, hour and place, and
what a run knew of a day is the sum over the places up to its own.  These sums
are bounded by the calendar and the schedule, whatever the size of the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.money import net_from_gross
from retailpulse.operators.cash import cash_rows
from retailpulse.operators.grids import HOUR_SUMS, cash_hours, cumulate, hour_sums, leg_groups, running_columns
from retailpulse.operators.messages import validate_task_definitions
from retailpulse.operators.sales import Scope
from retailpulse.plans import reports
from retailpulse.plans.dispatch import report_messages, sent_text
from retailpulse.plans.runs import distinct_runs, with_calendar
from retailpulse.session import checkpoint_dir
from retailpulse.sources.ledger import Ledger


def looked_at(runs: DataFrame) -> DataFrame:
    """Which day each run looks at, and up to which hour of the report grids: (as_of, day, hour)."""
    last_hour = F.when(F.col("report") == "close", 24).otherwise(F.col("report_hour") - 1)
    days = with_calendar(runs).select("as_of", last_hour.alias("hour"), F.explode(F.array("report_day", "prior_day")).alias("day"))
    return days.where(F.col("day").isNotNull()).distinct()


def runs_before(time: Column) -> Column:
    """How many of a day's ``instants`` lie before a time."""
    passed = F.size(F.filter("instants", lambda instant: instant < time))
    return F.when(time <= F.get("instants", F.lit(0)), 0).otherwise(passed)


def place_rows(rows: DataFrame, instants: DataFrame) -> DataFrame:
    """Rows of the days that runs look at, with their place ``seen`` among the instants."""
    return rows.join(instants, "day").withColumn("seen", runs_before(F.col("loaded_at"))).drop("instants")


def sales_by_place(legs: DataFrame) -> DataFrame:
    """``HOUR_SUMS`` per day, hour and place.

    Reports round the net of each sale time.  So a place holds the change of the
    rounded net that its rows bring, and the changes up to a place add up
    to the net of all rows known there.
    """
    of_time = Window.partitionBy("day", "sign", "sale_time_s").orderBy("seen")
    known = [F.sum(c).over(of_time.rowsBetween(Window.unboundedPreceding, 0)) for c in ("total_std", "total_red")]
    groups = leg_groups(legs, "seen").withColumn("known_net", F.coalesce(net_from_gross(*known), F.lit(0)))
    change = F.col("known_net") - F.coalesce(F.lag("known_net").over(of_time), F.lit(0))
    return hour_sums(groups.withColumn("net", change), "seen")


def known_sums(hourly: DataFrame, looks: DataFrame, columns: list[str]) -> DataFrame:
    """What was known at each instant of a day before the end of an hour: (as_of, day, hour, sums)."""
    parts = hourly.withColumnsRenamed({"hour": "_hour", "seen": "_seen"})
    joined = looks.join(parts, "day").where((F.col("_seen") <= F.col("seen")) & (F.col("_hour") <= F.col("hour")))
    return joined.groupBy("as_of", "day", "hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])


def final_sums(hourly: DataFrame, columns: list[str], first: int, last: int) -> DataFrame:
    """The hour grid of all rows, whenever they arrived."""
    return cumulate(hourly.groupBy("day", "hour").agg(*[F.sum(c).alias(c) for c in columns]), columns, first, last)


def replayed_messages(ledger: Ledger, runs: DataFrame, scope: Scope = rules.SHIPPED_SCOPE) -> DataFrame:
    """(run_id, known, final): each run's message from the rows loaded by its ``as_of``, and from all rows."""
    checkpoint_dir(ledger.tickets.sparkSession)
    looks = looked_at(runs)
    instants = looks.groupBy("day").agg(F.array_sort(F.collect_set("as_of")).alias("instants")).checkpoint()
    looks = looks.join(instants, "day").withColumn("seen", runs_before(F.col("as_of"))).drop("instants").checkpoint()
    days = instants.select("day")

    sales = sales_by_place(place_rows(reports.sales_legs(ledger, scope, days), instants)).checkpoint()
    movements = cash_rows(
        reports.on_days(ledger.tickets, "sale_date", days), reports.on_days(ledger.cancellations, "cancel_date", days),
        reports.on_days(ledger.payments, "pay_date", days), ledger.credits, lookup_tickets=ledger.tickets)
    cash = cash_hours(place_rows(movements, instants), "seen").checkpoint()

    buckets = list(rules.CASH_BUCKETS)
    sums = list(HOUR_SUMS)
    known = report_messages(
        ledger, runs, scope,
        reports.SalesFacts(grid=known_sums(sales, looks, sums).select("as_of", "day", "hour", *running_columns()).checkpoint()),
        reports.CashFacts(grid=known_sums(cash, looks, buckets)))
    final = report_messages(
        ledger, runs, scope,
        reports.SalesFacts(grid=final_sums(sales, sums, 0, 24).select("day", "hour", *running_columns()).checkpoint()),
        reports.CashFacts(grid=final_sums(cash, buckets, -1, 23).select("day", "hour", *buckets)))
    return known.select("run_id", F.col("message").alias("known")).join(
        final.select("run_id", F.col("message").alias("final")), "run_id")


def definitions_at(runs: DataFrame, raw_tasks: DataFrame) -> DataFrame:
    """The definition in force at each run of a task that had one: (run_id, definition_id, phones, mails).

    Each day opens with the last definition of an earlier day, so a run meets
    that one and those of its own day only.
    """
    d = validate_task_definitions(raw_tasks).where("valid").select(
        "task_name", F.to_date("received_at").alias("day"), F.struct("received_at", "request_id", "phones", "mails").alias("d"))
    order = F.struct("d.received_at", "d.request_id")
    last_day = runs.agg(F.max(F.to_date("as_of"))).first()[0]
    of_task = Window.partitionBy("task_name").orderBy("day")
    opening = d.groupBy("task_name", "day").agg(F.max_by("d", order).alias("d")).select(
        "task_name", "d", F.date_add("day", 1).alias("_from"),
        F.coalesce(F.lead("day").over(of_task), F.lit(last_day).cast("date")).alias("_to")
    ).where("_from <= _to").select("task_name", F.explode(F.sequence("_from", "_to")).alias("day"), "d")
    asked = runs.select("run_id", "task_name", "as_of", F.to_date("as_of").alias("day"))
    met = asked.join(d.unionByName(opening), ["task_name", "day"]).where(F.col("d.received_at") <= F.col("as_of"))
    return met.groupBy("run_id").agg(F.max_by("d", order).alias("d")).select(
        "run_id", F.col("d.request_id").alias("definition_id"), "d.phones", "d.mails")


def dispatch_replay(ledger: Ledger, report_runs: DataFrame, raw_tasks: DataFrame,
                    scope: Scope = rules.SHIPPED_SCOPE) -> DataFrame:
    """Per run of a task defined by then: its recipients and text as known at ``as_of``.

    ``changed`` tells whether the report computed from all rows reads differently.
    Rows and definitions that arrive after ``as_of`` alter nothing else.
    """
    runs = distinct_runs(report_runs)
    out = runs.select("run_id", "task_name").join(definitions_at(runs, raw_tasks), "run_id").join(
        replayed_messages(ledger, runs, scope), "run_id", "left")
    return out.select("run_id", "task_name", "definition_id", "phones", "mails",
                      sent_text(F.col("known"), F.col("task_name")).alias("msg"),
                      (~F.col("known").eqNullSafe(F.col("final"))).alias("changed"))
