"""Report runs: the calendar of each run and the labels printed with it.

A run is one scheduled report instant (``as_of``).  Its report day is the
date of ``as_of``, its report hour the hour of ``as_of`` (minutes and seconds
ignored), and its comparison day depends on the basis.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.calendar import prior_day, report_week


def distinct_runs(report_runs: DataFrame, report: str | None = None) -> DataFrame:
    """One row per run_id (rows sharing a run_id are copies), optionally of one report."""
    runs = report_runs if report is None else report_runs.where(F.col("report") == report)
    return runs.dropDuplicates(["run_id"])


def with_calendar(runs: DataFrame) -> DataFrame:
    """Adds report_day, report_hour and prior_day to run rows."""
    day = F.to_date("as_of")
    return runs.withColumns(
        {
            "report_day": day,
            "report_hour": F.hour("as_of").cast("int"),
            "prior_day": prior_day(day, F.col("basis")),
        }
    )


def comparison_calendar(report_runs: DataFrame) -> DataFrame:
    """Each distinct run's day, hour and comparison day."""
    return with_calendar(distinct_runs(report_runs)).select("run_id", "report_day", "report_hour", "prior_day")


def legend(report: F.Column, basis: F.Column, week: F.Column, day_text: F.Column, labels: rules.Labels = rules.LABELS):
    weekday_tpl = labels.weekday_legend.split("{week}")
    cash_tpl = labels.cash_flow_legend.split("{day}")
    return (
        F.when(report == "cash_flow", F.concat(F.lit(cash_tpl[0]), day_text, F.lit(cash_tpl[1])))
        .when(basis == "weekday", F.concat(F.lit(weekday_tpl[0]), week.cast("string"), F.lit(weekday_tpl[1])))
        .when(basis == "calendar", F.lit(labels.calendar_legend))
    )


def with_labels(runs: DataFrame, labels: rules.Labels = rules.LABELS) -> DataFrame:
    """Adds week, year, day_text and legend (the run must have report_day)."""
    d = F.col("report_day")
    week = report_week(d)
    day_text = F.date_format(d, "dd/MM/yyyy")
    return runs.withColumns(
        {
            "week": week,
            "year": F.year(d),
            "day_text": day_text,
            "legend": legend(F.col("report"), F.col("basis"), week, day_text, labels),
        }
    )


def period_labels(report_runs: DataFrame) -> DataFrame:
    """Each distinct run's week number, year, printed date and legend line."""
    runs = with_labels(with_calendar(distinct_runs(report_runs)))
    return runs.select("run_id", "week", "year", "day_text", "legend")


def schedule_runs(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    schedule: tuple[rules.Slot, ...] = rules.SHIPPED_SCHEDULE,
) -> DataFrame:
    """Every scheduled report instant between two days, as run rows.

    The days come from ``sequence`` and the slots are a literal array, so the
    frame is generated on executors and its size is days x slots.
    """
    slot_structs = F.array(
        *[
            F.struct(
                F.lit(s.task_name).alias("task_name"),
                F.lit(s.report).alias("report"),
                F.lit(s.basis).cast("string").alias("basis"),
                F.array(*[F.lit(w) for w in s.weekdays]).alias("weekdays"),
                F.lit(s.first_hour).alias("first_hour"),
                F.lit(s.last_hour).alias("last_hour"),
                F.lit(s.minute).alias("minute"),
            )
            for s in schedule
        ]
    )
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    slots = days.select("day", F.explode(slot_structs).alias("slot")).where(
        F.array_contains(F.col("slot.weekdays"), F.dayofweek("day"))
    )
    inst = slots.select(
        "day", "slot.*", F.explode(F.sequence(F.col("slot.first_hour"), F.col("slot.last_hour"))).alias("hour")
    )
    as_of = F.make_timestamp_ntz(
        F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.col("minute"), F.lit(0)
    )
    run_id = F.concat_ws("-", F.col("task_name"), F.date_format("day", "yyyy-MM-dd"), F.lpad(F.col("hour").cast("string"), 2, "0"))
    return inst.select(
        run_id.alias("run_id"), "task_name", "report", "basis", as_of.alias("as_of")
    )
