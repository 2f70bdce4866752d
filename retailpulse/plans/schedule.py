"""The runs due from the registered tasks' cron texts.

A task's definition is in force from its arrival to the arrival of the next
one, so a redefined task never runs on two schedules.  Cron texts are parsed
with column expressions; a text outside the syntax gives no runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.operators.messages import validate_task_definitions

#: The five fields of a cron text with their smallest and largest value.
CRON_FIELDS = (("minute", 0, 59), ("hour", 0, 23), ("day", 1, 31), ("month", 1, 12), ("weekday", 0, 7))
ITEM = r"^(?:(\*)|(\d{1,9})(?:-(\d{1,9}))?)(?:/(\d{1,9}))?$"


def cron_values(text: Column, least: int, most: int) -> Column:
    """The values a cron field allows; null if the field is not valid.

    A field is a comma list of ``*``, numbers and ranges; ``*`` and ranges may
    end in ``/n`` for every n-th value from the first.
    """

    def item(part: Column) -> Column:
        def group(k: int) -> Column:
            return F.nullif(F.regexp_extract(part, ITEM, k), F.lit(""))

        first = F.when(group(1).isNotNull(), least).otherwise(group(2).cast("int"))
        last = F.when(group(1).isNotNull(), most).otherwise(F.coalesce(group(3), group(2)).cast("int"))
        step = F.coalesce(group(4).cast("int"), F.lit(1))
        single = group(1).isNull() & group(3).isNull()
        valid = part.rlike(ITEM) & (first >= least) & (last <= most) & (first <= last) & (step >= 1) \
            & ~(single & group(4).isNotNull())
        return F.when(valid, F.sequence(first, F.greatest(first, last), F.greatest(step, F.lit(1))))

    items = F.transform(F.split(text, ",", -1), item)
    return F.when(~F.exists(items, lambda i: i.isNull()), F.array_distinct(F.flatten(items)))


def definitions_in_force(raw_tasks: DataFrame) -> DataFrame:
    """Accepted definitions with the time until which each is in force (null: still)."""
    accepted = validate_task_definitions(raw_tasks).where("valid")
    by_task = Window.partitionBy("task_name").orderBy("received_at", "request_id")
    return accepted.select("task_name", "request_id", "received_at", "cron",
                           F.lead("received_at").over(by_task).alias("until"))


def task_schedule(raw_tasks: DataFrame, first: date, last: date) -> DataFrame:
    """One row per task and minute due between two days, with the definition in force."""
    fields = F.split(F.regexp_replace("cron", r"^\s+|\s+$", ""), r"\s+")
    d = definitions_in_force(raw_tasks).withColumn("_fields", fields).where(F.size("_fields") == len(CRON_FIELDS))
    for k, (name, least, most) in enumerate(CRON_FIELDS):
        d = d.withColumn(name, cron_values(F.col("_fields")[k], least, most)).where(F.col(name).isNotNull())
    # The days on which a definition is in force, within the range.
    begins = F.greatest(F.to_date("received_at"), F.lit(first))
    ends = F.least(F.coalesce(F.to_date("until"), F.lit(last)), F.lit(last))
    days = d.where(begins <= ends).withColumn("date", F.explode(F.sequence(begins, ends)))
    on_day = F.array_contains("day", F.dayofmonth("date"))
    weekday = F.dayofweek("date") - 1
    on_weekday = F.array_contains("weekday", weekday) | ((weekday == 0) & F.array_contains("weekday", 7))
    either = ~F.col("_fields")[2].startswith("*") & ~F.col("_fields")[4].startswith("*")
    days = days.where(F.array_contains("month", F.month("date"))
                      & F.when(either, on_day | on_weekday).otherwise(on_day & on_weekday))
    minutes = days.withColumn("_hour", F.explode("hour")).withColumn("_minute", F.explode("minute"))
    due = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("_hour"), F.col("_minute"),
                               F.lit(0))
    return minutes.withColumn("due_at", due).where(
        (F.col("received_at") <= F.col("due_at")) & (F.col("until").isNull() | (F.col("due_at") < F.col("until")))
    ).select("task_name", "due_at", "request_id")


def schedule_adherence(due: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Each due run with the first run that answered it, and how late that was.

    ``due`` holds ``task_name`` and ``due_at``.  A run answers the latest due
    time of its task that is not after it; a due time that no run answers was
    missed and has nulls.  So a due time is answered if the next event of its
    task, due time or run, is a run.  Events are put in order within each task
    and day, which moves each due time once and never brings a task's whole
    history together.  A run that answers an earlier day's last due time is found
    among the first due time and the first run of each day.  It is merged, not
    broadcast, as runs may be many.
    """
    day = F.to_date("at").alias("day")
    due = due.select("task_name", F.col("due_at").alias("at"), day).where("task_name is not null and at is not null")
    runs = report_runs.select("task_name", F.col("as_of").alias("at"), day, "run_id").where(
        "task_name is not null and at is not null and run_id is not null")

    def with_next(events: DataFrame, *group: str) -> DataFrame:
        # Without a run_id, due times come before the runs of the same instant.
        order = Window.partitionBy(*group).orderBy("at", "run_id")
        return events.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in ("day", "at", "run_id")])

    first_runs = runs.groupBy("task_name", "day").agg(F.min(F.struct("at", "run_id")).alias("first"))
    firsts = due.unionByName(first_runs.select("task_name", "day", "first.*"), allowMissingColumns=True).groupBy(
        "task_name", "day", "run_id").agg(F.min("at").alias("at"))
    later = with_next(firsts, "task_name").where("next_day > day and next_run_id is not null").select(
        "task_name", "day", F.struct(F.col("next_run_id").alias("run_id"), F.col("next_at").alias("as_of")).alias("later"))

    events = with_next(due.unionByName(runs, allowMissingColumns=True), "task_name", "day")
    repeated = F.col("next_run_id").isNull() & F.col("next_at").eqNullSafe(F.col("at"))
    today = F.when(F.col("next_at").isNotNull(), F.struct(
        F.col("next_run_id").alias("run_id"), F.when(F.col("next_run_id").isNotNull(), F.col("next_at")).alias("as_of")))
    found = events.where(F.col("run_id").isNull() & ~repeated).join(
        later.hint("merge"), ["task_name", "day"], "left").select(
        "task_name", F.col("at").alias("due_at"), F.coalesce(today, "later").alias("run"))

    def second_of_day(at: Column) -> Column:
        return F.hour(at) * 3600 + F.minute(at) * 60 + F.floor(F.second(at))

    as_of = F.col("run.as_of")
    delay = F.datediff(as_of, "due_at").cast("long") * 86400 + second_of_day(as_of) - second_of_day(F.col("due_at"))
    return found.select("task_name", "due_at", "run.run_id", "run.as_of", delay.alias("delay_s"))
