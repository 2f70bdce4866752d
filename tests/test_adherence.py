"""Runs matched to due times, against a search through all due times."""

import os
import random
import re
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from retailpulse.plans import jobs
from retailpulse.plans.schedule import schedule_adherence
from retailpulse.sources.ledger import read_table


def expected(due, runs):
    times, first = defaultdict(list), {}
    for task, at in sorted(due):
        times[task].append(at)
    for run_id, task, as_of in set(runs):
        k = bisect_right(times[task], as_of)
        if k:
            key = task, times[task][k - 1]
            first[key] = min(first.get(key, (as_of, run_id)), (as_of, run_id))
    return {(task, at, *((first[task, at][1], first[task, at][0], int((first[task, at][0] - at).total_seconds()))
                         if (task, at) in first else (None,) * 3)) for task, at in due}


def test_days_without_due_times_and_ties(spark):
    start = datetime(2014, 3, 1, 23, 50)
    due = [("a", start + timedelta(hours=h)) for h in (0, 1, 90, 200)] + [("b", start)]
    runs = [(f"r{k}", "ab"[k % 2], start + timedelta(hours=7 * k - 20, seconds=k, microseconds=k)) for k in range(40)]
    runs += [("same", "a", due[1][1]), ("also", "a", due[1][1]), ("none", "c", start)] + runs[:5]
    got = schedule_adherence(spark.createDataFrame(due, "task_name string, due_at timestamp_ntz"), spark.createDataFrame(
        runs, "run_id string, task_name string, as_of timestamp_ntz")).collect()
    assert len(got) == len(due) and {tuple(r) for r in got} == expected(due, runs)


def test_many_due_times_from_one_row_are_not_broadcast(spark):
    hours = F.explode(F.expr("sequence(timestamp_ntz'2014-01-01 00:30:00', timestamp_ntz'2014-12-31 23:30:00', interval 1 hour)"))
    due = spark.range(1).select(F.lit("a").alias("task_name"), hours.alias("due_at"))
    runs = spark.range(1).selectExpr("'r' run_id", "'a' task_name", "timestamp_ntz'2014-06-01 12:31:00' as_of")
    found = schedule_adherence(due, runs)
    assert found.where("delay_s = 60").count() == 1 and found.count() == 365 * 24
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_due_times_are_moved_by_day_only(spark):
    due = spark.createDataFrame([("a", datetime(2014, 1, 1))], "task_name string, due_at timestamp_ntz")
    runs = spark.createDataFrame([("r", "a", datetime(2014, 1, 1))], "run_id string, task_name string, as_of timestamp_ntz")
    plan = schedule_adherence(due, runs)._jdf.queryExecution().executedPlan().toString()
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*), \d+\)", plan)]
    assert set(keys) == {"task_name, day", "task_name, day, run_id", "task_name"}


def test_repeated_rows_and_rows_without_task_or_time(spark):
    rng, start = random.Random(3), datetime(2014, 3, 1)

    def some(most):
        return start + timedelta(hours=6 * rng.randrange(most))

    due = [(rng.choice("ab"), some(60)) for _ in range(50)]
    runs = [(f"r{k}", rng.choice("abc"), some(70)) for k in range(60)]
    odd_due = [(None, start), ("a", None), (None, None)]
    odd_runs = [("x", None, start), ("y", "a", None), (None, "a", due[0][1]), (None, "b", start)]
    got = schedule_adherence(
        spark.createDataFrame(due + due[:20] + odd_due, "task_name string, due_at timestamp_ntz"),
        spark.createDataFrame(runs + runs[:20] + odd_runs, "run_id string, task_name string, as_of timestamp_ntz")).collect()
    assert len(got) == len(set(due)) and {tuple(r) for r in got} == expected(set(due), runs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_year_of_runs(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    due = [tuple(r)[:2] for r in jobs.task_schedule(spark, path).collect()]
    runs = [tuple(r) for r in read_table(spark, path, "report_runs").select("run_id", "task_name", "as_of").collect()]
    got = jobs.schedule_adherence(spark, path).collect()
    assert len(got) == len(due) and {tuple(r) for r in got} == expected(due, runs)
