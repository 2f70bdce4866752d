"""Cron texts of task definitions against a minute-by-minute statement of the rules."""

import json
import re
from datetime import date, datetime, timedelta

from retailpulse.plans.schedule import task_schedule
from retailpulse.sources import schemas

FIELDS = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]


def values(text, least, most):
    out = set()
    for part in text.split(","):
        m = re.fullmatch(r"(\*|(\d+)-(\d+))(?:/(\d+))?|(\d+)", part)
        if not m:
            return None
        first, last = (least, most) if m[1] == "*" else (int(m[2]), int(m[3])) if m[1] else (int(m[5]),) * 2
        step = int(m[4] or 1)
        if not (least <= first <= last <= most and step >= 1):
            return None
        out |= set(range(first, last + 1, step))
    return out


def due(cron, at):
    fields = cron.split()
    if len(fields) != 5:
        return False
    sets = [values(f, *limits) for f, limits in zip(fields, FIELDS)]
    if None in sets:
        return False
    minute, hour, day, month, weekday = sets
    days = [at.day in day, (at.isoweekday() % 7) in weekday or (at.isoweekday() == 7 and 7 in weekday)]
    right_day = all(days) if "*" in (fields[2][0], fields[4][0]) else any(days)
    return at.minute in minute and at.hour in hour and at.month in month and right_day


def test_runs_follow_the_definition_in_force(spark):
    # Task definitions invented for the test, with valid and broken cron texts.
    crons = ["5 10-12 * * *", "*/20 6,7 1-7/2 * 1", "0 0 1 * 0", " 0   12 * 6 7 ", "61 * * * *", "0 0 * *", "5/2 1 * * *",
             "0 9-7 * * *", "0 */0 * * *", "1,2,1 3 31 * *", "0 5 * * 1-5", "x * * * *", "* * 2 6 *", "0 1 10 * *"]
    start = datetime(2014, 5, 30, 7, 30)
    rows, definitions = [], []
    for k, cron in enumerate(crons):
        task, arrived = f"t{k % 3}", start + timedelta(hours=31 * (k // 3), minutes=k)
        definitions.append((task, arrived, k, cron))
        body = {"operation": "add", "task_name": task, "phones": [], "mails": [], "cron": cron, "sql": "s"}
        rows += [(k, arrived, json.dumps(body))] * 2
    rows.append((99, start + timedelta(days=1), "broken"))
    first, last = date(2014, 5, 30), date(2014, 6, 12)
    expected = set()
    at = datetime(2014, 5, 30)
    while at.date() <= last:
        for task in ("t0", "t1", "t2"):
            known = [d for d in definitions if d[0] == task and d[1] <= at]
            if known and due(max(known, key=lambda d: d[1:3])[3], at):
                expected.add((task, at, max(known, key=lambda d: d[1:3])[2]))
        at += timedelta(minutes=1)
    got = task_schedule(spark.createDataFrame(rows, schemas.RAW_MESSAGES), first, last).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
