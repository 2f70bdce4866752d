"""Backfill equals single runs; restatement equals recomputing on the rows loaded by each run."""

import os
from datetime import date
from retailpulse.plans.runs import schedule_runs
from retailpulse.sources.ledger import Ledger, read_ledger, read_table

WEEK = (date(2014, 6, 8), date(2014, 6, 14))


def test_week_schedule_has_263_runs(spark):
    assert schedule_runs(spark, *WEEK).count() == 263
