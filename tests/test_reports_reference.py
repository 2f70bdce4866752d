import os

import pytest

from retailpulse.plans import reports
from retailpulse.plans.sql import reference_sql
from retailpulse.sources.ledger import read_ledger, read_table
from tests.oracle import compare

FOLDERS = ["sf0.01", "odd"]


def _inputs(spark, folder):
    return read_ledger(spark, folder), read_table(spark, folder, "report_runs")


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_close_matches_reference(spark, folder):
    ledger, runs = _inputs(spark, folder)
    compare(reports.daily_close(ledger, runs), folder, reference_sql("daily_close"), ["run_id"])
