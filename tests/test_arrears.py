import os

import pytest

from retailpulse.plans import jobs
from retailpulse.plans.sql import reference_sql
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balances_at_month_ends_match_reference(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    compare(jobs.credit_arrears(spark, path), path, reference_sql("credit_arrears"), ["month_end", "store_id"])
