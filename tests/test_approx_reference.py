"""Approximate analytics: quantiles within one percent of rank, distinct counts within five percent."""

import os
from collections import defaultdict

import pytest

from retailpulse.plans import analytics
from retailpulse.sources.ledger import read_ledger
from tests.oracle import duck_rows, rank_ok

LAGS = """
SELECT rtrim(upper(c.cause)) AS k, date_diff('day', t.sale_date, c.cancel_date) AS v
FROM cancellations c JOIN sale_tickets t ON t.sale_id = c.sale_id
"""
AMOUNTS = """
SELECT rtrim(upper(store_id)) || '|' || year(sale_date) || '|' || month(sale_date) AS k, amount AS v
FROM sale_tickets
WHERE amount > 0 AND rtrim(upper(sale_type)) <> '0A'
  AND rtrim(upper(store_id)) IN (SELECT rtrim(upper(store_id)) FROM stores WHERE active = 1)
"""
ACCOUNTS = "SELECT pay_date AS k, count(*) AS n, count(DISTINCT sale_id) AS d FROM payments GROUP BY 1"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _groups(folder, sql):
    out = defaultdict(list)
    for k, v in duck_rows(folder, sql)[1]:
        out[k].append(v)
    return out


def test_cancellation_lag_quantiles(spark, folder):
    groups = _groups(folder, LAGS)
    got = {r.cause: r for r in analytics.cancellation_lag_quantiles(read_ledger(spark, folder)).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].pairs == len(values)
        assert rank_ok(values, 0.5, got[k].p50) and rank_ok(values, 0.9, got[k].p90)


def test_ticket_amount_quantiles(spark, folder):
    groups = _groups(folder, AMOUNTS)
    rows = analytics.ticket_amount_quantiles(read_ledger(spark, folder)).collect()
    got = {f"{r.store_id}|{r.year}|{r.month}": r for r in rows}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].tickets == len(values)
        assert rank_ok(values, 0.5, got[k].p50) and rank_ok(values, 0.9, got[k].p90)


def test_approx_paying_accounts(spark, folder):
    exact = {k: (n, d) for k, n, d in duck_rows(folder, ACCOUNTS)[1]}
    got = {r.pay_date: r for r in analytics.approx_paying_accounts(read_ledger(spark, folder)).collect()}
    assert set(got) == set(exact)
    for k, (n, d) in exact.items():
        assert got[k].payments == n and abs(got[k].accounts - d) <= 0.05 * d
