"""Whole-history joins on tables bucketed by sale id, and caller queries with bound arguments."""

import os

import pytest

from retailpulse.operators import cash, sales
from retailpulse.sources.by_sale import KEYED, read_by_sale, store_by_sale
from retailpulse.sources.ledger import read_ledger, read_table


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return read_ledger(spark, os.path.join(data_dir, "sf0.001"))


def test_history_joins_move_no_ticket(spark, ledger, tmp_path):
    stored = store_by_sale(spark, ledger, str(tmp_path), buckets=4)
    jobs = {
        "cancelled_sales": lambda L: sales.cancelled_sales(L.cancellations, L.tickets),
        "payments_with_account": lambda L: cash.payments_with_account(L.payments, L.credits, L.tickets),
        "sales_with_credit": lambda L: cash.sales_with_credit(L.tickets, L.credits),
    }
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        for name, job in jobs.items():
            got, expected = job(stored), job(ledger)
            assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString(), name
            assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_later_session_reads_the_stored_tables(spark, ledger, tmp_path):
    first = store_by_sale(spark, ledger, str(tmp_path), buckets=2)
    counts = {field: getattr(first, field).count() for field in KEYED}
    for row in spark.sql("SHOW TABLES").collect():
        spark.sql(f"DROP TABLE {row.tableName}")  # the catalog forgets them, the files stay
    again = read_by_sale(spark, ledger, str(tmp_path), buckets=2)
    assert {field: getattr(again, field).count() for field in KEYED} == counts
    assert counts["tickets"] == ledger.tickets.count()
