"""Row-level operators (no key) against reference SQL, as multisets of rows."""

import os

import pytest

from retailpulse.operators import cash, sales
from retailpulse.plans import jobs
from retailpulse.plans.sql import reference_sql
from retailpulse.sources.ledger import read_ledger
from tests.oracle import compare_bag

CASES = {
    "scan_ledger": lambda spark, folder, L: jobs.scan_ledger(spark, folder),
    "eligible_sales": lambda spark, folder, L: sales.eligible_sales(L.tickets),
    "store_scope": lambda spark, folder, L: sales.store_scope(L.tickets),
    "time_cutoff": lambda spark, folder, L: jobs.time_cutoff(spark, folder),
    "cancellation_scope": lambda spark, folder, L: sales.cancellation_scope(L.cancellations),
    "net_of_tax": lambda spark, folder, L: sales.net_of_tax(L.tickets),
    "active_store_sales": lambda spark, folder, L: sales.active_store_sales(L.tickets, L.stores),
    "cancelled_sales": lambda spark, folder, L: sales.cancelled_sales(L.cancellations, L.tickets),
    "signed_ledger": lambda spark, folder, L: sales.signed_ledger(L.tickets, L.cancellations, L.stores),
    "sales_with_credit": lambda spark, folder, L: cash.sales_with_credit(L.tickets, L.credits),
    "sale_receipts": lambda spark, folder, L: cash.sale_receipts(L.tickets, L.credits),
    "refund_outflows": lambda spark, folder, L: cash.refund_outflows(L.cancellations, L.tickets),
    "payments_with_account": lambda spark, folder, L: cash.payments_with_account(L.payments, L.credits, L.tickets),
    "eligible_payments": lambda spark, folder, L: cash.eligible_payments(L.payments, L.credits, L.tickets),
    "collection_channels": lambda spark, folder, L: cash.collection_channels(L.payments, L.credits, L.tickets),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_reference(spark, data_dir, sample, name):
    folder = os.path.join(data_dir, sample)
    compare_bag(CASES[name](spark, folder, read_ledger(spark, folder)), folder, reference_sql(name))
