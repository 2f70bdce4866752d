"""Whole jobs: ledger ingest, caller report queries and report dispatch."""

import os

from pyspark.sql import functions as F
from retailpulse.sources import ingest
from retailpulse.sources.ledger import read_ledger, read_table


def test_ledger_ingest_is_idempotent_and_normalised(spark, data_dir, tmp_path):
    extract = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "ledger")
    ingest.ledger_ingest(spark, extract, target)
    loaded = ingest.ledger_ingest(spark, extract, target)
    raw = read_table(spark, extract, "sale_tickets")
    assert loaded.count() == raw.count()
    assert loaded.where(F.col("store_id") != F.rtrim(F.upper("store_id"))).count() == 0
    assert loaded.where(F.col("sale_type") != F.rtrim(F.upper("sale_type"))).count() == 0
    assert any(name.startswith("sale_date=") for name in os.listdir(os.path.join(target, "sale_tickets")))
    again = read_ledger(spark, target, suffix="")
    assert again.cancellations.count() == read_table(spark, extract, "cancellations").count()
    assert again.payments.where(F.col("pay_point") != F.rtrim(F.upper("pay_point"))).count() == 0
