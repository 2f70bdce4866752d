"""A replay against reports computed on the rows that had arrived, one run at a time."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from retailpulse.operators.messages import latest_task_definitions
from retailpulse.plans.replay import dispatch_replay
from retailpulse.sources.ledger import read_ledger, read_table

DATED = ("tickets", "cancellations", "payments")


def arrived(ledger, as_of):
    return replace(ledger, **{t: getattr(ledger, t).where(F.col("loaded_at") <= F.lit(as_of)) for t in DATED})


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return read_ledger(spark, folder), read_table(spark, folder, "report_runs"), read_table(spark, f"{data_dir}/sf0.1", "raw_tasks")


@pytest.fixture(scope="module")
def replayed(tables):
    return {r["run_id"]: r for r in dispatch_replay(*tables).collect()}


def test_later_rows_alter_nothing_sent_before(spark, tables, replayed):
    ledger, runs, raw_tasks = tables
    moment = dt.datetime(2014, 6, 15, 12, 30)
    # Each ticket, cancellation, payment and definition arrives once more, later.
    late = {t: getattr(ledger, t).unionByName(getattr(ledger, t).withColumn("loaded_at", F.lit(moment).cast("timestamp_ntz")))
            for t in DATED}
    more = raw_tasks.unionByName(raw_tasks.withColumns({
        "request_id": F.col("request_id") + 10**9, "received_at": F.lit(moment).cast("timestamp_ntz")}))
    after = {r["run_id"]: r for r in dispatch_replay(replace(ledger, **late), runs, more).collect()}
    earlier = {r["run_id"] for r in runs.where(F.col("as_of") < F.lit(moment)).collect()} & set(replayed)
    columns = ("definition_id", "phones", "mails", "msg")
    assert earlier and all(after[k][c] == replayed[k][c] for k in earlier for c in columns)
    assert any(after[k]["msg"] != replayed[k]["msg"] for k in set(replayed) - earlier)


def test_runs_without_a_definition_or_a_report(spark, tables):
    ledger, runs, raw_tasks = tables
    first = runs.where(F.col("report") == "intraday").orderBy("as_of").limit(2)
    assert dispatch_replay(ledger, first, raw_tasks.limit(0)).collect() == []
    # A made-up kind of report has no message.
    row = dispatch_replay(ledger, first.withColumns({"report": F.lit("other"), "as_of": F.lit(dt.datetime(2014, 12, 31)).cast("timestamp_ntz")}),
                          raw_tasks).first()
    assert row["msg"] == f"Task '{row['task_name']}' was executed" and not row["changed"]
