"""Jobs that store tables keep every batch's rows, and read only the days they need."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailpulse.operators.grids import intraday_grid, sales_grid, type_grid
from retailpulse.operators.sales import leg_atoms
from retailpulse.plans import reports
from retailpulse.session import OUTPUT_DIR_CONF
from retailpulse.sources import ingest
from retailpulse.sources.ledger import read_ledger, read_table


@pytest.fixture()
def output(spark, tmp_path):
    previous = spark.conf.get(OUTPUT_DIR_CONF, None)
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    yield tmp_path / "out"
    if previous:
        spark.conf.set(OUTPUT_DIR_CONF, previous)
    else:
        spark.conf.unset(OUTPUT_DIR_CONF)


def _folder(spark, tmp_path, name, **tables):
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / f"{table}.parquet"))
    return str(tmp_path / name)


def test_ingest_returns_its_own_extract_and_keeps_earlier_days(spark, tmp_path, data_dir):
    source = read_ledger(spark, os.path.join(data_dir, "sf0.001"))
    target = str(tmp_path / "ledger")
    for name, keep in (("early", F.col("sale_date") < "2014-01-01"), ("late", F.col("sale_date") >= "2014-01-01")):
        for table in ("stores", "cancellations", "credits", "payments"):
            getattr(source, table).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        part = source.tickets.where(keep)
        part.write.parquet(f"{tmp_path}/{name}/sale_tickets.parquet")
        assert ingest.ledger_ingest(spark, f"{tmp_path}/{name}", target).count() == part.count()
    assert read_ledger(spark, target, suffix="").tickets.count() == source.tickets.count()


def test_one_run_reads_only_its_days_of_a_partitioned_ledger(spark, tmp_path, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ingest.ledger_ingest(spark, folder, str(tmp_path))
    stored, extract = read_ledger(spark, str(tmp_path), suffix=""), read_ledger(spark, folder)
    runs = read_table(spark, folder, "report_runs")
    for report, build in (("intraday", reports.intraday_sales), ("close", reports.daily_close),
                          ("intraday_by_type", reports.intraday_sales_by_type), ("cash_flow", reports.cash_flow)):
        one = runs.where(F.col("report") == report).orderBy("run_id").limit(1)
        got = build(stored, one)
        rows = got.collect()
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "dynamicpruningexpression(sale_date" in plan, report
        assert rows == build(extract, one).collect()


def test_combined_grid_equals_both_grids(spark, data_dir):
    legs = reports.sales_legs(read_ledger(spark, os.path.join(data_dir, "sf0.001")))
    grid = sales_grid(legs)
    for single, hours in ((intraday_grid(leg_atoms(legs)), "hour <= 23"), (type_grid(leg_atoms(legs)), "true")):
        both = grid.where(hours).select(single.columns)
        assert both.exceptAll(single).count() == single.exceptAll(both).count() == 0


def test_scope_can_be_any_condition(spark, data_dir):
    from retailpulse.plans.scoped_close import CloseTask, scoped_close

    ledger = read_ledger(spark, os.path.join(data_dir, "sf0.01"))
    tasks = [CloseTask("chain", date(2014, 1, 1), date(2014, 3, 31), 364),
             CloseTask("credit", date(2014, 2, 1), date(2014, 3, 31), None, "sale_type LIKE '1%'"),
             CloseTask("null", date(2014, 2, 1), date(2014, 2, 2), 1, "CAST(NULL AS BOOLEAN)")]
    rows = scoped_close(spark, ledger, tasks).collect()
    assert len(rows) == 90 + 59 + 2
    for task in tasks[:2]:
        scope = F.expr(task.scope) if isinstance(task.scope, str) else task.scope
        facts = reports.sales_facts(ledger, scope)
        daily = {r.day: r.total for r in reports.sales_by_type(ledger, facts).collect()}
        own = [r for r in rows if r.task == task.name]
        assert any(r.total for r in own)
        for r in own:
            assert (r.total, r.prior_total) == (daily.get(r.day), daily.get(r.prior_day))
    assert all(r.total is None and r.delta is None for r in rows if r.task == "null")
    alone = scoped_close(spark, ledger, tasks[1:2]).collect()
    assert sorted(alone) == sorted(r for r in rows if r.task == "credit")
    assert isinstance(next(r.total for r in rows if r.total), Decimal)
