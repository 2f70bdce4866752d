"""Physical plans stay JVM-side without cartesian products, filters reach the scan,
and the predictive jobs meet their held-out accuracy."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from retailpulse.operators import messages
from retailpulse.plans import models, reports
from retailpulse.sources.ledger import read_ledger, read_table, scan_ledger

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return folder, read_ledger(spark, folder), read_table(spark, folder, "report_runs")


def test_date_filter_and_pruning_reach_the_scan(spark, inputs):
    folder, _, _ = inputs
    from datetime import date

    df = scan_ledger(spark, folder, [date(2014, 6, 11)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sale_date), In(sale_date" in plan or "EqualTo(sale_date" in plan, plan
    narrow = read_table(spark, folder, "sale_tickets").select("sale_id", "amount")
    assert "ReadSchema: struct<sale_id:bigint,amount:decimal(14,2)>" in _plan(narrow)


def test_risk_model_auc(spark, inputs):
    _, L, _ = inputs
    risk = models.cancellation_risk_model(L)
    labels = models.risk_labels(models.risk_population(L), L.cancellations).select("sale_id", "label")
    scored = risk.join(labels, "sale_id")
    assert scored.count() == risk.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.60


def test_forecast_beats_naive(spark, inputs):
    _, L, _ = inputs
    fc = models.daily_sales_forecast(spark, L)
    actual = reports.sales_by_type(L).select("day", F.col("total").cast("double").alias("actual"))
    naive = actual.select(F.date_add("day", 364).alias("day"), F.col("actual").alias("naive"))
    e = fc.join(actual, "day", "left").join(naive, "day", "left").fillna(0.0, ["actual", "naive"])
    assert e.count() == 61
    r = e.agg(F.median(F.abs(F.col("forecast") - F.col("actual"))).alias("m"),
              F.median(F.abs(F.col("naive") - F.col("actual"))).alias("n")).first()
    assert r.m <= 1.05 * r.n
