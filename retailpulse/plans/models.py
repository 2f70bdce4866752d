"""Predictive jobs: cancellation risk of new sales and a daily close forecast.

Both train on Spark: the risk model is a Spark ML logistic regression whose
optimiser aggregates gradients across partitions, and the forecast is a
seasonal model computed with joins and aggregates over the daily totals.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.calendar import WEEKDAY_LAG_DAYS
from retailpulse.operators import sales as sales_ops
from retailpulse.operators.grids import sales_grid
from retailpulse.plans import reports
from retailpulse.session import checkpoint_dir
from retailpulse.sources.ledger import Ledger

RISK_WINDOW_DAYS = 30


def risk_population(ledger: Ledger) -> DataFrame:
    """Distinct sales passing the sale and active-store tests, with model features."""
    t = sales_ops.active_store_sales(sales_ops.eligible_sales(ledger.tickets), ledger.stores)
    t = t.dropDuplicates(["sale_id"])
    return t.select(
        "sale_id",
        "sale_date",
        F.coalesce("sale_type", F.lit("")).alias("sale_type"),
        F.coalesce("store_id", F.lit("")).alias("store_id"),
        F.log1p(F.col("amount").cast("double")).alias("log_amount"),
        F.coalesce(F.floor(F.col("sale_time_s") / 3600), F.lit(-1)).cast("double").alias("hour"),
        F.dayofweek("sale_date").cast("double").alias("weekday"),
        F.col("sale_type").startswith("1").cast("double").alias("is_credit"),
    )


def risk_labels(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """1 when a commercial cancellation falls within 30 days after the sale."""
    c = sales_ops.commercial_cancellations(cancellations).select("sale_id", "cancel_date")
    hits = (
        sales.select("sale_id", "sale_date")
        .join(c, "sale_id", "inner")
        .where(F.col("cancel_date").between(F.col("sale_date"), F.date_add("sale_date", RISK_WINDOW_DAYS)))
        .select("sale_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return sales.join(hits, "sale_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def cancellation_risk_model(
    ledger: Ledger,
    train_before: date = date(2014, 7, 1),
    score_from: date = date(2014, 7, 1),
    score_to: date = date(2014, 11, 30),
) -> DataFrame:
    """Probability that each sale in the scoring window is cancelled within 30 days.

    Trains on sales whose 30-day window closes before ``train_before``, with
    cancellations dated before it, so no label looks past the cutoff.
    Features are the sale's own columns: type, store, amount, hour, weekday.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    sales = risk_population(ledger)
    known_cancels = ledger.cancellations.where(F.col("cancel_date") < F.lit(train_before))
    last_complete = F.date_sub(F.lit(train_before), RISK_WINDOW_DAYS + 1)
    train = risk_labels(sales.where(F.col("sale_date") <= last_complete), known_cancels)
    score = sales.where(F.col("sale_date").between(F.lit(score_from), F.lit(score_to)))

    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["sale_type", "store_id"], outputCols=["type_ix", "store_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_ix", "store_ix", "weekday"], outputCols=["type_v", "store_v", "weekday_v"],
                          handleInvalid="keep"),
            VectorAssembler(
                inputCols=["type_v", "store_v", "weekday_v", "log_amount", "hour", "is_credit"],
                outputCol="features",
                handleInvalid="keep",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("sale_id", vector_to_array("probability")[1].alias("risk"))


def daily_sales_forecast(
    spark: SparkSession,
    ledger: Ledger,
    first: date = date(2014, 11, 1),
    last: date = date(2014, 12, 31),
    level_weeks: int = 8,
    smooth_weeks: int = 1,
) -> DataFrame:
    """Daily close forecast from history before ``first``.

    Seasonal model: the same weekday a year earlier (364 days), averaged with
    the same weekday ``smooth_weeks`` weeks around it to damp single-day
    noise, and scaled by the year-over-year level of the last
    ``level_weeks`` weeks before ``first``.
    """
    days_back = 7 * level_weeks
    oldest = first - timedelta(days=WEEKDAY_LAG_DAYS + 7 * max(level_weeks, smooth_weeks))
    legs = sales_ops.signed_legs(ledger.tickets.where(F.col("sale_date") < first), ledger.cancellations, ledger.stores)
    used = legs.where((F.col("day") >= oldest) & (F.col("day") < first))
    # One row per day, read by both the level and the seasonal part.
    checkpoint_dir(spark)
    facts = reports.SalesFacts(grid=sales_grid(used))
    daily = reports.sales_by_type(ledger, facts).select("day", "total").checkpoint()
    recent = F.col("day").between(F.date_sub(F.lit(first), days_back), F.date_sub(F.lit(first), 1))
    year_ago = F.col("day").between(
        F.date_sub(F.lit(first), days_back + WEEKDAY_LAG_DAYS), F.date_sub(F.lit(first), 1 + WEEKDAY_LAG_DAYS)
    )
    level = daily.agg(
        F.sum(F.when(recent, F.col("total"))).cast("double").alias("recent"),
        F.sum(F.when(year_ago, F.col("total"))).cast("double").alias("year_ago"),
    ).first()
    # One scalar: the year-over-year level of the recent weeks (1 when unknown).
    ratio = level.recent / level.year_ago if level.recent is not None and level.year_ago else 1.0
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    offsets = F.array(*[F.lit(WEEKDAY_LAG_DAYS + 7 * w) for w in range(-smooth_weeks, smooth_weeks + 1)])
    refs = days.select("day", F.explode(offsets).alias("lag")).withColumn("ref_day", F.date_sub("day", F.col("lag")))
    totals = daily.select(F.col("day").alias("ref_day"), F.col("total").cast("double").alias("ref_total"))
    seasonal = (
        refs.join(totals, "ref_day", "left")
        .groupBy("day")
        .agg(F.avg(F.coalesce("ref_total", F.lit(0.0))).alias("seasonal"))
    )
    return seasonal.select("day", (F.col("seasonal") * F.lit(ratio)).alias("forecast"))
