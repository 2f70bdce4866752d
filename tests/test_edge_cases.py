"""Edge cases of the report rules, on small ledgers built here (all rows invented)."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from retailpulse.functions.calendar import prior_day, report_week
from retailpulse.operators.sales import sales_by_time
from retailpulse.plans import reports
from retailpulse.sources import schemas
from retailpulse.sources.ledger import Ledger
from tests.golden import hms

DAY = date(2014, 6, 11)
PRIOR = date(2013, 6, 12)
LOADED = datetime(2014, 6, 11)


def _ledger(spark, sales, cancels=()):
    stores = spark.createDataFrame([("TC01", 1, None, date(2010, 1, 1))], schemas.STORES)
    tickets = spark.createDataFrame([r + (LOADED,) for r in sales], schemas.SALE_TICKETS)
    c = spark.createDataFrame([r + (LOADED,) for r in cancels], schemas.CANCELLATIONS)
    empty_credits = spark.createDataFrame([], schemas.CREDITS)
    empty_payments = spark.createDataFrame([], schemas.PAYMENTS)
    return Ledger(stores=stores, tickets=tickets, cancellations=c, credits=empty_credits, payments=empty_payments)


def _runs(spark, report, hour=13):
    return spark.createDataFrame([("r", "t", report, "weekday", datetime(2014, 6, 11, hour, 5))], schemas.REPORT_RUNS)


def _sale(i, day, seconds, amount, sale_type="0E"):
    return (i, "TC01", day, seconds, sale_type, D(amount))


def test_rounding_per_sale_time(spark):
    three = [_sale(i, DAY, hms(10, 0, i), "1.00") for i in range(3)]
    L = _ledger(spark, three)
    assert reports.intraday_sales(L, _runs(spark, "intraday")).first().current_net == D("2.58")
    assert reports.intraday_sales_by_type(L, _runs(spark, "intraday_by_type")).first().total == D("2.59")
    assert reports.daily_close(L, _runs(spark, "close")).first().total == D("2.59")
    same = _ledger(spark, [_sale(i, DAY, hms(10, 0), "1.00") for i in range(3)])
    assert reports.intraday_sales(same, _runs(spark, "intraday")).first().current_net == D("2.59")


def test_sales_per_time_take_one_shuffle_and_mix_types_and_rates(spark):
    stores = spark.createDataFrame([(s, 1, None, date(2010, 1, 1)) for s in ("TC01", "TC18")], schemas.STORES)
    rows = [(1, "TC01", PRIOR, 36000, "0E", D("116.00")), (1, "TC01", PRIOR, 36000, "0E", D("116.00")),
            (2, "tc18 ", PRIOR, 36000, "0C", D("111.00")), (3, "TC18", DAY, 36000, "0C", D("116.00")),
            (4, None, DAY, 36000, "0C", D("1.00")), (5, "TC01", DAY, None, "0C", D("1.00")),
            (6, "TC01", DAY, 36000, None, D("1.00")), (7, "TC01", DAY, 36000, "0C", None)]
    found = sales_by_time(spark.createDataFrame([r + (LOADED,) for r in rows], schemas.SALE_TICKETS), stores)
    assert sorted(map(tuple, found.collect())) == [(PRIOR, 36000, 10, 3, D("300.00")), (DAY, 36000, 10, 1, D("100.00"))]
    assert sales_by_time(spark.createDataFrame([], schemas.SALE_TICKETS), stores).collect() == []
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" :+-").startswith("Aggregate") and "sale_time_s" in line for line in plan.splitlines()) == 1


def test_negative_total_hides_percent(spark):
    L = _ledger(spark, [_sale(1, PRIOR, hms(10, 0), "232.00"), _sale(2, PRIOR, hms(10, 1), "116.00")],
                [(1, DAY, "C1", None, None, None, None), (2, DAY, "C1", None, None, None, None),
                 (2, DAY, "C2", None, None, None, None)])
    r = reports.intraday_sales(L, _runs(spark, "intraday")).first()
    assert r.current_net == D("-400.00") and r.prior_net == D("300.00")
    assert r.message.splitlines()[-1] == "Variacion  $ -700.00"


def test_zero_prior_drops_variation_line(spark):
    L = _ledger(spark, [_sale(1, DAY, hms(10, 0), "116.00")])
    r = reports.intraday_sales(L, _runs(spark, "intraday")).first()
    assert r.pct is None and len(r.message.splitlines()) == 4


def test_empty_prior_day_block(spark):
    L = _ledger(spark, [_sale(1, DAY, hms(10, 0), "116.00")])
    r = reports.daily_close(L, _runs(spark, "close")).first()
    assert r.prior_total is None and r.delta is None
    lines = r.message.splitlines()
    assert lines[2:5] == ["Ventas 2013", "", "-" * 34]
    assert not any(line.startswith("Diferencia") for line in lines)


def test_same_day_commercial_cancellation_nets_to_zero(spark):
    L = _ledger(spark, [_sale(1, DAY, hms(10, 0), "123.45", "1D")], [(1, DAY, "c1 ", None, None, None, None)])
    r = reports.daily_close(L, _runs(spark, "close")).first()
    assert r.total == D("0.00") and r.direct_credit == D("0.00")


def test_by_type_after_last_hour_equals_close(spark, data_dir):
    import os

    from retailpulse.sources.ledger import read_ledger, read_table

    folder = os.path.join(data_dir, "sf0.01")
    L = read_ledger(spark, folder)
    runs = read_table(spark, folder, "report_runs").where("report = 'close'").limit(40)
    late = runs.withColumn("report", F.lit("intraday_by_type")).withColumn(
        "as_of", F.to_timestamp_ntz(F.concat(F.to_date("as_of").cast("string"), F.lit(" 23:00:00")))
    )
    before_23 = Ledger(stores=L.stores, tickets=L.tickets.where("sale_time_s < 82800"),
                       cancellations=L.cancellations, credits=L.credits, payments=L.payments)
    close = {r.run_id: (r.total, r.cash, r.prior_total) for r in reports.daily_close(before_23, runs).collect()}
    by_type = {r.run_id: (r.total, r.cash, r.prior_total) for r in reports.intraday_sales_by_type(L, late).collect()}
    assert len(close) == 40 and by_type == close


def test_repartitioning_changes_nothing(spark, data_dir):
    import os

    from retailpulse.sources.ledger import read_ledger, read_table

    folder = os.path.join(data_dir, "sf0.01")
    L = read_ledger(spark, folder)
    runs = read_table(spark, folder, "report_runs")
    shuffled = Ledger(stores=L.stores, tickets=L.tickets.repartition(13, "store_id"),
                      cancellations=L.cancellations.repartition(5), credits=L.credits, payments=L.payments)
    a = {r.run_id: (r.current_net, r.prior_net) for r in reports.intraday_sales(L, runs).collect()}
    b = {r.run_id: (r.current_net, r.prior_net) for r in reports.intraday_sales(shuffled, runs).collect()}
    assert a == b


def test_week_numbers_and_leap_day(spark):
    days = [date(2013, 12, 29), date(2014, 12, 28), date(2015, 1, 1), date(2015, 1, 4), date(2015, 6, 10),
            date(2016, 1, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.w for r in df.select(report_week(F.col("d")).alias("w")).collect()] == [1, 53, 53, 1, 23, 52]
    leap = spark.createDataFrame([(date(2016, 2, 29),)], "d date")
    r = leap.select(prior_day(F.col("d"), F.lit("weekday")).alias("w"),
                    prior_day(F.col("d"), F.lit("calendar")).alias("c")).first()
    assert (r.w, r.c) == (date(2015, 3, 2), date(2015, 2, 28))
