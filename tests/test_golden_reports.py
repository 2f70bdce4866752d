from decimal import Decimal as D

from retailpulse.plans import reports
from tests.golden import AS_OF, golden_ledger, golden_runs

R1_WEEKDAY = """A las 13 horas
Del mismo dia en la semana 24 del anio
Venta 2013 $ 2,000.00
Venta 2014 $ 3,000.00
Variacion  $ 1,000.00 (+50.00) %"""

R1_CALENDAR = """A las 13 horas
Del mismo dia del calendario
Venta 2013 $ 4,000.00
Venta 2014 $ 3,000.00
Variacion  $ -1,000.00 (-25.00) %"""

R3_WEEKDAY = """Del mismo dia en la semana 24 del anio

Ventas 2013

Fecha: 12/06/2013
Contado efectivo $ 1,000.00
Contado tarjeta  $ 500.00
Credito directo  $ 0.00
Credinomina      $ 1,000.00
----------------------------------
Total            $ 2,500.00

Ventas 2014

Fecha: 11/06/2014
Contado efectivo $ 100.00
Contado tarjeta  $ 500.00
Credito directo  $ 2,000.00
Credinomina      $ 400.00
----------------------------------
Total            $ 3,100.00
Diferencia       $ 600.00 (24.00 %)"""

R4 = """FLUJO DE EFECTIVO 11/06/2014
A las 13 horas
Contado efectivo $ 514.00
Contado tarjeta $ 1,276.00
Contado resto $ 100.00
Enganches $ 132.00
Cobros tienda $ 110.00
Cobros telefonica $ 55.00
Cobros presencial $ 44.00
Cobros Extra-Jud. $ 33.00
Cobros Pre-Jud. $ 22.00
Cobros credinomina $ 66.00
Cobros cart. dict. $ 77.00
------------------------------------
TOTAL:  $ 2,429.00"""


def _runs(spark, report, basis):
    return golden_runs(spark, [("r", "t", report, basis, AS_OF)])


def test_intraday_weekday(spark):
    r = reports.intraday_sales(golden_ledger(spark), _runs(spark, "intraday", "weekday")).collect()[0]
    assert r.current_net == D("3000.00") and r.prior_net == D("2000.00")
    assert r.message == R1_WEEKDAY


def test_intraday_calendar(spark):
    r = reports.intraday_sales(golden_ledger(spark), _runs(spark, "intraday", "calendar")).collect()[0]
    assert r.message == R1_CALENDAR
    assert abs(r.pct - (-25.0)) < 1e-9


def test_daily_close_weekday(spark):
    r = reports.daily_close(golden_ledger(spark), _runs(spark, "close", "weekday")).collect()[0]
    assert r.message == R3_WEEKDAY
    assert r.total == D("3100.00") and r.prior_total == D("2500.00") and r.delta == D("600.00")


def test_by_type_weekday(spark):
    r = reports.intraday_sales_by_type(golden_ledger(spark), _runs(spark, "intraday_by_type", "weekday")).collect()[0]
    assert [r.prior_cash, r.prior_card, r.prior_direct_credit, r.prior_payroll_credit, r.prior_total] == [
        D("1000.00"), D("0.00"), D("0.00"), D("1000.00"), D("2000.00")]
    assert [r.cash, r.card, r.direct_credit, r.payroll_credit, r.total] == [
        D("0.00"), D("500.00"), D("2000.00"), D("400.00"), D("3000.00")]
    assert r.delta == D("1000.00") and abs(r.pct - 50.0) < 1e-9
    assert r.message.splitlines()[1] == "A las 13 horas"


def test_cash_flow(spark):
    r = reports.cash_flow(golden_ledger(spark), _runs(spark, "cash_flow", None)).collect()[0]
    assert r.message == R4
    assert r.total == D("2429.00")


def test_empty_report_day_keeps_its_date_line(spark):
    """An empty report day loses its amounts; an empty comparison day its date line too."""
    ledger = golden_ledger(spark)
    for report, build in (("close", reports.daily_close), ("intraday_by_type", reports.intraday_sales_by_type)):
        runs = golden_runs(spark, [("r", "t", report, "weekday", AS_OF.replace(year=2016))])
        message = build(ledger, runs).first().message
        blocks = message.split("Ventas 201")
        assert blocks[2].splitlines() == ["6", "", "Fecha: 11/06/2016", "-" * 34]
        assert blocks[1].splitlines() == ["5", "", "-" * 34, ""]
