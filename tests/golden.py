"""A hand-sized ledger with known report figures.

All rows are invented for the tests.  Report instant: 2014-06-11 13:05, shipped
store scope; the weekday comparison day is 2013-06-12, the calendar one
2013-06-11.
"""

from datetime import date, datetime
from decimal import Decimal as D

from retailpulse.sources import schemas
from retailpulse.sources.ledger import Ledger


def hms(h, m, s=0):
    return h * 3600 + m * 60 + s


STORES = [("TC01", 1), ("TC02", 0), ("TC18", 1), ("TC99", 1), ("TCI1", 1), ("CD02", 1)]
SALES = [
    (1, "TC01", date(2014, 6, 11), hms(10, 15), "0E", D("1160.00")),
    (2, "TC01", date(2014, 6, 11), hms(12, 59, 59), "0T", D("580.00")),
    (3, "TC18", date(2014, 6, 11), hms(11, 0), "1D", D("2320.00")),
    (4, "TC01", date(2014, 6, 11), hms(13, 0), "0E", D("116.00")),
    (5, "TC01", date(2014, 6, 11), hms(9, 30), "0D", D("348.00")),
    (6, "TC01", date(2014, 6, 11), hms(9, 45), "0A", D("232.00")),
    (7, "TC02", date(2014, 6, 11), hms(10, 0), "0E", D("464.00")),
    (8, "TC99", date(2014, 6, 11), hms(10, 0), "0T", D("696.00")),
    (9, "TC18", date(2013, 6, 12), hms(10, 30), "0E", D("1110.00")),
    (10, "TC01", date(2013, 6, 12), hms(11, 30), "1I", D("1160.00")),
    (11, "TC01", date(2013, 6, 12), hms(18, 0), "0T", D("580.00")),
    (12, "TC01", date(2014, 6, 11), hms(10, 45), "1I", D("464.00")),
    (13, "TCI1", date(2013, 6, 12), hms(10, 0), "1D", D("1160.00")),
    (14, "CD02", date(2013, 6, 11), hms(10, 0), "1D", D("4640.00")),
]
CANCELLATIONS = [
    (9, date(2014, 6, 11), "C1", D(1110), D(0), D(0), D(0)),
    (6, date(2014, 6, 11), "C2", D(0), D(0), D(0), D(0)),
    (2, date(2014, 6, 11), "A1", D(580), D(0), D(0), D(0)),
    (10, date(2014, 6, 11), "D1", D(10), D(20), D(30), D(40)),
]
CREDITS = [
    (3, D(232), "N", "T01"),
    (5, D(100), "N", "T01"),
    (10, D(116), "N", "U01"),
    (13, D(116), "I", "E01"),
    (14, D(464), "N", "T01"),
]
_P = date(2014, 6, 11)
PAYMENTS = [
    (3, _P, "TC01", "", D(100), D(10)),
    (3, _P, "TC01", "G01", D(50), D(5)),
    (3, _P, "TC01", "M01", D(40), D(4)),
    (3, _P, "TC01", "E01", D(30), D(3)),
    (3, _P, "TC01", "P01", D(20), D(2)),
    (10, _P, "TC01", "", D(60), D(6)),
    (13, _P, "TC01", "T01", D(70), D(7)),
    (3, _P, "CCI1", "T01", D(900), D(0)),
    (3, _P, "CD02", "T01", D(900), D(0)),
    (14, _P, "TC01", "T01", D(900), D(0)),
    (3, _P, "TC01", None, D(900), D(0)),
    (3, _P, "TC01", "T01", D(900), None),
]
LOADED = datetime(2014, 6, 11, 0, 0)


def golden_ledger(spark) -> Ledger:
    stores = spark.createDataFrame([(s, a, None, date(2010, 1, 1)) for s, a in STORES], schemas.STORES)
    tickets = spark.createDataFrame([r + (LOADED,) for r in SALES], schemas.SALE_TICKETS)
    cancels = spark.createDataFrame([r + (LOADED,) for r in CANCELLATIONS], schemas.CANCELLATIONS)
    credits = spark.createDataFrame([r + (52,) for r in CREDITS], schemas.CREDITS)
    payments = spark.createDataFrame([r + (LOADED,) for r in PAYMENTS], schemas.PAYMENTS)
    return Ledger(stores=stores, tickets=tickets, cancellations=cancels, credits=credits, payments=payments)


def golden_runs(spark, entries):
    """entries: (run_id, task_name, report, basis, as_of)."""
    return spark.createDataFrame(entries, schemas.REPORT_RUNS)


AS_OF = datetime(2014, 6, 11, 13, 5)
