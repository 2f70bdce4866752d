"""Business rules of the reports, kept as plain settings.

Every value here is a preset the reports were specified with; callers can
pass their own where a function takes a rule argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class StoreScope:
    """Stores left out of the sales reports: a set of prefixes and exact codes."""

    excluded_prefixes: tuple[str, ...] = ()
    excluded_codes: tuple[str, ...] = ()


# The shipped store scope: drop the TCI stores and stores TC00, TC43, TC96 and TC99.
SHIPPED_SCOPE = StoreScope(excluded_prefixes=("TCI",), excluded_codes=("TC00", "TC43", "TC96", "TC99"))

# No scope: every store with a code passes.
NO_SCOPE = StoreScope()


@dataclass(frozen=True)
class TaxRule:
    """Sales tax divisor for tickets of some stores dated before a day."""

    stores: tuple[str, ...]
    before: date
    divisor: str


# Tax divisors: 1.11 for store TC18 before 2014-01-01, 1.16 for everything else.
REDUCED_TAX = TaxRule(stores=("TC18",), before=date(2014, 1, 1), divisor="1.11")
STANDARD_DIVISOR = "1.16"
REDUCED_RATE_PCT = 11
STANDARD_RATE_PCT = 16

# Sale types: the ones excluded from sales, and the four report columns.
EXCLUDED_SALE_TYPE = "0A"
TYPE_COLUMNS = (("cash", "0E"), ("card", "0T"), ("direct_credit", "1D"), ("payroll_credit", "1I"))

# Cancellation causes: commercial cancellations start with C; A1 never moves cash.
COMMERCIAL_CAUSE_PREFIX = "C"
NON_CASH_CAUSE = "A1"

# Cash-flow buckets for money taken at the moment of sale, by sale type.
SALE_BUCKETS = ("cash", "card", "cash_balance", "down_payments")

# Collection channels by the first letter of the account officer code.
CHANNEL_BY_LETTER = (("T", "store"), ("G", "phone"), ("M", "field"), ("E", "extrajudicial"), ("U", "payroll"))
OTHER_CHANNEL = "prejudicial"
ADJUDICATED_CHANNEL = "adjudicated"
ADJUDICATED_JURISDICTION = "I"
CHANNEL_BUCKETS = ("store", "phone", "field", "extrajudicial", "prejudicial", "payroll", "adjudicated")
CASH_BUCKETS = SALE_BUCKETS + CHANNEL_BUCKETS

# Payments not counted as collections: taken at a call centre (CCI...) or at CD02.
EXCLUDED_PAY_POINT_PREFIXES = ("CCI",)
EXCLUDED_PAY_POINTS = ("CD02",)
# Only payments on tickets of stores whose code starts with TC count.
COLLECTION_STORE_PREFIX = "TC"


@dataclass(frozen=True)
class Slot:
    """One scheduled report line: which report runs at which minute of which hours."""

    task_name: str
    report: str
    basis: str | None
    weekdays: tuple[int, ...]
    first_hour: int
    last_hour: int
    minute: int


MON_TO_SAT = (2, 3, 4, 5, 6, 7)  # Spark dayofweek: Sunday is 1
SUNDAY = (1,)
ALL_DAYS = (1, 2, 3, 4, 5, 6, 7)

# The shipped schedule: intraday weekday basis at minute 5 and calendar basis at
# minute 6, cash flow at minute 15, of hours 10-21 Monday to Saturday and 11-21
# Sunday; the close at 21:10 (weekday basis) and 21:11 (calendar basis) every day.
SHIPPED_SCHEDULE = (
    Slot("hourly_net_sales_wk", "intraday", "weekday", MON_TO_SAT, 10, 21, 5),
    Slot("hourly_net_sales_wk", "intraday", "weekday", SUNDAY, 11, 21, 5),
    Slot("hourly_net_sales_cal", "intraday", "calendar", MON_TO_SAT, 10, 21, 6),
    Slot("hourly_net_sales_cal", "intraday", "calendar", SUNDAY, 11, 21, 6),
    Slot("close_wk", "close", "weekday", ALL_DAYS, 21, 21, 10),
    Slot("close_cal", "close", "calendar", ALL_DAYS, 21, 21, 11),
    Slot("cash_position", "cash_flow", None, MON_TO_SAT, 10, 21, 15),
    Slot("cash_position", "cash_flow", None, SUNDAY, 11, 21, 15),
)


@dataclass(frozen=True)
class Labels:
    """Message text of the reports."""

    weekday_legend: str = "Del mismo dia en la semana {week} del anio"
    calendar_legend: str = "Del mismo dia del calendario"
    cash_flow_legend: str = "FLUJO DE EFECTIVO {day}"
    hour_line: str = "A las {hour} horas"
    type_lines: tuple[tuple[str, str], ...] = field(
        default_factory=lambda: (
            ("cash", "Contado efectivo $ "),
            ("card", "Contado tarjeta  $ "),
            ("direct_credit", "Credito directo  $ "),
            ("payroll_credit", "Credinomina      $ "),
        )
    )
    # Cash-flow lines, in printed order.
    cash_lines: tuple[tuple[str, str], ...] = field(
        default_factory=lambda: (
            ("cash", "Contado efectivo $ "),
            ("card", "Contado tarjeta $ "),
            ("cash_balance", "Contado resto $ "),
            ("down_payments", "Enganches $ "),
            ("store", "Cobros tienda $ "),
            ("phone", "Cobros telefonica $ "),
            ("field", "Cobros presencial $ "),
            ("extrajudicial", "Cobros Extra-Jud. $ "),
            ("prejudicial", "Cobros Pre-Jud. $ "),
            ("payroll", "Cobros credinomina $ "),
            ("adjudicated", "Cobros cart. dict. $ "),
        )
    )


LABELS = Labels()
