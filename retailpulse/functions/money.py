"""Tax removal and exact money sums.

Amounts are tax-included decimals with two places.  A net figure divides by
1.16, or by 1.11 for the reduced-rate stores before the rate change.  To keep
sums exact and independent of partitioning, gross amounts are summed per
divisor and divided once; the quotient of whole cents by 1.16 or 1.11 is never
exactly half a cent, so rounding half away from zero is unambiguous.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse import rules

RESULT_MONEY = T.DecimalType(38, 2)


def is_reduced_rate(store_id: Column, sale_date: Column, rule: rules.TaxRule = rules.REDUCED_TAX) -> Column:
    """True for tickets taxed at the reduced rate; null store or date counts as standard."""
    return F.coalesce(store_id.isin(*rule.stores) & (sale_date < F.lit(rule.before)), F.lit(False))


def divisor(reduced: Column, rule: rules.TaxRule = rules.REDUCED_TAX) -> Column:
    return F.when(reduced, F.lit(Decimal(rule.divisor))).otherwise(F.lit(Decimal(rules.STANDARD_DIVISOR)))


def net_double(amount: Column, reduced: Column, rule: rules.TaxRule = rules.REDUCED_TAX) -> Column:
    """Net of tax of one amount, as a double."""
    return amount.cast("double") / F.when(reduced, F.lit(float(rule.divisor))).otherwise(
        F.lit(float(rules.STANDARD_DIVISOR))
    )


def gross_split(amount: Column, reduced: Column, cond: Column | None = None) -> tuple[Column, Column]:
    """Two aggregate columns: gross sums at the standard and at the reduced rate."""
    keep = F.lit(True) if cond is None else cond
    std = F.sum(F.when(keep & ~reduced, amount))
    red = F.sum(F.when(keep & reduced, amount))
    return std, red


def net_from_gross(gross_std: Column, gross_reduced: Column, rule: rules.TaxRule = rules.REDUCED_TAX) -> Column:
    """Exact net of two gross sums, rounded once to cents half away from zero.

    Null when both sums are null (no rows), so callers decide what an empty
    group means.
    """
    std = gross_std / F.lit(Decimal(rules.STANDARD_DIVISOR))
    red = gross_reduced / F.lit(Decimal(rule.divisor))
    both_null = gross_std.isNull() & gross_reduced.isNull()
    total = F.coalesce(std, F.lit(Decimal(0))) + F.coalesce(red, F.lit(Decimal(0)))
    return F.when(~both_null, F.round(total, 2).cast(RESULT_MONEY))


def money(col: Column) -> Column:
    return col.cast(RESULT_MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(RESULT_MONEY)
