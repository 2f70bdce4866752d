"""Hour grids: the ledger reduced to one row per day and hour.

Every report run asks for "the day's figure before hour H".  Instead of
filtering the ledger once per run, the legs are aggregated once to a dense
(day, hour) grid of running totals, and a run becomes an equi-join on
(day, H - 1).  The grid holds at most 25 rows per calendar day whatever the
ledger size, so joining it to thousands of runs is cheap, and a year of
reports costs the same scans as one.

Sums are kept as exact gross decimals per tax divisor until a figure is
read, so a running total rounds exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.money import gross_split, net_from_gross
from retailpulse.operators.sales import DAY_SECONDS, HOUR_SECONDS, time_groups


def cumulate(hourly: DataFrame, columns: list[str], first: int, last: int) -> DataFrame:
    """Dense running totals per day from per-hour rows, in one aggregation.

    Each (day, hour) row is copied to every grid hour ``first..last`` and
    counted as running where the grid hour is at or after its own hour, and
    as the hour's own figure where they are equal.  Per day there are at
    most 25 hourly rows, so the copies stay tiny, and no join or window is
    needed.  Output: (day, hour, <col>, <col>_hour) with zeros where empty.
    """
    expanded = hourly.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_grid"))
    at_or_after = F.col("_grid") >= F.col("hour")
    same = F.col("_grid") == F.col("hour")
    aggs = []
    for c in columns:
        aggs.append(F.coalesce(F.sum(F.when(at_or_after, F.col(c))), F.lit(0)).alias(c))
        aggs.append(F.coalesce(F.sum(F.when(same, F.col(c))), F.lit(0)).alias(f"{c}_hour"))
    return expanded.groupBy("day", F.col("_grid").alias("hour")).agg(*aggs)


def dense_hours(days: DataFrame, first: int, last: int) -> DataFrame:
    """Every hour ``first..last`` of every day in ``days`` (a one-column ``day`` frame)."""
    return days.select("day", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour"))


def hour_of(seconds_col: str = "sale_time_s"):
    return F.floor(F.col(seconds_col) / HOUR_SECONDS).cast("int")


def intraday_grid(atoms: DataFrame) -> DataFrame:
    """(day, hour 0..23): per-hour and running net and operations, intraday rules.

    Each (day, sign, sale time) group is rounded to cents first; the hour
    figures sum those rounded groups.  ``running_net`` at hour h is the
    intraday total of the day for a report hour of h + 1.  Days appear when
    they have any counted leg.
    """
    g = time_groups(atoms)
    hourly = g.groupBy("day", hour_of().alias("hour")).agg(
        F.sum(F.col("sign") * F.col("net")).alias("net"),
        F.sum(F.col("sign") * F.col("operations")).alias("ops"),
    )
    grid = cumulate(hourly, ["net", "ops"], 0, 23)
    return grid.select(
        "day",
        "hour",
        F.col("net_hour").cast("decimal(38,2)").alias("hour_net"),
        F.col("ops_hour").cast("long").alias("hour_ops"),
        F.col("net").cast("decimal(38,2)").alias("running_net"),
        F.col("ops").cast("long").alias("running_ops"),
    )


TYPE_BUCKETS = tuple(name for name, _ in rules.TYPE_COLUMNS) + ("total",)


def type_grid(atoms: DataFrame) -> DataFrame:
    """(day, hour 0..24): running row count and running gross per type column and rate.

    Hour 24 holds only tickets at exactly 24:00:00, so the row at hour 24 is
    the whole-day close and the row at hour h is the day before hour h + 1.
    Columns ``<bucket>_std`` / ``<bucket>_red`` are signed gross sums at the
    standard and reduced divisor; ``rows`` counts legs.  Built from
    :func:`leg_atoms` or from legs with ``n`` = 1 and ``gross`` = amount.
    """
    atoms = atoms.where(F.col("sale_time_s") <= DAY_SECONDS)
    signed = F.col("sign") * F.col("gross")
    aggs = [F.sum("n").alias("rows")]
    for name, code in rules.TYPE_COLUMNS:
        std, red = gross_split(signed, F.col("reduced"), F.col("sale_type") == code)
        aggs += [std.alias(f"{name}_std"), red.alias(f"{name}_red")]
    std, red = gross_split(signed, F.col("reduced"))
    aggs += [std.alias("total_std"), red.alias("total_red")]
    hourly = atoms.groupBy("day", hour_of().alias("hour")).agg(*aggs)
    sums = ["rows"] + [f"{b}_{r}" for b in TYPE_BUCKETS for r in ("std", "red")]
    return cumulate(hourly, sums, 0, 24).select("day", "hour", *sums)


TYPE_SUMS = tuple(f"{b}_{r}" for b in TYPE_BUCKETS for r in ("std", "red"))
#: What the sales grid adds up hour by hour.
HOUR_SUMS = ("net", "ops", "rows", *TYPE_SUMS)


def leg_groups(legs: DataFrame, *more: str) -> DataFrame:
    """Legs per day, sign and sale time (and ``more`` columns): their number and gross sums per type and rate."""
    sums = []
    for name, code in (*rules.TYPE_COLUMNS, ("total", None)):
        std, red = gross_split(F.col("amount"), F.col("reduced"), None if code is None else F.col("sale_type") == code)
        sums += [std.alias(f"{name}_std"), red.alias(f"{name}_red")]
    return legs.groupBy("day", "sign", "sale_time_s", *more).agg(F.count(F.lit(1)).alias("n"), *sums)


def hour_sums(groups: DataFrame, *more: str) -> DataFrame:
    """``HOUR_SUMS`` per day and sale hour of :func:`leg_groups` with their rounded ``net``."""
    counted = F.col("sale_time_s") <= DAY_SECONDS
    return groups.groupBy("day", hour_of().alias("hour"), *more).agg(
        F.sum(F.col("sign") * F.col("net")).alias("net"),
        F.sum(F.col("sign") * F.col("n")).alias("ops"),
        F.sum(F.when(counted, F.col("n"))).alias("rows"),
        *[F.sum(F.when(counted, F.col("sign") * F.col(c))).alias(c) for c in TYPE_SUMS])


def running_columns() -> list[Column]:
    """The columns of the sales grid that reports read, from running ``HOUR_SUMS``."""
    return [F.col("net").cast("decimal(38,2)").alias("running_net"), F.col("ops").cast("long").alias("running_ops"),
            F.col("rows"), *[F.col(c) for c in TYPE_SUMS]]


def sales_grid(legs: DataFrame) -> DataFrame:
    """Both hour grids in one, (day, hour 0..24), from one grouping of the legs.

    The legs are grouped once by day, sign and sale time, with the gross sums
    of every type column; the intraday figures round each group, the type
    figures add the groups up.  Holds the columns of :func:`intraday_grid`
    (its rows are the hours up to 23) and of :func:`type_grid`.
    """
    net = F.coalesce(net_from_gross(F.col("total_std"), F.col("total_red")), F.lit(0))
    grid = cumulate(hour_sums(leg_groups(legs).withColumn("net", net)), list(HOUR_SUMS), 0, 24)
    return grid.select(
        "day", "hour",
        F.col("net_hour").cast("decimal(38,2)").alias("hour_net"),
        F.col("ops_hour").cast("long").alias("hour_ops"),
        *running_columns())


def cash_hours(rows: DataFrame, *more: str) -> DataFrame:
    """Cash movements per day and hour (and ``more`` columns), one column per bucket."""
    kept = rows.where(~F.col("at_sale_time") | (F.col("sale_time_s") < DAY_SECONDS))
    aggs = [F.sum(F.when(F.col("bucket") == b, F.col("value"))).alias(b) for b in rules.CASH_BUCKETS]
    return kept.groupBy("day", "hour", *more).agg(*aggs)


def cash_grid(rows: DataFrame) -> DataFrame:
    """(day, hour -1..23): running cash per bucket, from :func:`~retailpulse.operators.cash.cash_rows`.

    The row at hour h counts sale-time rows with sale_time_s < 3600 * (h + 1)
    and every whole-day collection (hour -1), so hour -1 is a report before
    the first hour and hour 23 the whole day.
    """
    grid = cumulate(cash_hours(rows), list(rules.CASH_BUCKETS), -1, 23)
    return grid.select("day", "hour", *[F.col(b).cast("decimal(38,2)").alias(b) for b in rules.CASH_BUCKETS])

