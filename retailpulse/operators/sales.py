"""Sales-side operators: ticket filters, tax, store joins and the signed legs.

A sale counts on its ``sale_date``; a commercial cancellation subtracts the
same ticket on its own ``cancel_date`` but keeps the ticket's store, time and
tax rate.  Both legs pass the store tests (active, in scope) and the time
tests of the report form.  Nothing here de-duplicates: repeated rows count as
often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.functions.codes import norm_code, starts_with_any
from retailpulse.functions.money import gross_split, is_reduced_rate, net_double, net_from_gross

TICKET_COLUMNS = ["sale_id", "store_id", "sale_date", "sale_time_s", "sale_type", "amount"]
CANCEL_COLUMNS = [
    "sale_id",
    "cancel_date",
    "cause",
    "refund_down",
    "refund_down_rest",
    "refund_principal",
    "refund_interest",
]
DAY_SECONDS = 86400
HOUR_SECONDS = 3600


def normalize_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with store and type codes upper-cased and right-trimmed."""
    return tickets.withColumn("store_id", norm_code("store_id")).withColumn("sale_type", norm_code("sale_type"))


def normalize_stores(stores: DataFrame) -> DataFrame:
    return stores.withColumn("store_id", norm_code("store_id"))


def normalize_cancellations(cancellations: DataFrame) -> DataFrame:
    return cancellations.withColumn("cause", norm_code("cause"))


def eligible_condition() -> Column:
    """Ticket counts as a sale: positive amount and a type other than 0A (nulls fail)."""
    return F.coalesce((F.col("amount") > 0) & (F.col("sale_type") != rules.EXCLUDED_SALE_TYPE), F.lit(False))


def eligible_sales(tickets: DataFrame) -> DataFrame:
    """Tickets that count as sales, codes normalised, repeats kept."""
    return normalize_tickets(tickets).where(eligible_condition()).select(*TICKET_COLUMNS)


#: Which tickets count: a scope of stores, any condition on a ticket's columns, or all.
Scope = rules.StoreScope | Column | None


def scope_condition(store_id: Column, scope: Scope) -> Column:
    """True for a non-null store inside the scope; no scope passes every store.

    A condition is used as it is, on codes upper-cased and right-trimmed; where
    it is null, the ticket does not count.
    """
    keep = store_id.isNotNull()
    if scope is None:
        return keep
    if isinstance(scope, Column):
        return keep & F.coalesce(scope, F.lit(False))
    if scope.excluded_prefixes:
        keep = keep & ~starts_with_any(store_id, scope.excluded_prefixes)
    if scope.excluded_codes:
        keep = keep & ~store_id.isin(*scope.excluded_codes)
    return keep


def store_scope(tickets: DataFrame, scope: Scope = rules.SHIPPED_SCOPE) -> DataFrame:
    """Tickets whose normalised store is in the scope, repeats kept."""
    t = normalize_tickets(tickets)
    return t.where(scope_condition(F.col("store_id"), scope)).select(*TICKET_COLUMNS)


def cutoff_condition(hour: int | Column | None) -> Column:
    """Intraday form: before the report hour; close form (no hour): up to 24:00:00."""
    t = F.col("sale_time_s")
    if hour is None:
        return F.coalesce(t <= DAY_SECONDS, F.lit(False))
    h = hour if isinstance(hour, Column) else F.lit(hour)
    return F.coalesce(t < h * HOUR_SECONDS, F.lit(False))


def time_cutoff(tickets: DataFrame, hour: int | None) -> DataFrame:
    """Tickets passing one cutoff form, tagged with the hour (null for the close form)."""
    return (
        tickets.where(cutoff_condition(hour))
        .select(*TICKET_COLUMNS)
        .withColumn("cutoff_hour", F.lit(hour).cast("int"))
    )


def time_cutoff_forms(tickets: DataFrame, hour: int) -> DataFrame:
    """Both cutoff forms at once: rows passing both appear once per form."""
    return time_cutoff(tickets, hour).unionByName(time_cutoff(tickets, None))


def cancellation_scope(cancellations: DataFrame) -> DataFrame:
    """Cancellations per purpose: 'sales' for commercial causes, 'cash' for all but A1."""
    c = normalize_cancellations(cancellations).select(*CANCEL_COLUMNS)
    purposes = F.filter(
        F.array(
            F.when(F.col("cause").startswith(rules.COMMERCIAL_CAUSE_PREFIX), F.lit("sales")),
            F.when(F.col("cause") != rules.NON_CASH_CAUSE, F.lit("cash")),
        ),
        lambda p: p.isNotNull(),
    )
    return c.select(F.explode(purposes).alias("purpose"), *CANCEL_COLUMNS)


def commercial_cancellations(cancellations: DataFrame) -> DataFrame:
    c = normalize_cancellations(cancellations)
    return c.where(F.col("cause").startswith(rules.COMMERCIAL_CAUSE_PREFIX))


def cash_cancellations(cancellations: DataFrame) -> DataFrame:
    c = normalize_cancellations(cancellations)
    return c.where(F.col("cause") != rules.NON_CASH_CAUSE)


def net_of_tax(tickets: DataFrame) -> DataFrame:
    """Each ticket's amount without sales tax, as a double."""
    t = tickets.withColumn("store_id", norm_code("store_id"))
    reduced = is_reduced_rate(F.col("store_id"), F.col("sale_date"))
    return t.select("sale_id", "store_id", "sale_date", "amount", net_double(F.col("amount"), reduced).alias("net"))


def active_stores(stores: DataFrame) -> DataFrame:
    """Normalised codes of active stores."""
    s = normalize_stores(stores).where((F.col("active") == 1) & F.col("store_id").isNotNull())
    return s.select("store_id").distinct()


def active_store_sales(tickets: DataFrame, stores: DataFrame) -> DataFrame:
    """Tickets of active stores, store code normalised, other columns as given, repeats kept."""
    t = tickets.withColumn("store_id", norm_code("store_id"))
    return t.join(active_stores(stores), "store_id", "left_semi").select(*TICKET_COLUMNS)


def cancelled_sales(cancellations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each cancellation with every ticket row of its sale, however old; codes as stored."""
    t = tickets.select("sale_id", "store_id", "sale_date", "sale_time_s", "sale_type", "amount")
    c = cancellations.select(*CANCEL_COLUMNS)
    return c.join(t, "sale_id", "inner")


def counted_tickets(tickets: DataFrame, stores: DataFrame, scope: Scope) -> DataFrame:
    """Tickets passing the store tests and having a time: the base of both legs.

    Adds ``reduced`` (reduced tax rate) so later sums split gross by divisor.
    """
    t = normalize_tickets(tickets).where(F.col("sale_time_s").isNotNull() & scope_condition(F.col("store_id"), scope))
    t = t.join(active_stores(stores), "store_id", "left_semi")
    return t.withColumn("reduced", is_reduced_rate(F.col("store_id"), F.col("sale_date")))


def signed_legs(
    tickets: DataFrame,
    cancellations: DataFrame,
    stores: DataFrame,
    scope: Scope = rules.SHIPPED_SCOPE,
    reversal_tickets: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Positive sale legs and negative commercial-cancellation legs, bag union.

    ``loaded_at`` is when the leg became known: the ticket's load time for a
    sale, the later of the cancellation's and the ticket's for a reversal.
    ``row_loaded_at`` is when the leg's own row was loaded.
    The cancellation side is not limited by the ticket's date.
    ``reversal_tickets`` (default ``tickets``) is where cancellations look
    their tickets up, for callers that read a narrower set of tickets for the
    sale leg than for the lookup.  ``carry`` names more ticket columns to keep.
    """
    base = counted_tickets(tickets, stores, scope)
    lookup = base if reversal_tickets is None else counted_tickets(reversal_tickets, stores, scope)
    sales = base.where(eligible_condition()).select(
        F.col("sale_date").alias("day"),
        F.lit(1).alias("sign"),
        "sale_id",
        "store_id",
        "sale_type",
        "sale_time_s",
        "amount",
        "reduced",
        "loaded_at",
        F.col("loaded_at").alias("row_loaded_at"),
        *carry,
    )
    cancels = commercial_cancellations(cancellations).select(
        "sale_id", F.col("cancel_date").alias("day"), F.col("loaded_at").alias("cancel_loaded_at")
    )
    reversals = cancels.join(
        lookup.select("sale_id", "store_id", "sale_type", "sale_time_s", "amount", "reduced", "loaded_at", *carry),
        "sale_id",
        "inner",
    ).select(
        "day",
        F.lit(-1).alias("sign"),
        "sale_id",
        "store_id",
        "sale_type",
        "sale_time_s",
        "amount",
        "reduced",
        F.greatest("loaded_at", "cancel_loaded_at").alias("loaded_at"),
        F.col("cancel_loaded_at").alias("row_loaded_at"),
        *carry,
    )
    return sales.unionByName(reversals)


def close_legs(legs: DataFrame) -> DataFrame:
    """Legs passing the close cutoff (up to 24:00:00)."""
    return legs.where(F.col("sale_time_s") <= DAY_SECONDS)


def signed_ledger(tickets: DataFrame, cancellations: DataFrame, stores: DataFrame) -> DataFrame:
    """Close-form signed rows with their net of tax as a double."""
    legs = close_legs(signed_legs(tickets, cancellations, stores))
    return legs.select(
        "day",
        "sign",
        "sale_id",
        "store_id",
        "sale_type",
        "sale_time_s",
        (F.col("sign") * net_double(F.col("amount"), F.col("reduced"))).alias("net"),
    )


def leg_atoms(legs: DataFrame, by_type: bool = True) -> DataFrame:
    """Legs collapsed to (day, sign, sale time, type, rate): row count and gross sum.

    Every report figure is a sum over these atoms, so the large shuffle of
    the reports happens once, here, with map-side partial aggregation; at
    most a few million atoms exist per day whatever the ticket volume.
    Without ``by_type``, all legs of a sale time are one atom with a gross sum
    per rate: :func:`time_groups` then needs no second shuffle.
    """
    if not by_type:
        std, red = gross_split(F.col("amount"), F.col("reduced"))
        return legs.groupBy("day", "sign", "sale_time_s").agg(
            F.count(F.lit(1)).alias("n"), std.alias("gross_std"), red.alias("gross_reduced")
        )
    return legs.groupBy("day", "sign", "sale_time_s", "sale_type", "reduced").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("gross")
    )


def time_groups(atoms: DataFrame) -> DataFrame:
    """Per (day, sign, sale time): row count and net rounded to cents.

    This is the intraday staging grain: each leg's net is rounded per exact
    sale time before any total is taken.
    """
    if "gross_std" in atoms.columns:  # already one atom per sale time
        g = atoms.withColumnRenamed("n", "operations")
    else:
        std, red = gross_split(F.col("gross"), F.col("reduced"))
        g = atoms.groupBy("day", "sign", "sale_time_s").agg(
            F.sum("n").alias("operations"), std.alias("gross_std"), red.alias("gross_reduced")
        )
    return g.withColumn("net", F.coalesce(net_from_gross(F.col("gross_std"), F.col("gross_reduced")), F.lit(0)))


def sales_by_time(tickets: DataFrame, stores: DataFrame, scope: Scope = rules.SHIPPED_SCOPE) -> DataFrame:
    """Counted sales per sale date and exact time: operations and rounded net."""
    base = counted_tickets(tickets, stores, scope).where(eligible_condition())
    legs = base.select(
        F.col("sale_date").alias("day"), F.lit(1).alias("sign"), "sale_time_s", "sale_type", "amount", "reduced"
    )
    g = time_groups(leg_atoms(legs, by_type=False))
    return g.select(
        F.col("day").alias("sale_date"),
        "sale_time_s",
        F.floor(F.col("sale_time_s") / HOUR_SECONDS).cast("int").alias("hour"),
        F.col("operations").cast("long").alias("operations"),
        F.col("net").cast("decimal(38,2)").alias("net"),
    )


def reversals_by_time(
    cancellations: DataFrame,
    tickets: DataFrame,
    stores: DataFrame,
    scope: Scope = rules.SHIPPED_SCOPE,
) -> DataFrame:
    """Commercial cancellations per cancel date and original sale time, negated."""
    base = counted_tickets(tickets, stores, scope)
    cancels = commercial_cancellations(cancellations).select("sale_id", F.col("cancel_date").alias("day"))
    legs = cancels.join(
        base.select("sale_id", "sale_time_s", "sale_type", "amount", "reduced"), "sale_id", "inner"
    ).withColumn("sign", F.lit(-1))
    g = time_groups(leg_atoms(legs))
    return g.select(
        F.col("day").alias("cancel_date"),
        "sale_time_s",
        F.floor(F.col("sale_time_s") / HOUR_SECONDS).cast("int").alias("hour"),
        (-F.col("operations")).cast("long").alias("operations"),
        (-F.col("net")).cast("decimal(38,2)").alias("net"),
    )
