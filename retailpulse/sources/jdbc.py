"""Reading the ledger from the operational relational database.

Each table is read in parallel ranges of its numeric key, one connection each, and
Spark pushes filters and column pruning into the queries.  Ranges of equal
width would leave most rows in a few of them where ids cluster.  So the keys are
read first, alone and in ranges of equal width, and their quantiles become the
limits of ranges with about equally many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.sources import schemas

# Numeric key each ledger table is split on.
PARTITION_COLUMN = {
    "sale_tickets": "sale_id",
    "cancellations": "sale_id",
    "credits": "sale_id",
    "payments": "sale_id",
}


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the database columns to the declared schema (names matched case-insensitively)."""
    by_lower = {c.lower(): c for c in df.columns}
    fields = schemas.TABLES[table].fields
    if missing := [f.name for f in fields if f.name.lower() not in by_lower]:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in fields])


def key_ranges(keys: DataFrame, key: str, parts: int) -> list[str]:
    """Conditions that split a table into at most ``parts`` ranges of its key with about equally many rows.

    Each row meets exactly one condition, also one without a key or one that was
    added after the keys were read.  A key is never split.
    """
    shares = [k / parts for k in range(1, parts)]
    found = keys.agg(F.percentile_approx(key, shares, 100 * parts)).first()[0] if shares else None
    limits = sorted(set(found or []))
    if not limits:
        return ["1 = 1"]
    inner = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(limits, limits[1:])]
    return [f"{key} <= {limits[0]} OR {key} IS NULL", *inner, f"{key} > {limits[-1]}"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    db_table: str | None = None,
) -> DataFrame:
    """One ledger table from a JDBC source, in parallel key ranges when it has a numeric key."""
    props = dict(properties or {})
    source = db_table or table
    key = PARTITION_COLUMN.get(table)
    if key is None:
        return _conform(spark.read.jdbc(url, source, properties=props), table)
    bounds_query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return _conform(spark.read.jdbc(url, source, properties=props), table)
    keys = spark.read.jdbc(url, f"(SELECT {key} FROM {source}) row_keys", column=key, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props)
    ranges = key_ranges(keys, key, num_partitions)
    return _conform(spark.read.jdbc(url, source, predicates=ranges, properties=props), table)
