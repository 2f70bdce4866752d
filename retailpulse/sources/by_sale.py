"""The ledger stored by sale, for jobs over its whole history.

Cancellations, credits and payments refer to tickets of any age.  In tables that are
bucketed and sorted by ``sale_id``, a sale's rows lie in the same bucket of every
table, so these joins move no ticket between machines.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import SparkSession

from retailpulse.sources import schemas
from retailpulse.sources.ledger import Ledger

#: The tables with a sale id, by their name in a ledger.
KEYED = {"tickets": "sale_tickets", "cancellations": "cancellations", "credits": "credits", "payments": "payments"}
BUCKETS = 200


def _place(path: str, table: str, buckets: int) -> tuple[str, str]:
    """The catalog name and the folder of a table; both tell its number of buckets."""
    folder = f"{path.rstrip('/')}/{buckets}_buckets/{table}"
    return f"{table}_{hashlib.sha1(folder.encode()).hexdigest()[:12]}", folder


def store_by_sale(spark: SparkSession, ledger: Ledger, path: str, buckets: int = BUCKETS) -> Ledger:
    """Write the ledger's tables bucketed by sale id below ``path``, and return the ledger read from there.

    Choose ``buckets`` so that one bucket of tickets fits a task's memory.  Rows of
    an earlier write with as many buckets are replaced.
    """
    for field, table in KEYED.items():
        name, folder = _place(path, table, buckets)
        df = getattr(ledger, field).select([f.name for f in schemas.TABLES[table].fields])
        df.repartition(buckets, "sale_id").write.mode("overwrite").bucketBy(buckets, "sale_id").sortBy("sale_id").option(
            "path", folder).saveAsTable(name)
    return read_by_sale(spark, ledger, path, buckets)


def read_by_sale(spark: SparkSession, ledger: Ledger, path: str, buckets: int = BUCKETS) -> Ledger:
    """A ledger whose keyed tables come from :func:`store_by_sale`, also in a later session."""
    tables = {}
    for field, table in KEYED.items():
        name, folder = _place(path, table, buckets)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.TABLES[table].fields)
        location = folder.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (sale_id) SORTED BY (sale_id) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")
        tables[field] = spark.table(name)
    return replace(ledger, **tables)
