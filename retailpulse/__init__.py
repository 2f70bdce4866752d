"""retailpulse: management reporting for a retail ledger on Apache Spark.

The package turns a furniture chain's sales ledger (tickets, cancellations,
credit accounts and instalments) into the hourly and closing management
reports, and runs the message flow that delivers them, as DataFrame jobs.

Layout:

* ``sources``    declared schemas, table readers, ingest, JDBC reader
* ``functions``  column expressions: code normalisation, tax, calendar, money text
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins, legs, aggregates)
* ``plans``      whole jobs: the four reports, backfill, dispatch, analytics, audits
* ``streaming``  Structured Streaming jobs that keep figures and outboxes current
"""

__all__ = ["session", "rules"]
