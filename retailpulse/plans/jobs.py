"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each reads the tables it
needs with declared schemas, runs one plan, writes the tables its job owns
(report results, outboxes, registries) below the session's output root, and
returns the resulting DataFrame.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse import rules
from retailpulse.operators import cash as cash_ops
from retailpulse.operators import messages as msg_ops
from retailpulse.operators import sales as sales_ops
from retailpulse.plans import analytics, arrears, audits, dispatch, history, models, registered, replay, reports, schedule
from retailpulse.plans import runs as run_plans
from retailpulse.plans import scoped_close as scoped
from retailpulse.plans.scoped_close import CloseTask
from retailpulse.session import checkpoint_dir, table_path
from retailpulse.sources import ingest
from retailpulse.sources import ledger as ledger_src
from retailpulse.sources.sinks import month_of, overwrite_partitions
from retailpulse.sources.upserts import read_upserted, upsert_table
from retailpulse.streaming import ledger_streams, message_streams
from retailpulse.streaming.common import StreamState, extract_sources

# Dates of the single-day ticket scan example.
SCAN_EXAMPLE_DATES = (date(2014, 6, 11), date(2013, 6, 12))
# Report hour of the cutoff example (intraday form), besides the close form.
CUTOFF_EXAMPLE_HOUR = 13


def _ledger(spark: SparkSession, base_dir: str) -> ledger_src.Ledger:
    return ledger_src.read_ledger(spark, base_dir)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return ledger_src.read_table(spark, base_dir, name)


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a small result once into the shared checkpoint folder and read it from there.

    Used for frames sized by the schedule or the task list (one row per run
    or per task), which are both written and returned; nothing stays pinned
    in executor memory.
    """
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _write_results(spark: SparkSession, df: DataFrame, report: str) -> DataFrame:
    """Upsert a report's rows into its results table, by run_id and month, and return them."""
    return upsert_table(spark, df, table_path(spark, f"results/{report}"), ["run_id"], month_of(F.col("report_day")))


# ------------------------------------------------------------ ledger operators


def scan_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows of the example report dates, read with the declared schema."""
    return ledger_src.scan_ledger(spark, base_dir, SCAN_EXAMPLE_DATES)


def eligible_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets that count as sales (positive amount, type other than 0A)."""
    return sales_ops.eligible_sales(_table(spark, base_dir, "sale_tickets"))


def store_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets of stores inside the shipped store scope."""
    return sales_ops.store_scope(_table(spark, base_dir, "sale_tickets"), rules.SHIPPED_SCOPE)


def time_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets before the example report hour and up to 24:00:00, one row per passing form."""
    return sales_ops.time_cutoff_forms(_table(spark, base_dir, "sale_tickets"), CUTOFF_EXAMPLE_HOUR)


def cancellation_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellations per purpose: commercial causes for sales, all but A1 for cash."""
    return sales_ops.cancellation_scope(_table(spark, base_dir, "cancellations"))


def net_of_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticket's amount without sales tax."""
    return sales_ops.net_of_tax(_table(spark, base_dir, "sale_tickets"))


def active_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets of active stores."""
    return sales_ops.active_store_sales(_table(spark, base_dir, "sale_tickets"), _table(spark, base_dir, "stores"))


def cancelled_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cancellation with every ticket row of its sale."""
    return sales_ops.cancelled_sales(_table(spark, base_dir, "cancellations"), _table(spark, base_dir, "sale_tickets"))


def sales_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted sales per day and exact sale time, net rounded to cents."""
    return sales_ops.sales_by_time(_table(spark, base_dir, "sale_tickets"), _table(spark, base_dir, "stores"))


def reversals_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commercial cancellations per cancellation day and original sale time, negated."""
    L = _ledger(spark, base_dir)
    return sales_ops.reversals_by_time(L.cancellations, L.tickets, L.stores)


def signed_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-form sale and cancellation legs with signed net."""
    L = _ledger(spark, base_dir)
    return sales_ops.signed_ledger(L.tickets, L.cancellations, L.stores)


def sales_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-day net sales per type column and in total."""
    return reports.sales_by_type(_ledger(spark, base_dir))


def zero_fill_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both compared days of every intraday run, zero when empty."""
    return reports.zero_fill_periods(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))


def period_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference, percent, sign and show-percent flag of every intraday run."""
    return reports.period_variation(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))


def comparison_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's report day, hour and comparison day."""
    return run_plans.comparison_calendar(_table(spark, base_dir, "report_runs"))


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's week number, year, printed date and legend."""
    return run_plans.period_labels(_table(spark, base_dir, "report_runs"))


def hourly_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense (day, hour) grid of intraday net and its running total."""
    return reports.hourly_running_totals(_ledger(spark, base_dir))


# -------------------------------------------------------------- cash operators


def sales_with_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets with their credit's down payment."""
    return cash_ops.sales_with_credit(_table(spark, base_dir, "sale_tickets"), _table(spark, base_dir, "credits"))


def sale_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash taken at sale per ticket, by bucket."""
    return cash_ops.sale_receipts(_table(spark, base_dir, "sale_tickets"), _table(spark, base_dir, "credits"))


def refund_outflows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds of cancellations, negated, in the original sale's bucket."""
    return cash_ops.refund_outflows(_table(spark, base_dir, "cancellations"), _table(spark, base_dir, "sale_tickets"))


def payments_with_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with their credit account and ticket."""
    L = _ledger(spark, base_dir)
    return cash_ops.payments_with_account(L.payments, L.credits, L.tickets)


def eligible_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that count as collections."""
    L = _ledger(spark, base_dir)
    return cash_ops.eligible_payments(L.payments, L.credits, L.tickets)


def collection_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible payments with their collection channel and value."""
    L = _ledger(spark, base_dir)
    return cash_ops.collection_channels(L.payments, L.credits, L.tickets)


def cash_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-day cash-flow buckets for every dated day."""
    return reports.cash_totals(_ledger(spark, base_dir))


# --------------------------------------------------------------------- reports


def intraday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every intraday run answered in one job; results written per run by report day."""
    df = reports.intraday_sales(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))
    return _write_results(spark, df, "intraday")


def intraday_sales_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every by-type intraday run answered in one job; results upserted by run."""
    df = reports.intraday_sales_by_type(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))
    return _write_results(spark, df, "intraday_by_type")


def daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every close run answered in one job; results upserted by run."""
    df = reports.daily_close(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))
    return _write_results(spark, df, "close")


def cash_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cash-flow run answered in one job; results upserted by run."""
    df = reports.cash_flow(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))
    return _write_results(spark, df, "cash_flow")


def intraday_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chat text of every intraday run."""
    return reports.intraday_message(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))


def _report_messages(spark: SparkSession, ledger: ledger_src.Ledger, runs: DataFrame) -> DataFrame:
    """All four reports' messages from one reduction of the sales legs, materialised."""
    return _materialize(spark, dispatch.report_messages(ledger, runs))


def render_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message text of every run of the four reports."""
    return _report_messages(spark, _ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))


# -------------------------------------------------------------------- messages


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated send requests; rejects are stored with their reason."""
    v = _materialize(spark, msg_ops.validate_requests(_table(spark, base_dir, "raw_requests")))
    rejects = v.where(~F.col("valid")).select("request_id", "received_at", "reason")
    upsert_table(spark, rejects, table_path(spark, "rejects/requests"), ["request_id"], month_of(F.col("received_at")))
    return v


def validate_task_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task definition requests, accepted with typed fields or rejected with a reason."""
    return msg_ops.validate_task_definitions(_table(spark, base_dir, "raw_tasks"))


def _upsert_registry(spark: SparkSession, raw_tasks: DataFrame) -> DataFrame:
    """Merge a batch of task requests into the registry table and return the new registry."""
    path = table_path(spark, "registry/tasks")
    current = read_upserted(spark, path)
    return upsert_table(spark, msg_ops.merge_registry(current, raw_tasks), path, ["task_name"], F.lit("all"))


def latest_task_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last accepted definition per task name over the requests.

    The registry table is merged with them, so a definition newer than any
    of these requests, registered by an earlier batch, stays in place.
    """
    raw = _table(spark, base_dir, "raw_tasks")
    _upsert_registry(spark, raw)
    return msg_ops.latest_task_definitions(raw)


def task_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies to every task request; accepted definitions upserted into the registry."""
    raw = _table(spark, base_dir, "raw_tasks")
    replies = upsert_table(spark, msg_ops.task_replies(raw), table_path(spark, "task_replies"), ["request_id"],
                           month_of(F.col("received_at")))
    _upsert_registry(spark, raw)
    return replies.drop("received_at")


def fan_out_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """One delivery per phone of every valid send request."""
    return msg_ops.fan_out_recipients(_table(spark, base_dir, "raw_requests"))


def reconcile_acks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: deliveries, acknowledged deliveries, completeness and last receipt."""
    return msg_ops.reconcile_acks(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "acks"))


def pending_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries without any receipt."""
    return msg_ops.pending_deliveries(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "acks"))


def route_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each finished request's route, successful account, alerts and e-mail list."""
    return msg_ops.route_failures(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "attempts"))


def admin_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per administrator alert."""
    return msg_ops.admin_alerts(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "attempts"))


def email_fallback_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail fallbacks, written to the e-mail outbox where they stay until sent."""
    df = msg_ops.email_fallback_outbox(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "attempts"))
    sent = upsert_table(spark, df, table_path(spark, "email_outbox"), ["request_id"], month_of(F.col("received_at")))
    return sent.drop("received_at")


def message_delivery_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status row per send request."""
    return msg_ops.message_delivery_outcome(
        _table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "attempts"), _table(spark, base_dir, "acks")
    )


def recipient_delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries and acknowledgements per phone."""
    return msg_ops.recipient_delivery_stats(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "acks"))


def account_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempt outcomes per sending account rank."""
    return msg_ops.account_failure_rates(_table(spark, base_dir, "attempts"))


def request_rejects_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected send and task requests per day and reason."""
    return msg_ops.request_rejects_summary(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "raw_tasks"))


def delivery_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate receipt delay quantiles per day."""
    return msg_ops.delivery_latency_quantiles(_table(spark, base_dir, "raw_requests"), _table(spark, base_dir, "acks"))


def approx_distinct_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct phones and mails reached per month."""
    return msg_ops.approx_distinct_recipients(_table(spark, base_dir, "raw_requests"))


# -------------------------------------------------------------------- dispatch


def _addressed(spark: SparkSession, base_dir: str) -> DataFrame:
    L = _ledger(spark, base_dir)
    runs = _table(spark, base_dir, "report_runs")
    registry = msg_ops.latest_task_definitions(_table(spark, base_dir, "raw_tasks"))
    return dispatch.address(runs, registry, _report_messages(spark, L, runs))


def task_schedule(spark: SparkSession, base_dir: str, first: date = date(2014, 1, 1),
                  last: date = date(2014, 12, 31)) -> DataFrame:
    """The runs due from the registered tasks' cron texts, with the definition in force at each."""
    return schedule.task_schedule(_table(spark, base_dir, "raw_tasks"), first, last)


def schedule_adherence(spark: SparkSession, base_dir: str, first: date = date(2014, 1, 1),
                       last: date = date(2014, 12, 31)) -> DataFrame:
    """Which due runs took place, how late, and which were missed."""
    return schedule.schedule_adherence(task_schedule(spark, base_dir, first, last),
                                       _table(spark, base_dir, "report_runs"))


def registered_sql_reports(spark: SparkSession, base_dir: str, day: date = SCAN_EXAMPLE_DATES[0]) -> DataFrame:
    """The results of every registered task's own SQL for a day.

    The queries run in a session of their own, so the caller's views stay as they are.
    """
    checkpoint_dir(spark)
    own = spark.newSession()
    names = ("sale_tickets", "stores", "cancellations", "credits", "payments")
    definitions = msg_ops.latest_task_definitions(_table(own, base_dir, "raw_tasks"))
    return registered.registered_sql_reports(own, {n: _table(own, base_dir, n) for n in names}, definitions, day)


def address_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's message addressed to its task's recipients."""
    return _addressed(spark, base_dir).drop("report_day")


def write_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send-request bodies of the addressed reports, written to the outbox table."""
    out = dispatch.with_body(_addressed(spark, base_dir)).select("run_id", "report_day", "body")
    return upsert_table(spark, out, table_path(spark, "outbox/reports"), ["run_id"],
                        month_of(F.col("report_day"))).drop("report_day")


def scheduled_report_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The service's main job: all scheduled reports computed, addressed and queued.

    The sales legs are reduced once and shared by the three sales reports.
    Report messages and the outbox hold one row per run; a re-run replaces
    the rows of the runs it computes.
    """
    L = _ledger(spark, base_dir)
    runs = _table(spark, base_dir, "report_runs")
    month = month_of(F.col("report_day"))
    results = upsert_table(spark, dispatch.report_messages(L, runs), table_path(spark, "results/messages"), ["run_id"],
                           month)
    registry = msg_ops.latest_task_definitions(_table(spark, base_dir, "raw_tasks"))
    addressed = dispatch.with_body(dispatch.address(runs, registry, results))
    out = upsert_table(spark, addressed, table_path(spark, "outbox/dispatch"), ["run_id"], month)
    return out.select("run_id", "task_name", "phones", "mails", "msg", "body")


def dispatch_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each run could have sent when it fired, and whether its report has changed since."""
    return replay.dispatch_replay(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"),
                                  _table(spark, base_dir, "raw_tasks"))


# ------------------------------------------------------------------- analytics


def store_daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close figures per store and day."""
    return analytics.store_daily_close(_ledger(spark, base_dir))


def weekly_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close net per report week against the same week a year earlier."""
    return analytics.weekly_sales_summary(_ledger(spark, base_dir))


def monthly_sales_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close net per month and sale type."""
    return analytics.monthly_sales_by_type(_ledger(spark, base_dir))


def store_growth_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of 2014, the ten stores whose close grew most."""
    return analytics.store_growth_top10(_ledger(spark, base_dir))


def store_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday net per store and hour against the same weekday a year earlier."""
    return analytics.store_hourly_sales(_ledger(spark, base_dir))


# Tasks of the scoped close example: the chain, its credit sales, and the TCI stores around a year's end.
SCOPED_TASKS = [
    CloseTask("chain", date(2014, 1, 1), date(2014, 12, 31), 364),
    CloseTask("credit", date(2014, 1, 1), date(2014, 12, 31), None, "sale_type LIKE '1%'"),
    CloseTask("tci", date(2013, 12, 1), date(2014, 1, 31), 28, "store_id LIKE 'TCI%'"),
]


def scoped_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily close of several tasks, each with its own days and tickets."""
    return scoped.scoped_close(spark, _ledger(spark, base_dir), SCOPED_TASKS)


def cancellation_rate_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each store's monthly sales cancelled for commercial reasons."""
    return analytics.cancellation_rate_by_store(_ledger(spark, base_dir))


def tax_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross, net and tax per store, year and rate."""
    return analytics.tax_rate_summary(_ledger(spark, base_dir))


def collections_by_channel_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collections per day and channel."""
    return analytics.collections_by_channel_day(_ledger(spark, base_dir))


def collections_by_pay_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw instalment intake per reception point and month."""
    return analytics.collections_by_pay_point(_ledger(spark, base_dir))


def account_payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment history per credit account."""
    return analytics.account_payment_summary(_ledger(spark, base_dir))


def credit_arrears(spark: SparkSession, base_dir: str, first: date = date(2013, 1, 1),
                   last: date = date(2014, 12, 31)) -> DataFrame:
    """Outstanding and overdue credit per store at every month end."""
    return arrears.credit_arrears(_ledger(spark, base_dir), first, last)


def cancellation_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate days from sale to cancellation, per cause."""
    return analytics.cancellation_lag_quantiles(_ledger(spark, base_dir))


def ticket_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and p90 ticket amount per store and month."""
    return analytics.ticket_amount_quantiles(_ledger(spark, base_dir))


def approx_paying_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per day and approximate distinct paying accounts."""
    return analytics.approx_paying_accounts(_ledger(spark, base_dir))


# ---------------------------------------------------------------------- audits

AUDITED_TABLES = ("sale_tickets", "cancellations", "credits", "payments", "raw_requests", "raw_tasks", "attempts", "acks")


def orphan_records_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of ledger rows whose references lead nowhere."""
    return audits.orphan_records_audit(_ledger(spark, base_dir))


def duplicate_rows_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats and repeated keys per table."""
    return audits.duplicate_rows_audit({name: _table(spark, base_dir, name) for name in AUDITED_TABLES})


def late_arrivals_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late rows reach the extract, per table and business day."""
    return audits.late_arrivals_by_day(_ledger(spark, base_dir))


# --------------------------------------------------------------------- history

# Days of the backfill example: one whole week (263 scheduled runs).
BACKFILL_FIRST = date(2014, 6, 8)
BACKFILL_LAST = date(2014, 6, 14)


def report_backfill(spark: SparkSession, base_dir: str, first: date = BACKFILL_FIRST, last: date = BACKFILL_LAST,
                    scope: sales_ops.Scope = rules.SHIPPED_SCOPE) -> DataFrame:
    """Every scheduled report of a range of days in one job, written partitioned by report day."""
    df = _materialize(spark, history.report_backfill(spark, _ledger(spark, base_dir), first, last, scope=scope))
    overwrite_partitions(df, table_path(spark, "report_backfill"), ["report_day"])
    return df.drop("report_day")


def report_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each intraday figure as known when its run fired against the final one."""
    return history.report_restatement(_ledger(spark, base_dir), _table(spark, base_dir, "report_runs"))


# Example caller query: net sales before the run's hour by store, for the run
# day and the same weekday a year earlier, with the values computed per run.
PARAMETERIZED_VALUES = [
    ("day", "to_date(as_of)"),
    ("cutoff_hour", "hour(as_of)"),
    ("prior_day", "date_sub(day, :days_back)"),
]
PARAMETERIZED_ARGS = {"days_back": 364}
PARAMETERIZED_QUERY = """
WITH run_days AS (
  SELECT run_id, day AS sale_date, cutoff_hour, 'current' AS role FROM {runs}
  UNION ALL
  SELECT run_id, prior_day AS sale_date, cutoff_hour, 'prior' AS role FROM {runs}
), store_hours AS (
  SELECT sale_date, store_id, floor(sale_time_s / 3600) AS sale_hour, sum(amount) AS gross, count(*) AS tickets
  FROM {sales}
  WHERE sale_date IN (SELECT sale_date FROM run_days)
  GROUP BY ALL
)
SELECT d.run_id, s.store_id,
       sum(CASE WHEN d.role = 'current' THEN s.gross END) AS current_gross,
       sum(CASE WHEN d.role = 'prior' THEN s.gross END) AS prior_gross,
       sum(s.tickets) AS tickets
FROM run_days d
JOIN store_hours s ON s.sale_date = d.sale_date AND s.sale_hour < d.cutoff_hour
GROUP BY d.run_id, s.store_id
"""


def parameterized_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The example caller query with chained per-run values."""
    runs = run_plans.distinct_runs(_table(spark, base_dir, "report_runs"), "intraday")
    return history.parameterized_report(spark, _ledger(spark, base_dir), runs, PARAMETERIZED_QUERY, PARAMETERIZED_VALUES,
                                        args=PARAMETERIZED_ARGS)


def ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, normalised, date-partitioned ledger tables written below the output root."""
    return ingest.ledger_ingest(spark, base_dir, table_path(spark, "ledger"))


# ---------------------------------------------------------------------- models


def cancellation_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each sale of July-November 2014 is cancelled within 30 days."""
    return models.cancellation_risk_model(_ledger(spark, base_dir))


def daily_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily close forecast for November and December 2014."""
    return models.daily_sales_forecast(spark, _ledger(spark, base_dir))


# ------------------------------------------------------------------- streaming
#
# Each call runs the stream over the folder's files until nothing new is
# available and returns the final table.  The state (checkpoint, landed
# rows, results) of a call lives in its own folder below the output root;
# calling a streaming function again with the same StreamState resumes it.


def _fresh_state(spark: SparkSession, job: str, base_dir: str) -> StreamState:
    return StreamState.for_job(spark, job, f"{base_dir}#{uuid.uuid4().hex}")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send requests read from their files as a stream, once per request id."""
    state = _fresh_state(spark, "read_requests", base_dir)
    return message_streams.read_requests(spark, extract_sources(base_dir, ["raw_requests"])["raw_requests"], state)


def stream_request_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send requests validated and fanned out continuously into an outbox."""
    state = _fresh_state(spark, "stream_request_outbox", base_dir)
    source = extract_sources(base_dir, ["raw_requests"])["raw_requests"]
    return message_streams.stream_request_outbox(spark, source, state)


def stream_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request completion kept current as receipts stream in."""
    state = _fresh_state(spark, "stream_delivery_status", base_dir)
    deliveries = msg_ops.fan_out_recipients(_table(spark, base_dir, "raw_requests"))
    source = extract_sources(base_dir, ["acks"])["acks"]
    return message_streams.stream_delivery_status(spark, source, deliveries, state)


def stream_intraday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intraday figures per day and hour kept current as the ledger streams in."""
    state = _fresh_state(spark, "stream_intraday_sales", base_dir)
    sources = extract_sources(base_dir, ledger_streams.INTRADAY_TABLES)
    return ledger_streams.stream_intraday_sales(spark, sources, _table(spark, base_dir, "stores"), state)


def stream_cash_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash-flow buckets per day and hour kept current as the ledger streams in."""
    state = _fresh_state(spark, "stream_cash_flow", base_dir)
    sources = extract_sources(base_dir, ledger_streams.CASH_TABLES)
    return ledger_streams.stream_cash_flow(spark, sources, _table(spark, base_dir, "credits"), state)
