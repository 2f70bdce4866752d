"""Message flow: request validation, task registry, fan-out, receipts and routing.

Bodies are JSON parsed into Spark variants, so a missing key (SQL null) is
told apart from a JSON ``null`` (a variant of type VOID) and from a value of
the wrong type.  A body is ``malformed`` if it is not one JSON object, or
repeats a key at its top level; nested objects may repeat keys.  Rejected
requests are kept with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_BREAK_TOKEN = "#13"

REQUEST_FIELDS = (("phones", "array"), ("mails", "array"), ("msg", "string"))
TASK_FIELDS = (
    ("task_name", "string"),
    ("phones", "array"),
    ("mails", "array"),
    ("cron", "string"),
    ("sql", "string"),
)

ALERT_OUTCOMES = ("error", "keystore_error")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_type(value: Column, kind: str) -> Column:
    schema = F.schema_of_variant(value)
    if kind == "array":
        return schema.startswith("ARRAY")
    return schema == "STRING"


#: What is not a string, list, object, truth value or null, is a number.
OTHER_KINDS = r"^(STRING|ARRAY|OBJECT|BOOLEAN|VOID)"
NUMBER = r"-?[0-9][0-9.eE+-]*"


def _with_quoted_numbers(body: Column) -> Column:
    """A JSON text with quotes around its numbers, so that a parser returns them as written.

    Escapes stand only in strings and are dropped; every second part between quotes is a string.
    """
    parts = F.split(F.regexp_replace(body, r"\\.", ""), '"', -1)
    return F.array_join(F.transform(
        parts, lambda part, k: F.when(k % 2 == 0, F.regexp_replace(part, NUMBER, '"$0"')).otherwise(part)), '"')


def _string_array(value: Column, body: Column, name: str) -> Column:
    """A JSON array as strings: strings kept exactly, other items as their JSON text.

    Numbers are read from the body's text, which keeps ``1.50``, ``1e3`` and
    integers of any length as they are written.  Only lists that hold
    more than strings need it.
    """
    items = F.try_variant_get(value, "$", "array<variant>")
    texts, numbers = (F.from_json(text, f"{name} array<string>")[name] for text in (body, _with_quoted_numbers(body)))

    def item_text(x: Column, k: Column) -> Column:
        kind = F.schema_of_variant(x)
        number = F.when(~kind.rlike(OTHER_KINDS), F.get(numbers, k))
        return F.when(kind == "STRING", F.variant_get(x, "$", "string")).otherwise(
            F.coalesce(number, F.get(texts, k), F.to_json(x)))

    mixed = F.exists(items, lambda x: F.schema_of_variant(x) != "STRING")
    return F.when(mixed, F.transform(items, item_text)).otherwise(F.try_variant_get(value, "$", "array<string>"))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def _field_checks(v: Column, fields) -> list[tuple[Column, str]]:
    checks = [(_field(v, name).isNull(), f"missing:{name}") for name, _ in fields]
    checks += [(~_is_type(_field(v, name), kind), f"type:{name}") for name, kind in fields]
    return checks


def _typed(v: Column, name: str, kind: str) -> Column:
    value = _field(v, name)
    if kind == "array":
        return _string_array(value, F.col("body"), name)
    return F.variant_get(value, "$", "string")


def _parsed(raw: DataFrame) -> DataFrame:
    """One row per request with its body as the variant ``_v``, null unless it is one well-formed object.

    The parser ignores text behind a complete value.  Only a body with nothing
    behind its object parses both as an array's item and as an object's value.
    """
    # Without this setting, a key repeated in a nested object fails the whole body.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    as_item = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    as_value = F.try_parse_json(F.concat(F.lit('{"b":'), "body", F.lit("}")))
    keys = F.json_object_keys("body")
    whole = (F.size(keys) == F.size(F.array_distinct(keys))) & as_item.isNotNull()
    value = F.when(whole, F.try_variant_get(as_value, "$.b", "variant"))
    return raw.dropDuplicates(["request_id"]).withColumn("_v", value)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """One row per request: valid typed (phones, mails, msg) or the first failing reason.

    Checks run in order: malformed, missing keys (phones, mails, msg), then
    types.  The message's ``#13`` tokens become line breaks.
    """
    r = _parsed(raw_requests)
    v = F.col("_v")
    reason = _first_reason([(~_is_object(v), "malformed")] + _field_checks(v, REQUEST_FIELDS))
    r = r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    return r.select(
        "request_id",
        "received_at",
        "valid",
        "reason",
        F.when(ok, _typed(v, "phones", "array")).alias("phones"),
        F.when(ok, _typed(v, "mails", "array")).alias("mails"),
        F.when(ok, F.replace(_typed(v, "msg", "string"), F.lit(LINE_BREAK_TOKEN), F.lit("\n"))).alias("msg"),
    )


def validate_task_definitions(raw_tasks: DataFrame) -> DataFrame:
    """One row per task request: accepted with typed fields, or the first failing reason."""
    r = _parsed(raw_tasks)
    v = F.col("_v")
    op = _field(v, "operation")
    op_is_add = F.coalesce((F.schema_of_variant(op) == "STRING") & (F.variant_get(op, "$", "string") == "add"), F.lit(False))
    checks = [(~_is_object(v), "malformed"), (op.isNull(), "missing:operation"), (~op_is_add, "operation")]
    checks += _field_checks(v, TASK_FIELDS)
    r = r.withColumn("reason", _first_reason(checks)).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    return r.select(
        "request_id",
        "received_at",
        "valid",
        "reason",
        *[F.when(ok, _typed(v, name, kind)).alias(name) for name, kind in TASK_FIELDS],
    )


REGISTRY_COLUMNS = ["task_name", "request_id", "received_at", "phones", "mails", "cron", "sql"]


def latest_definitions(definitions: DataFrame) -> DataFrame:
    """Per task name, the definition with the greatest (received_at, request_id).

    Works on accepted definitions or on a registry unioned with new ones, so
    merging batches one at a time gives the same registry as one run.
    """
    d = definitions.select(*REGISTRY_COLUMNS)
    order = F.struct("received_at", "request_id")
    best = F.max_by(F.struct(*REGISTRY_COLUMNS[1:]), order)
    return d.groupBy("task_name").agg(best.alias("d")).select("task_name", "d.*")


def latest_task_definitions(raw_tasks: DataFrame) -> DataFrame:
    """The task registry: last accepted definition per task name."""
    v = validate_task_definitions(raw_tasks).where("valid")
    return latest_definitions(v)


def merge_registry(registry: DataFrame | None, raw_tasks: DataFrame) -> DataFrame:
    """Upsert accepted definitions of a batch into an existing registry."""
    new = validate_task_definitions(raw_tasks).where("valid").select(*REGISTRY_COLUMNS)
    if registry is None:
        return latest_definitions(new)
    return latest_definitions(registry.select(*REGISTRY_COLUMNS).unionByName(new))


def task_replies(raw_tasks: DataFrame) -> DataFrame:
    """A reply per task request: 'ok' with the task name, or the rejection reason."""
    v = validate_task_definitions(raw_tasks)
    return v.select(
        "request_id",
        "received_at",
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.col("reason")).alias("result"),
        F.when(F.col("valid"), F.col("task_name")).alias("task_name"),
    )


def fan_out(valid_requests: DataFrame) -> DataFrame:
    """One delivery per phone of each valid request, with its 0-based position."""
    return valid_requests.select(
        "request_id", "received_at", "msg", F.posexplode("phones").alias("position", "phone")
    ).select("request_id", F.col("position").cast("int").alias("position"), "received_at", "phone", "msg")


def fan_out_recipients(raw_requests: DataFrame) -> DataFrame:
    return fan_out(validate_requests(raw_requests).where("valid"))


def receipts_by_delivery(acks: DataFrame) -> DataFrame:
    """Acknowledgements collapsed per (request, position): any receipt, first and last time."""
    return acks.groupBy("request_id", "position").agg(
        F.min("acked_at").alias("first_ack_at"), F.max("acked_at").alias("last_ack_at")
    )


def delivery_receipts(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Deliveries with an ``acked`` flag and their receipt times; unknown receipts ignored."""
    r = receipts_by_delivery(acks).withColumn("acked", F.lit(True))
    d = deliveries.join(r, ["request_id", "position"], "left")
    return d.withColumn("acked", F.coalesce("acked", F.lit(False)))


def reconcile(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Per request with deliveries: counts, completeness and the last receipt time."""
    d = delivery_receipts(deliveries, acks)
    g = d.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.count_if("acked").cast("int").alias("acked"),
        F.max("last_ack_at").alias("last_ack_at"),
    )
    return g.select(
        "request_id", "deliveries", "acked", (F.col("acked") == F.col("deliveries")).alias("complete"), "last_ack_at"
    )


def reconcile_acks(raw_requests: DataFrame, acks: DataFrame) -> DataFrame:
    return reconcile(fan_out_recipients(raw_requests), acks)


def pending_deliveries(raw_requests: DataFrame, acks: DataFrame) -> DataFrame:
    """Deliveries without any receipt."""
    d = fan_out_recipients(raw_requests)
    a = acks.select("request_id", "position")
    return d.join(a, ["request_id", "position"], "left_anti").select("request_id", "position", "phone", "received_at")


def _alert_condition() -> Column:
    return F.col("outcome").isin(*ALERT_OUTCOMES) | ((F.col("outcome") == "auth_error") & (F.col("attempt") == 2))


def route_outcomes(valid_requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Finished requests: route, successful account, alert count and e-mail fallback list."""
    a = attempts.dropDuplicates()
    finished = a.where(F.col("is_last")).select("request_id").distinct()
    a = a.join(finished, "request_id", "left_semi")
    g = a.groupBy("request_id").agg(
        F.bool_or(F.col("outcome") == "ok").alias("any_ok"),
        F.min(F.when(F.col("outcome") == "ok", F.col("account_rank"))).alias("account_rank"),
        F.count_if(_alert_condition()).cast("int").alias("alerts"),
    )
    g = g.join(valid_requests.select("request_id", "mails"), "request_id", "inner")
    route = F.when(F.col("any_ok"), F.lit("chat")).otherwise(F.lit("email"))
    return g.select(
        "request_id",
        route.alias("route"),
        F.col("account_rank").cast("int").alias("account_rank"),
        (F.col("alerts") + F.when(F.col("any_ok"), 0).otherwise(1)).cast("int").alias("alerts"),
        F.when(~F.col("any_ok"), F.col("mails")).alias("email_to"),
    )


def route_failures(raw_requests: DataFrame, attempts: DataFrame) -> DataFrame:
    return route_outcomes(validate_requests(raw_requests).where("valid"), attempts)


def admin_alerts(raw_requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per administrator alert: failed attempts, key store errors, e-mail fallbacks."""
    routes = route_failures(raw_requests, attempts)
    a = attempts.dropDuplicates().join(routes.select("request_id"), "request_id", "left_semi")
    failed = a.where(_alert_condition()).select(
        "request_id", F.col("outcome").alias("kind"), "account_rank", "attempt"
    )
    fallback = routes.where(F.col("route") == "email").select(
        "request_id",
        F.lit("email_fallback").alias("kind"),
        F.lit(None).cast("int").alias("account_rank"),
        F.lit(None).cast("int").alias("attempt"),
    )
    return failed.unionByName(fallback)


def email_fallback_outbox(raw_requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """E-mails to send for requests no chat account delivered."""
    valid = validate_requests(raw_requests).where("valid")
    routes = route_outcomes(valid, attempts).where(F.col("route") == "email").select("request_id")
    return routes.join(valid.select("request_id", "received_at", "mails", "msg"), "request_id", "inner")


def message_delivery_outcome(raw_requests: DataFrame, attempts: DataFrame, acks: DataFrame) -> DataFrame:
    """One status row per request: invalid, no_recipients, pending, chat or email."""
    v = validate_requests(raw_requests)
    valid = v.where("valid")
    routes = route_outcomes(valid, attempts)
    counts = reconcile(fan_out(valid), acks)
    finished = attempts.where(F.col("is_last")).select("request_id").distinct().withColumn("finished", F.lit(True))
    r = v.join(routes, "request_id", "left").join(counts, "request_id", "left").join(finished, "request_id", "left")
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when((F.size("phones") == 0) & F.col("finished").isNull(), F.lit("no_recipients"))
        .when(F.col("finished").isNull(), F.lit("pending"))
        .otherwise(F.col("route"))
    )
    r = r.withColumn("status", status)
    return r.select(
        "request_id",
        "status",
        "reason",
        F.coalesce("deliveries", F.lit(0)).cast("int").alias("deliveries"),
        F.coalesce("acked", F.lit(0)).cast("int").alias("acked"),
        F.when(F.col("status").isin("chat", "email"), F.col("alerts")).cast("int").alias("alerts"),
    )


def recipient_delivery_stats(raw_requests: DataFrame, acks: DataFrame) -> DataFrame:
    """Per phone: deliveries made, how many acknowledged, and the rate."""
    d = delivery_receipts(fan_out_recipients(raw_requests), acks)
    g = d.groupBy("phone").agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("acked").alias("acked"))
    return g.withColumn("ack_rate", F.col("acked") / F.col("deliveries"))


def account_failure_rates(attempts: DataFrame) -> DataFrame:
    """Outcome counts per sending account rank, with the share within the rank."""
    a = attempts.dropDuplicates()
    g = a.groupBy("account_rank", "outcome").agg(F.count(F.lit(1)).alias("attempts"))
    per_rank = Window.partitionBy("account_rank")
    return g.withColumn("share", F.col("attempts") / F.sum("attempts").over(per_rank))


def request_rejects_summary(raw_requests: DataFrame, raw_tasks: DataFrame) -> DataFrame:
    """Rejected send and task requests per day and reason."""
    req = validate_requests(raw_requests).where(~F.col("valid")).withColumn("source", F.lit("request"))
    task = validate_task_definitions(raw_tasks).where(~F.col("valid")).withColumn("source", F.lit("task"))
    cols = ["source", "request_id", "received_at", "reason"]
    rej = req.select(*cols).unionByName(task.select(*cols))
    return rej.groupBy("source", F.to_date("received_at").alias("day"), "reason").agg(
        F.count_distinct("request_id").alias("rejects")
    )


def delivery_latency_quantiles(raw_requests: DataFrame, acks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per receipt day: acknowledged deliveries and approximate median and p95 delay in seconds."""
    d = delivery_receipts(fan_out_recipients(raw_requests), acks.where(F.col("acked_at").isNotNull()))
    d = d.where(F.col("first_ack_at").isNotNull())
    latency = F.timestamp_diff("SECOND", F.col("received_at"), F.col("first_ack_at"))
    d = d.withColumn("latency", latency)
    return d.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("acked"),
        F.percentile_approx("latency", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("latency", 0.95, accuracy).cast("long").alias("p95"),
    )


def approx_distinct_recipients(raw_requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: valid requests, and approximate distinct phones and mail addresses."""
    v = validate_requests(raw_requests).where("valid").withColumn("year", F.year("received_at")).withColumn(
        "month", F.month("received_at")
    )
    req = v.groupBy("year", "month").agg(F.count_distinct("request_id").alias("requests"))
    phones = v.select("year", "month", F.explode("phones").alias("x")).groupBy("year", "month").agg(
        F.approx_count_distinct("x", rsd).alias("phones")
    )
    mails = v.select("year", "month", F.explode("mails").alias("x")).groupBy("year", "month").agg(
        F.approx_count_distinct("x", rsd).alias("mails")
    )
    r = req.join(phones, ["year", "month"], "left").join(mails, ["year", "month"], "left")
    return r.select(
        "year",
        "month",
        "requests",
        F.coalesce("phones", F.lit(0)).alias("phones"),
        F.coalesce("mails", F.lit(0)).alias("mails"),
    )
