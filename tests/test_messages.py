"""Message flow jobs: validation against a plain-Python statement of the rules,
fixed cases for routing and alerts, and the outbox and registry laws."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from retailpulse.operators import messages as M
from retailpulse.sources import schemas
from retailpulse.sources.ledger import read_table
from tests import bruteforce

T0 = datetime(2014, 6, 11, 10, 0)

# Request bodies invented for the tests, one per rule.
REQUEST_CASES = [
    ('{"phones":["5550100","5550100"],"mails":["a@example.com"],"msg":"x#13y"}', None),
    ('{"phones":[],"mails":[],"msg":"","extra":1}', None),
    ('{"phones":[5550100],"mails":[],"msg":"x"}', None),
    ('{"phones":[', "malformed"),
    ('{"phones":"5550100","msg":"x"}', "missing:mails"),
    ('{"phones":null,"mails":[],"msg":"x"}', "type:phones"),
    ('{"phones":[],"mails":[],"msg":5}', "type:msg"),
    ('{"phones":[],"phones":[],"mails":[],"msg":"x"}', "malformed"),
    ('[{"phones":[],"mails":[],"msg":"x"}]', "malformed"),
    ('{"mails":[],"msg":"x"}', "missing:phones"),
    ('{"phones":[],"mails":{"a":1},"msg":"x"}', "type:mails"),
    ('  {"phones":[" 555 "],"mails":[],"msg":"ñandú 📈"}  ', None),
]


def _raw(spark, bodies):
    rows = [(i + 1, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def test_request_reasons(spark):
    out = {r.request_id: r for r in M.validate_requests(_raw(spark, [b for b, _ in REQUEST_CASES])).collect()}
    for i, (body, reason) in enumerate(REQUEST_CASES, start=1):
        assert out[i].reason == reason, body
        assert out[i].valid == (reason is None)
    assert out[1].phones == ["5550100", "5550100"] and out[1].msg == "x\ny"
    assert out[3].phones == ["5550100"]
    assert out[12].phones == [" 555 "]


def test_repeated_raw_rows_give_one_request(spark):
    raw = _raw(spark, [REQUEST_CASES[0][0]])
    assert M.validate_requests(raw.unionByName(raw)).count() == 1
    assert M.fan_out(M.validate_requests(raw.unionByName(raw)).where("valid")).count() == 2


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_requests_match_bruteforce(spark, data_dir, sample):
    raw = read_table(spark, os.path.join(data_dir, sample), "raw_requests")
    got = {r.request_id: r for r in M.validate_requests(raw).collect()}
    for row in raw.dropDuplicates(["request_id"]).collect():
        reason, phones, mails, msg = bruteforce.validate_request(row.body)
        g = got[row.request_id]
        assert (g.reason, g.phones, g.mails, g.msg) == (reason, phones, mails, msg), row.body[:200]


@pytest.mark.parametrize("sample", ["sf0.1", "odd"])
def test_tasks_match_bruteforce(spark, data_dir, sample):
    raw = read_table(spark, os.path.join(data_dir, sample), "raw_tasks")
    got = {r.request_id: r for r in M.validate_task_definitions(raw).collect()}
    for row in raw.dropDuplicates(["request_id"]).collect():
        reason, fields = bruteforce.validate_task(row.body)
        g = got[row.request_id]
        assert g.reason == reason, row.body[:200]
        if fields:
            assert {k: g[k] for k in fields} == fields


def test_task_rules(spark):
    # Task bodies invented for the tests.
    bodies = [
        '{"task_name":"a","phones":[],"mails":[],"cron":"* * * * *","sql":"SELECT 1"}',
        '{"operation":"rm","task_name":"a"}',
        '{"operation":"ADD","task_name":"a"}',
        '{"operation":"add","task_name":"a","phones":[],"mails":[],"cron":"c","sql":5}',
        '{"operation":"add","task_name":"a","phones":[],"mails":[],"cron":"c","sql":"one"}',
        '{"operation":"add","task_name":"a","phones":["1"],"mails":[],"cron":"c","sql":"two"}',
        '{"operation":"add","phones":[],"mails":[],"cron":"c"}',
    ]
    rows = [(i + 1, T0, b) for i, b in enumerate(bodies)]
    rows[5] = (6, datetime(2014, 6, 12), bodies[5])
    raw = spark.createDataFrame(rows, schemas.RAW_MESSAGES)
    reasons = {r.request_id: r.reason for r in M.validate_task_definitions(raw).collect()}
    assert reasons == {1: "missing:operation", 2: "operation", 3: "operation", 4: "type:sql", 5: None, 6: None,
                       7: "missing:task_name"}
    latest = M.latest_task_definitions(raw).collect()
    assert len(latest) == 1 and latest[0].sql == "two" and latest[0].phones == ["1"]
    replies = {r.request_id: (r.result, r.task_name) for r in M.task_replies(raw).collect()}
    assert replies[5] == ("ok", "a") and replies[2] == ("operation", None)


def test_registry_merge_is_batch_independent(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_tasks")
    whole = {r.task_name: r.request_id for r in M.latest_task_definitions(raw).collect()}
    first = raw.where(F.col("request_id") % 2 == 0)
    second = raw.where(F.col("request_id") % 2 == 1)
    reg = M.merge_registry(None, second)
    reg = M.merge_registry(reg, first)
    assert {r.task_name: r.request_id for r in reg.collect()} == whole


ATTEMPT_CASES = [
    # (attempts as (rank, attempt, outcome, is_last), route, account, alerts)
    ([(1, 1, "ok", True)], "chat", 1, 0),
    ([(1, 1, "auth_error", False), (1, 2, "ok", True)], "chat", 1, 0),
    ([(1, 1, "error", False), (1, 2, "ok", True)], "chat", 1, 1),
    ([(1, 1, "auth_error", False), (1, 2, "auth_error", False), (2, 1, "ok", True)], "chat", 2, 1),
    ([(1, 1, "error", False), (1, 2, "auth_error", True)], "email", None, 3),
    ([(1, 1, "keystore_error", True)], "email", None, 2),
    ([(1, 1, "no_account", True)], "email", None, 1),
]


def test_route_failures(spark):
    body = '{"phones":["1"],"mails":["m@example.com"],"msg":"x"}'
    raw = _raw(spark, [body] * (len(ATTEMPT_CASES) + 1))
    attempts = []
    for i, (rows, *_rest) in enumerate(ATTEMPT_CASES, start=1):
        attempts += [(i, *r) for r in rows]
        attempts += [(i, *rows[0])]  # a repeated attempt row counts once
    att = spark.createDataFrame(attempts, schemas.ATTEMPTS)
    out = {r.request_id: r for r in M.route_failures(raw, att).collect()}
    assert len(out) == len(ATTEMPT_CASES)  # the request without a final attempt is pending
    for i, (_rows, route, account, alerts) in enumerate(ATTEMPT_CASES, start=1):
        assert (out[i].route, out[i].account_rank, out[i].alerts) == (route, account, alerts)
        assert out[i].email_to == (["m@example.com"] if route == "email" else None)
    alerts = M.admin_alerts(raw, att).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in alerts} == {i: a for i, (_, _, _, a) in enumerate(ATTEMPT_CASES, 1) if a}
    status = {r.request_id: r.status for r in M.message_delivery_outcome(raw, att, spark.createDataFrame([], schemas.ACKS)).collect()}
    assert status[len(ATTEMPT_CASES) + 1] == "pending"


def test_reconcile_and_pending(spark):
    raw = _raw(spark, ['{"phones":["1","2","3"],"mails":[],"msg":"x"}', '{"phones":[],"mails":[],"msg":"y"}'])
    acks = spark.createDataFrame(
        [(1, 0, T0), (1, 0, datetime(2014, 6, 11, 12)), (1, 2, None), (1, 7, T0), (9, 0, T0)], schemas.ACKS
    )
    r = M.reconcile_acks(raw, acks).collect()
    assert len(r) == 1 and (r[0].deliveries, r[0].acked, r[0].complete) == (3, 2, False)
    assert r[0].last_ack_at == datetime(2014, 6, 11, 12)
    pending = M.pending_deliveries(raw, acks).collect()
    assert [(p.request_id, p.position, p.phone) for p in pending] == [(1, 1, "2")]
    stats = {s.phone: (s.deliveries, s.acked) for s in M.recipient_delivery_stats(raw, acks).collect()}
    assert stats == {"1": (1, 1), "2": (1, 0), "3": (1, 1)}
    status = {s.request_id: s.status for s in M.message_delivery_outcome(raw, spark.createDataFrame([], schemas.ATTEMPTS), acks).collect()}
    assert status == {1: "pending", 2: "no_recipients"}


def test_bodies_are_one_object_with_unique_top_level_keys(spark):
    # Bodies invented for the test.
    good = '{"phones":[1.0, 12345678901234567890123, " 2 ", true], "mails":[], "msg":"m", "x":{"a":1,"a":2}}'
    bodies = [good, good + " trailing", good + '{"a":1}', good + "]", "  " + good + " ", good[:-1] + ', "msg":"n"}', "[1]", ""]
    raw = spark.createDataFrame([(k, T0, b) for k, b in enumerate(bodies)], schemas.RAW_MESSAGES)
    got = {r.request_id: r for r in M.validate_requests(raw).collect()}
    assert [got[k].reason for k in range(len(bodies))] == [
        None, "malformed", "malformed", "malformed", None, "malformed", "malformed", "malformed"]
    assert got[0].phones == got[4].phones == ["1.0", "12345678901234567890123", " 2 ", "true"]


def test_number_items_come_back_as_written(spark):
    # A request invented for the test; its message and one phone hold numbers, quotes and brackets inside strings.
    body = (r'{"msg": "a \"5.0\", [7.10]", "phones": [1.50, 1e3, -0.0, 123456789012345678901234567890, "2.50 \\", "say \"3.0\", 4", '
            r'true, null, [1], {"a": "b"}], "mails": ["x@example.com", 1.0, 2E-5]}')
    row = M.validate_requests(spark.createDataFrame([(1, None, body)], schemas.RAW_MESSAGES)).first()
    assert row.phones == ["1.50", "1e3", "-0.0", "123456789012345678901234567890", "2.50 \\", 'say "3.0", 4', "true", "null",
                          "[1]", '{"a":"b"}']
    assert row.mails == ["x@example.com", "1.0", "2E-5"]
