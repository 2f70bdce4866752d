"""Downstream message jobs against a pandas statement of their rules on the sample tables."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from retailpulse.operators import messages as M
from retailpulse.sources.ledger import read_table
from tests import bruteforce
from tests.oracle import rank_ok


def _pd(df):
    return df.toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    t = {n: read_table(spark, folder, n) for n in ("raw_requests", "raw_tasks", "attempts", "acks")}
    raw = _pd(t["raw_requests"]).drop_duplicates("request_id")
    valid = {}
    reasons = {}
    for r in raw.itertuples():
        reason, phones, mails, msg = bruteforce.validate_request(r.body)
        reasons[r.request_id] = (reason, r.received_at)
        if reason is None:
            valid[r.request_id] = (r.received_at, phones, mails, msg)
    deliveries = {(rid, i): (v[0], p, v[3]) for rid, v in valid.items() for i, p in enumerate(v[1])}
    acks = _pd(t["acks"])
    ack_map = defaultdict(list)
    for a in acks.itertuples():
        ack_map[(a.request_id, a.position)].append(a.acked_at)
    attempts = _pd(t["attempts"]).drop_duplicates()
    return t, valid, reasons, deliveries, ack_map, attempts


def test_fan_out(tables):
    t, valid, _, deliveries, _, _ = tables
    got = {(r.request_id, r.position): (r.received_at, r.phone, r.msg) for r in M.fan_out_recipients(t["raw_requests"]).collect()}
    assert got == deliveries


def test_reconcile_and_pending(tables):
    t, _, _, deliveries, ack_map, _ = tables
    per_req = defaultdict(lambda: [0, 0, None])
    pending = set()
    for key in deliveries:
        rec = per_req[key[0]]
        rec[0] += 1
        if key in ack_map:
            rec[1] += 1
            times = [x for x in ack_map[key] if not pd.isna(x)]
            if times:
                rec[2] = max([rec[2]] + times) if rec[2] is not None else max(times)
        else:
            pending.add(key)
    got = {r.request_id: (r.deliveries, r.acked, r.complete, r.last_ack_at)
           for r in M.reconcile_acks(t["raw_requests"], t["acks"]).collect()}
    assert got == {k: (v[0], v[1], v[0] == v[1], v[2]) for k, v in per_req.items()}
    got_pending = {(r.request_id, r.position) for r in M.pending_deliveries(t["raw_requests"], t["acks"]).collect()}
    assert got_pending == pending


def _routes(valid, attempts):
    out = {}
    for rid, g in attempts.groupby("request_id"):
        if rid not in valid or not g["is_last"].any():
            continue
        oks = g[g["outcome"] == "ok"]
        alerts = int(g["outcome"].isin(["error", "keystore_error"]).sum()
                     + ((g["outcome"] == "auth_error") & (g["attempt"] == 2)).sum())
        if len(oks):
            out[rid] = ("chat", int(oks["account_rank"].min()), alerts, None)
        else:
            out[rid] = ("email", None, alerts + 1, valid[rid][2])
    return out


def test_route_failures_and_outcome(tables):
    t, valid, reasons, deliveries, ack_map, attempts = tables
    routes = _routes(valid, attempts)
    got = {r.request_id: (r.route, r.account_rank, r.alerts, r.email_to)
           for r in M.route_failures(t["raw_requests"], t["attempts"]).collect()}
    assert got == routes
    alerts = defaultdict(int)
    for r in M.admin_alerts(t["raw_requests"], t["attempts"]).collect():
        alerts[r.request_id] += 1
    assert dict(alerts) == {k: v[2] for k, v in routes.items() if v[2]}
    fallback = {r.request_id: (r.mails, r.msg) for r in M.email_fallback_outbox(t["raw_requests"], t["attempts"]).collect()}
    assert fallback == {k: (valid[k][2], valid[k][3]) for k, v in routes.items() if v[0] == "email"}
    finished = set(attempts.loc[attempts["is_last"], "request_id"])
    counts = defaultdict(lambda: [0, 0])
    for key in deliveries:
        counts[key[0]][0] += 1
        counts[key[0]][1] += key in ack_map
    expected = {}
    for rid, (reason, _) in reasons.items():
        if reason is not None:
            status = "invalid"
        elif not valid[rid][1] and rid not in finished:
            status = "no_recipients"
        elif rid not in finished:
            status = "pending"
        else:
            status = routes[rid][0]
        c = counts.get(rid, [0, 0])
        expected[rid] = (status, reason, c[0], c[1], routes[rid][2] if status in ("chat", "email") else None)
    got = {r.request_id: (r.status, r.reason, r.deliveries, r.acked, r.alerts)
           for r in M.message_delivery_outcome(t["raw_requests"], t["attempts"], t["acks"]).collect()}
    assert got == expected


def test_recipient_and_account_stats(tables):
    t, _, _, deliveries, ack_map, attempts = tables
    per_phone = defaultdict(lambda: [0, 0])
    for key, (_, phone, _) in deliveries.items():
        per_phone[phone][0] += 1
        per_phone[phone][1] += key in ack_map
    got = {r.phone: (r.deliveries, r.acked) for r in M.recipient_delivery_stats(t["raw_requests"], t["acks"]).collect()}
    assert got == {k: tuple(v) for k, v in per_phone.items()}
    counts = attempts.groupby(["account_rank", "outcome"]).size()
    totals = attempts.groupby("account_rank").size()
    got = {(r.account_rank, r.outcome): (r.attempts, r.share) for r in M.account_failure_rates(t["attempts"]).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: int(v) for k, v in counts.items()}
    for (rank, _), (n, share) in got.items():
        assert abs(share - n / totals[rank]) < 1e-12


def test_rejects_summary(tables):
    t, _, reasons, _, _, _ = tables
    expected = defaultdict(set)
    for rid, (reason, received) in reasons.items():
        if reason:
            expected[("request", received.date(), reason)].add(rid)
    for r in _pd(t["raw_tasks"]).drop_duplicates("request_id").itertuples():
        reason, _ = bruteforce.validate_task(r.body)
        if reason:
            expected[("task", r.received_at.date(), reason)].add(r.request_id)
    got = {(r.source, r.day, r.reason): r.rejects for r in M.request_rejects_summary(t["raw_requests"], t["raw_tasks"]).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_latency_quantiles(tables):
    t, _, _, deliveries, ack_map, _ = tables
    per_day = defaultdict(list)
    for key, (received, _, _) in deliveries.items():
        times = [x for x in ack_map.get(key, []) if not pd.isna(x)]
        if times:
            per_day[received.date()].append(int((min(times) - received).total_seconds()))
    got = {r.day: r for r in M.delivery_latency_quantiles(t["raw_requests"], t["acks"]).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        r = got[day]
        assert r.acked == len(values)
        assert rank_ok(values, 0.5, r.p50) and rank_ok(values, 0.95, r.p95)


def test_distinct_recipients(tables):
    t, valid, _, _, _, _ = tables
    per_month = defaultdict(lambda: [set(), set(), set()])
    for rid, (received, phones, mails, _) in valid.items():
        m = per_month[(received.year, received.month)]
        m[0].add(rid)
        m[1].update(phones)
        m[2].update(mails)
    got = {(r.year, r.month): r for r in M.approx_distinct_recipients(t["raw_requests"]).collect()}
    assert set(got) == set(per_month)
    for k, (reqs, phones, mails) in per_month.items():
        r = got[k]
        assert r.requests == len(reqs)
        assert abs(r.phones - len(phones)) <= 0.05 * len(phones)
        assert abs(r.mails - len(mails)) <= 0.05 * len(mails)
