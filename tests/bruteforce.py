"""Plain-Python statements of the message rules, for checking the Spark jobs."""

from __future__ import annotations

import json

REQUEST_FIELDS = [("phones", list), ("mails", list), ("msg", str)]
TASK_FIELDS = [("task_name", str), ("phones", list), ("mails", list), ("cron", str), ("sql", str)]


class _Number(str):
    """A number as it is written."""


class _Object(list):
    """An object's pairs in order, repeated keys included."""


def _parse(body):
    """The top level of a body as a dict, or None if it is malformed."""
    try:
        v = json.loads(body, object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number)
    except ValueError:
        return None
    if not isinstance(v, _Object) or len({k for k, _ in v}) < len(v):
        return None
    return dict(v)


def _plain(x):
    if isinstance(x, _Object):
        return {k: _plain(v) for k, v in x}
    if isinstance(x, list):
        return [_plain(v) for v in x]
    return json.loads(x) if isinstance(x, _Number) else x


def _item_text(x):
    if isinstance(x, str):
        return str(x)
    return json.dumps(_plain(x), separators=(",", ":"))


def _is(x, kind):
    return isinstance(x, kind) and not isinstance(x, (_Number, _Object))


def _check(v, fields):
    for name, _ in fields:
        if name not in v:
            return f"missing:{name}"
    for name, kind in fields:
        if not _is(v[name], kind):
            return f"type:{name}"
    return None


def validate_request(body):
    """(reason, phones, mails, msg) of one send request body."""
    v = _parse(body)
    if v is None:
        return "malformed", None, None, None
    reason = _check(v, REQUEST_FIELDS)
    if reason:
        return reason, None, None, None
    return None, [_item_text(x) for x in v["phones"]], [_item_text(x) for x in v["mails"]], v["msg"].replace("#13", "\n")


def validate_task(body):
    """(reason, fields dict) of one task definition body."""
    v = _parse(body)
    if v is None:
        return "malformed", None
    if "operation" not in v:
        return "missing:operation", None
    if v["operation"] != "add" or not _is(v["operation"], str):
        return "operation", None
    reason = _check(v, TASK_FIELDS)
    if reason:
        return reason, None
    return None, {n: ([_item_text(x) for x in v[n]] if k is list else v[n]) for n, k in TASK_FIELDS}
