"""A slow, obviously-correct decoder of topic records, used to check the Spark one."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

NUMBER_FIELDS = {"amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"}
INT_FIELDS = {"transaction_id", "account_id", "fraud_label"}
TEXT_FIELDS = {"transaction_type", "device_id", "origin_location", "destination_location", "memo"}
FIELDS = [
    "transaction_id", "account_id", "transaction_time", "transaction_type", "amount", "device_id",
    "origin_location", "destination_location", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "fraud_label", "memo",
]
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


class Corrupt(Exception):
    pass


def _field(name, v):
    if v is None:
        return None
    if name in TEXT_FIELDS:
        if v == "NaN" or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v)
    if name in INT_FIELDS:
        if isinstance(v, bool):
            raise Corrupt
        if isinstance(v, float) and math.isnan(v):
            return None
        if v == "NaN":
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, float) and v == int(v):
            return int(v)
        raise Corrupt
    if name in NUMBER_FIELDS:
        if isinstance(v, bool):
            raise Corrupt
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str):
            try:
                return float(v)
            except ValueError:
                raise Corrupt
        raise Corrupt
    if name == "transaction_time":
        if v == "NaN" or (isinstance(v, float) and math.isnan(v)):
            return None
        if not isinstance(v, str) or not TIME_RE.match(v):
            raise Corrupt
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in v else "%Y-%m-%d %H:%M:%S"
        try:
            return dt.datetime.strptime(v, fmt)
        except ValueError:
            raise Corrupt
    raise AssertionError(name)


def decode(value: bytes | None) -> tuple[dict | None, str]:
    """(fields or None, status) of one record value."""
    if value is None:
        return None, "empty"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
        if not isinstance(obj, dict):
            raise Corrupt
        return {f: _field(f, obj.get(f)) for f in FIELDS}, "ok"
    except (UnicodeDecodeError, ValueError, Corrupt):
        return None, "corrupt"
