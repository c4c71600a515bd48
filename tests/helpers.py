"""Small helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import WIRE_SCHEMA

BASE_TS = datetime(2026, 3, 2, 0, 0, 0)


def wire_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Message rows (topic, partition, offset, broker_ts, key, payload); payload may be a dict, str or bytes."""
    out = []
    for topic, part, offset, ts, key, payload in rows:
        if isinstance(payload, dict):
            payload = json.dumps(payload)
        if isinstance(payload, str):
            payload = payload.encode("utf-8")
        out.append((topic, part, offset, ts or BASE_TS, key, payload))
    return spark.createDataFrame(out, WIRE_SCHEMA)


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _raw(value):
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def same_rows(spark_rows, other_rows, rel_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, doubles within ``rel_tol``.

    Rows are ordered by their values with doubles rounded (so both sides sort
    alike), then compared value by value without rounding.
    """
    def key(r):
        return tuple((v is None, type(v).__name__, str(norm(v))) for v in r)

    a = sorted([tuple(_raw(v) for v in r) for r in spark_rows], key=key)
    b = sorted([tuple(_raw(v) for v in r) for r in other_rows], key=key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if p == q:
                continue
            if isinstance(p, float) and isinstance(q, float):
                if (math.isnan(p) and math.isnan(q)) or abs(p - q) <= rel_tol * max(1.0, abs(p), abs(q)):
                    continue
            return False, f"first difference: {x} vs {y}"
    return True, ""
