"""The event history over several runs, and the repair of a count folder."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from shopflow.operators.geo import IpLocator
from shopflow.plans.history import EventHistory
from shopflow.plans.repair import repair_counts
from shopflow.schemas import COUNT_FILE_SCHEMA
from tests.helpers import BASE_TS, multiset, wire_rows


@pytest.fixture()
def locator(spark):
    schema = "range_id long, ip_start long, ip_end long, city string, region string, country string, loc string"
    return IpLocator.from_ranges(spark.createDataFrame([(1, 167772160, 167772170, "A", "B", "AA", "1,1")], schema))


def messages():
    """Made-up deliveries: redelivered, broken, undated and repeated messages on three days."""
    rows = []
    for i in range(24):
        day = ["2026-03-02 10:00:00", "2026-03-03 23:59:59", "no date", "2026-03-04 00:00:00"][i % 4]
        event = {"timestamp": day, "event": "view", "ip": "10.0.0.1", "user_id": f"u{i % 5}", "product_price": i, "response_code": 200 if i % 3 else 404}
        payload = None if i == 7 else "broken" if i % 11 == 10 else event
        rows += [(("shop-view", "shop-purchase", "other")[i % 7 // 3], 0, i * 10 + k, BASE_TS + timedelta(hours=(i * 7 + k * 5) % 24), None, payload) for k in range(1 + i % 3)]
    return rows + rows[:4]


def test_history_is_the_same_for_any_split_and_order(spark, work, locator):
    rows = messages()
    whole, split = (EventHistory(spark, os.path.join(work, name)) for name in ("whole", "split"))
    whole.add(wire_rows(spark, rows), locator, "all")
    want = multiset(whole.read().collect())
    parts = {f"run {k}": [r for i, r in enumerate(rows) if i * i % 3 == k] for k in (1, 0)}
    assert all(parts.values())
    for name, part in parts.items():
        split.add(wire_rows(spark, part), locator, name)
    assert multiset(split.read().collect()) == want
    ours = [r for r in rows if r[0] != "other"]
    for history in (whole, split):
        copies = history.read().agg({"copies": "sum"}).first()[0]
        assert copies + history.quarantined().count() == len(ours)

    # A repeated run, and one that had stopped between its two steps, change nothing.
    split._rebuild = lambda run: None
    split.add(wire_rows(spark, parts["run 0"]), locator, "run 0")
    del split._rebuild
    split.add(wire_rows(spark, parts["run 0"]), locator, "run 0")
    assert multiset(split.read().collect()) == want and split.quarantined().count() == whole.quarantined().count()


def test_repair_keeps_one_write_of_each_batch(spark, work):
    early, late = datetime(2026, 3, 2), datetime(2026, 3, 3)
    held = [(None, "a", 1), ("a", None, 1), ("b", "b", 2)]
    write = lambda path, batch, rows, at, stream="view": [(path, stream, batch, *r, at) for r in rows]
    rows = [
        *write("view/2", 0, held, late),
        *write("view/1", 0, held[::-1], late),
        *write("view/3", 0, held, early),
        *write("view/4", 0, held[:2], early),
        *write("view/5", 0, [(None, "a", 1), (None, "a", 1), ("a", None, 2), ("b", "b", 2)], early),
        *write("view/6", 1, held, early),
        *write("purchase/1", 0, held, early, "purchase"),
        *write("view/8", 2, [("a", None, 1)], late),
        *write("view/7", 2, [(None, "a", 1)], late),
    ]
    kept, dropped = repair_counts(spark.createDataFrame(rows, COUNT_FILE_SCHEMA), os.path.join(work, "once"))
    assert multiset(kept.collect()) == multiset(r for r in rows if r[0] not in ("view/1", "view/2"))
    assert {(r["file_path"], r["stays"]) for r in dropped.collect()} == {("view/1", "view/3"), ("view/2", "view/3")}
    again, none = repair_counts(kept, os.path.join(work, "twice"))
    assert multiset(again.collect()) == multiset(kept.collect()) and none.count() == 0
