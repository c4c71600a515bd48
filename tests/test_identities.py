"""Linked visitor ids against a plain search, and erased visitors against the bytes of every message."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from shopflow.context import Storefront
from shopflow.operators.links import linked_groups
from shopflow.plans import identities
from tests.helpers import wire_rows


def plain_groups(links):
    """Smallest reachable node of every linked node."""
    near, group = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for node in sorted(near):
        todo = [node] if node not in group else []
        while todo:
            n = todo.pop()
            if n not in group:
                group[n] = node
                todo += near[n]
    return group


def test_long_chains_stars_and_rings_are_one_group_each(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    star = [("s500", f"s{i}") for i in range(100, 180)]
    ring = [(f"r{i}", f"r{(i * 7 + 7) % 77}") for i in range(0, 77, 7)]
    links = chain + star + ring + [("alone", "alone"), *chain[:5]]
    got = {r["node"]: r["group"] for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    expected = plain_groups([(a, b) for a, b in links if a != b])
    assert got == expected
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_visitor_ids_are_grouped_by_shared_devices(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    events = Storefront(spark, root).events(["user_id", *identities.DEVICE], [])
    valid = {r["ip"] for r in events.where((identities.is_ipv4(events.ip) | identities.is_ipv6(events.ip))).select("ip").distinct().collect()}
    users, first, links = set(), {}, []
    for user, *device in {tuple(r) for r in events.select("user_id", *identities.DEVICE).collect()}:
        if user is not None:
            users.add(user)
            if device[0] in valid and None not in device:
                links.append((user, first.setdefault(tuple(device), user)))
    group = plain_groups([(a, b) for a, b in links if a != b])
    size = Counter(group.get(u, u) for u in users)
    got = [tuple(r) for r in identities.link_visitor_ids(spark, root).collect()]
    assert Counter(got) == Counter((u, group.get(u, u), size[group.get(u, u)]) for u in users)


# Made-up visitor ids.
GONE, STAYS = "0a1b2c3d-0000-4000-8000-00000000aaa7", "0a1b2c3d-0000-4000-8000-00000000aaa8"


def test_erasing_finds_ids_anywhere_in_a_message(spark, work):
    rows = [
        ("shop-view", 0, 1, None, None, {"user_id": GONE}),
        ("shop-view", 0, 1, None, None, {"user_id": GONE}),
        ("shop-view", 0, 2, None, None, f'{{"user_id": "{GONE}", "trunc'),
        ("shop-view", 0, 3, None, GONE.encode(), None),
        ("shop-purchase", 0, 4, None, None, f'["{STAYS}", "ff{GONE}00"]'),
        ("shop-purchase", 0, 5, None, None, '{"user_id": "\\u0030' + GONE[1:] + '"}'),
        ("shop-view", 0, 6, None, None, {"user_id": STAYS}),
        ("shop-view", 0, 6, None, None, {"user_id": STAYS}),
        ("shop-view", 0, 7, None, None, {"user_id": GONE.upper()}),
        ("shop-view", 0, 8, None, None, None),
        ("shop-view", 0, 9, None, b"\xff\x00", b"\xff\xfe"),
    ]
    messages = wire_rows(spark, rows)
    ids = spark.createDataFrame([(GONE,), (GONE,)], "user_id string")
    left = identities.erase_visitors(messages, ids, os.path.join(work, "left"))
    assert sorted(r["kafka_offset"] for r in left.collect()) == [6, 6, 7, 8, 9]
    assert {r["topic"]: r["erased"] for r in identities.erased_rows(messages, left).collect()} == {"shop-view": 4, "shop-purchase": 2}
    assert identities.without_visitors(left, ids).count() == left.count()
    with pytest.raises(ValueError):
        identities.without_visitors(messages, spark.createDataFrame([("someone",)], "user_id string"))


def test_erasing_stored_messages_keeps_all_others_unchanged(spark, data_dir):
    shop = Storefront(spark, os.path.join(data_dir, "odd"))
    ids = shop.events(["user_id"], []).where(f"user_id rlike '^{identities.UUID}$' and user_id like '%7'").select("user_id").distinct()
    texts = [r["user_id"].encode() for r in ids.collect()]
    rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in shop.wire.collect()]
    expected = Counter(r for r in rows if not any(t in (r[4] or b"") + b" " + (r[5] or b"") for t in texts))
    got = Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in identities.erase_visitors(shop.wire, ids).collect())
    assert texts and got == expected
