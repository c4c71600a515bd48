"""Range lookup, its fallback, range checks and resolver lookups against brute force."""

from __future__ import annotations

import contextlib
import io
import random

import pandas as pd

from shopflow.operators.geo import IpLocator, range_segments
from shopflow.operators.resolver import RangeFileResolver, locate_by_block, locate_with_resolver, range_file_resolver
from shopflow.plans.locations import check_ip_ranges
from shopflow.schemas import IP_RANGE_SCHEMA

MAX = 4294967295


def _ip(v: int) -> str:
    return ".".join(str((v >> s) & 255) for s in (24, 16, 8, 0))


def _random_ranges(rng: random.Random, n: int):
    rows = []
    for i in range(n):
        kind = rng.random()
        start = rng.randint(0, MAX)
        if kind < 0.6:
            end = start + rng.randint(0, 200_000)
        elif kind < 0.8:
            end = start + rng.randint(0, 30_000_000)  # crosses many /16 blocks
        elif kind < 0.9 and rows:
            other = rng.choice(rows)  # nested in or sharing a start with an earlier range
            if other[1] is not None and other[2] is not None and other[1] <= other[2]:
                start = rng.choice([other[1], rng.randint(other[1], other[2])])
                end = rng.randint(start, other[2])
            else:
                end = start
        else:
            end = start - rng.randint(1, 10)  # bad bounds
        if rng.random() < 0.03:
            start = None
        loc = None if rng.random() < 0.05 else f"{rng.randint(-90, 90)},{rng.randint(-180, 180)}"
        rows.append((1000 + i, start, min(end, MAX + 5) if end is not None else None, f"city{i}", f"region{i % 7}",
                     None if rng.random() < 0.05 else rng.choice(["ES", "FR", "Unknown", "DE"]), loc))
    return rows


def _brute_locate(ranges, v):
    best = None
    for rid, s, e, city, region, country, loc in ranges:
        if s is None or e is None or not (s <= v <= e):
            continue
        key = (-s, rid)
        if best is None or key < best[0]:
            best = (key, (city, region, country, loc))
    return best[1] if best else ("Unknown", "Unknown", "Unknown", "0,0")


def test_range_join_matches_brute_force(spark):
    rng = random.Random(11)
    ranges = _random_ranges(rng, 300)
    probes = []
    for rid, s, e, *_ in ranges:
        if s is not None and e is not None and 0 <= s <= MAX:
            probes += [s, min(e, MAX), max(s - 1, 0), min(e + 1, MAX) if e >= 0 else 0]
    probes += [rng.randint(0, MAX) for _ in range(2000)]
    events = [(i, _ip(v)) for i, v in enumerate(probes)]
    events += [(len(events), None), (len(events) + 1, "not-an-ip"), (len(events) + 2, "2001:db8::1"), (len(events) + 3, " 1.2.3.4")]
    locator = IpLocator.from_ranges(spark.createDataFrame(ranges, IP_RANGE_SCHEMA))
    df = spark.createDataFrame(events, "id long, ip string")
    got = {r["id"]: (r["city"], r["region"], r["country"], r["loc"]) for r in locator.locate(df).collect()}
    assert len(got) == len(events)
    for i, ip in events:
        if ip is None or ip.count(".") != 3 or ip.startswith(" "):
            assert got[i] == ("Unknown", "Unknown", "Unknown", "0,0")
        else:
            parts = [int(x) for x in ip.split(".")]
            v = (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]
            assert got[i] == _brute_locate(ranges, v), (ip, v)


def test_segments_are_disjoint(spark):
    ranges = _random_ranges(random.Random(5), 200)
    segs = range_segments(spark.createDataFrame(ranges, IP_RANGE_SCHEMA)).orderBy("seg_lo").collect()
    for a, b in zip(segs, segs[1:]):
        assert a["seg_hi"] < b["seg_lo"]
        assert a["block"] == a["seg_lo"] >> 16 == a["seg_hi"] >> 16


def test_fallback_reasons_and_no_duplicates(spark):
    # Documentation addresses, made up for the test.
    ranges = [(1, 3221225984, 3221226111, "c1", "r1", "ES", "1,1"), (2, 3325256704, 3325256959, "c2", "r2", "FR", "2,2")]
    events = [(1, "192.0.2.0"), (2, "192.0.2.127"), (3, "192.0.2.128"), (4, None), (5, "::ffff:1.2.3.4"), (6, "1.2.3"),
              (7, "198.51.100.7"), (7, "198.51.100.7")]
    locator = IpLocator.from_ranges(spark.createDataFrame(ranges, IP_RANGE_SCHEMA))
    out = locator.locate(spark.createDataFrame(events, "id long, ip string"), with_reason=True).collect()
    assert len(out) == len(events)
    reasons = {(r["id"], r["reason"], r["country"]) for r in out}
    assert reasons == {(1, None, "ES"), (2, None, "ES"), (3, "no_range", "Unknown"), (4, "invalid_ip", "Unknown"),
                       (5, "ipv6", "Unknown"), (6, "invalid_ip", "Unknown"), (7, None, "FR")}


def test_check_ip_ranges_matches_brute_force(spark):
    ranges = _random_ranges(random.Random(3), 250)
    out = {r["range_id"]: r for r in check_ip_ranges(spark.createDataFrame(ranges, IP_RANGE_SCHEMA)).collect()}

    def valid(s, e):
        return s is not None and e is not None and 0 <= s <= e <= MAX

    for rid, s, e, *_ in ranges:
        row = out[rid]
        assert row["valid"] == valid(s, e)
        if not valid(s, e):
            assert row["overlaps"] is None and row["overlap_count"] is None
            continue
        n = sum(1 for r2, s2, e2, *_ in ranges if r2 != rid and valid(s2, e2) and s2 <= e and e2 >= s)
        assert row["overlap_count"] == n and row["overlaps"] == (n > 0)


def test_resolver_agrees_with_range_join(spark, work):
    ranges = _random_ranges(random.Random(9), 150)
    path = f"{work}/ranges.parquet"
    pd.DataFrame(ranges, columns=[f.name for f in IP_RANGE_SCHEMA.fields]).astype({"ip_start": "Int64", "ip_end": "Int64"}).to_parquet(path)
    ranges_df = spark.read.parquet(path)
    rng = random.Random(1)
    events = spark.createDataFrame([(i, _ip(rng.randint(0, MAX))) for i in range(1500)] + [(9999, "bad"), (10000, None)],
                                   "id long, ip string")
    by_join = {r["id"]: tuple(r[c] for c in ("city", "region", "country", "loc")) for r in IpLocator.from_ranges(ranges_df).locate(events).collect()}
    by_resolver = locate_with_resolver(events, range_file_resolver(path)).collect()
    assert sorted(map(str, locate_by_block(events, spark.read.parquet(path)).collect())) == sorted(map(str, by_resolver))
    assert len(by_resolver) == len(by_join)
    for r in by_resolver:
        assert tuple(r[c] for c in ("city", "region", "country", "loc")) == by_join[r["id"]]
    assert {r["geo_status"] for r in by_resolver if r["id"] >= 9999} == {"invalid_ip"}


def test_resolver_failures_fall_back(spark):
    def factory():
        def resolve(ip):
            if ip.startswith("10."):
                raise RuntimeError("service down")
            return ("c", "r", "ES", "1,2")

        return resolve

    # Private and documentation addresses, made up for the test.
    events = spark.createDataFrame([(1, "10.0.0.1"), (2, "192.0.2.1"), (3, None)], "id long, ip string")
    out = {r["id"]: r for r in locate_with_resolver(events, factory).collect()}
    assert out[1]["geo_status"] == "lookup_failed" and out[1]["country"] == "Unknown" and out[1]["loc"] == "0,0"
    assert out[2]["geo_status"] == "located" and out[2]["country"] == "ES"
    assert out[3]["geo_status"] == "invalid_ip"


def test_range_file_resolver_overlaps(work):
    d = work
    if True:
        rows = [(1, 0, 100, "a", "r", "A", "0,1"), (2, 10, 20, "b", "r", "B", "0,2"), (3, 10, 30, "c", "r", "C", "0,3")]
        pd.DataFrame(rows, columns=[f.name for f in IP_RANGE_SCHEMA.fields]).to_parquet(f"{d}/r.parquet")
        resolver = RangeFileResolver(f"{d}/r.parquet")
        assert resolver("0.0.0.5")[2] == "A"
        assert resolver("0.0.0.15")[2] == "B"  # equal starts: smallest range id
        assert resolver("0.0.0.25")[2] == "C"
        assert resolver("0.0.0.50")[2] == "A"
        assert resolver("0.0.0.101") is None


def test_locate_plan_is_a_hash_join(spark):
    ranges = spark.createDataFrame([(1, 0, 100, "a", "r", "A", "0,1")], IP_RANGE_SCHEMA)
    df = IpLocator.from_ranges(ranges).locate(spark.createDataFrame([(1, "0.0.0.1")], "id long, ip string"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_shuffle_join_path_matches_broadcast_path(spark):
    ranges_rows = _random_ranges(random.Random(21), 120)
    ranges = spark.createDataFrame(ranges_rows, IP_RANGE_SCHEMA)
    rng = random.Random(2)
    # One hot address holds a large share of the events, as a shared proxy would.
    events = [(i, _ip(rng.randint(0, MAX))) for i in range(600)] + [(1000 + i, "192.0.2.7") for i in range(400)]
    df = spark.createDataFrame(events, "id long, ip string")
    small = IpLocator.from_ranges(ranges)
    big = IpLocator.from_ranges(ranges, limit_bytes=0)
    assert small.broadcast and not big.broadcast
    cols = ("id", "city", "region", "country", "loc")
    a = sorted(tuple(r[c] for c in cols) for r in small.locate(df).collect())
    b = sorted(tuple(r[c] for c in cols) for r in big.locate(df).collect())
    assert a == b


def test_shared_locator_follows_its_source(spark, work):
    from shopflow.operators.joins import SessionLookups

    rows = [(1, 0, 100, "a", "r", "A", "0,1"), (2, 200, 300, "b", "r", "B", "0,2")]
    path = f"{work}/shared.parquet"
    pd.DataFrame(rows, columns=[f.name for f in IP_RANGE_SCHEMA.fields]).to_parquet(path)
    ranges = spark.read.parquet(path)
    first = IpLocator.shared(ranges)
    assert IpLocator.shared(spark.read.parquet(path)) is first
    only_b = IpLocator.shared(ranges.where("country = 'B'"))
    assert only_b is not first
    probe = spark.createDataFrame([(1, "0.0.0.50")], "id long, ip string")
    assert only_b.locate(probe).first()["country"] == "Unknown"
    assert first.locate(probe).first()["country"] == "A"
    SessionLookups.clear()
