"""Visits and impossible travel against plain Python, with one visitor who is never idle for long."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np

from shopflow.plans.visitors import degrees, impossible_travel, visits_of
from tests.helpers import same_rows

START = datetime(2026, 3, 2, 23, 10)
PLACES = ["52.5,13.4", "48.1,11.6", "-33.9, 151.2", "52.4,13.1", "0,0", None, "91,0", "12", "somewhere"]


def made_up_events(count: int = 700):
    random = np.random.default_rng(6)
    gaps = {"busy": 900, "calm": 20_000, "edge": 1800}
    times = dict.fromkeys(gaps, START)
    for i in range(count):
        user = ["busy", "busy", "calm", "edge"][i % 4]
        times[user] += timedelta(seconds=int(random.choice([0, 1, gaps[user], gaps[user] + 1, random.integers(0, 2 * gaps[user])])))
        yield user, times[user], "shop-view" if i % 3 else "shop-purchase", i % 2, i, PLACES[int(random.integers(0, len(PLACES)))]


def test_visits_equal_plain_python(spark):
    events = [(u, t, topic == "shop-view", f"p{i % 9}" if i % 10 else None, None if i % 3 else float(i)) for u, t, topic, _, i, _ in made_up_events()]
    events += events[:50]
    want, visits = [], {}
    for event in sorted(events, key=lambda e: e[:2]):
        mine = visits.setdefault(event[0], [])
        if not mine or (event[1] - mine[-1][-1][1]).total_seconds() > 1800:
            mine.append([])
        mine[-1].append(event)
    for user, own in visits.items():
        for k, rows in enumerate(own):
            spend = [r[4] for r in rows if r[4] is not None]
            views = sum(r[2] for r in rows)
            want.append((user, k + 1, rows[0][1], rows[-1][1], views, len(rows) - views, len({r[3] for r in rows} - {None}), sum(spend) if spend else None))
    table = spark.createDataFrame(events, "user_id string, timestamp timestamp, is_view boolean, product_id string, spend double").repartition(5)
    same, why = same_rows(visits_of(table).collect(), want)
    assert same, why
    assert visits_of(table.limit(0)).count() == 0


def plain_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """The angle between two places by their vectors from the centre."""
    vectors = [(math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat))) for lat, lon in (a, b)]
    return 6371 * math.acos(min(1.0, sum(x * y for x, y in zip(*vectors, strict=True))))


def test_impossible_travel_equals_plain_python(spark):
    events = list(made_up_events())
    known = {p: tuple(float(x) for x in p.split(",")) for p in PLACES[:4]}
    want, last = [], {}
    for user, time, topic, partition, offset, loc in sorted((e for e in events if e[5] in known), key=lambda e: e[:5]):
        before = last.get(user)
        if before:
            km, seconds = plain_km(known[before[1]], known[loc]), int((time - before[0]).total_seconds())
            if km >= 100 and km * 3600 > 900 * seconds:
                want.append((user, topic, partition, offset, before[0], time, before[1], loc, round(km, 3), seconds))
        last[user] = (time, loc)
    assert len(want) > 50
    table = spark.createDataFrame(events + events[::3], "user_id string, timestamp timestamp, topic string, kafka_partition int, kafka_offset long, loc string").repartition(5)
    got = [(*r[:8], round(r[8], 3), r[9]) for r in impossible_travel(table).collect()]
    same, why = same_rows(got, want)
    assert same, why


def test_only_degrees_are_places(spark):
    rows = spark.createDataFrame([(p,) for p in PLACES], "loc string")
    got = [r[0] for r in rows.select(degrees(rows["loc"], 0)).collect()]
    assert got == [52.5, 48.1, -33.9, 52.4, 0.0, None, None, None, None]
