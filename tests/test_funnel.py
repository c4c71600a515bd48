"""Pairing purchases with the view just before them, against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from shopflow.plans.funnel import pair_purchases_with_views_df

VIEW_COLS = "user_id string, product_id string, timestamp timestamp, kafka_partition int, kafka_offset long, response_code int"
T0 = datetime(2026, 3, 2, 0, 9, 0)


def _brute(views, purchases, window=60):
    out = []
    for u, p, t, part, off, _code in purchases:
        best = None
        if u is not None and p is not None and t is not None:
            for vu, vp, vt, vpart, voff, vcode in views:
                if vu == u and vp == p and vt is not None and t - timedelta(seconds=window) <= vt <= t:
                    key = (-vt.timestamp(), vpart, voff)
                    if best is None or key < best[0]:
                        best = (key, (vpart, voff, vcode, int((t - vt).total_seconds())))
        out.append((part, off) + (best[1] if best else (None, None, None, None)))
    return out


def test_pairing_matches_brute_force(spark):
    rng = random.Random(4)
    users, products = ["u1", "u2", None], ["p1", "p2", None]

    def row(i):
        t = T0 + timedelta(seconds=rng.choice([0, 1, 30, 59, 60, 61, 119, 120, 600, 601, 1199, 1200, 1260]) + rng.randint(0, 3))
        return (rng.choice(users), rng.choice(products), None if rng.random() < 0.03 else t, rng.randint(0, 1), i, rng.choice([200, 404, None]))

    views = [row(i) for i in range(400)]
    views += views[:20]  # repeated rows
    purchases = [row(1000 + i) for i in range(300)]
    purchases += purchases[:10]
    got = pair_purchases_with_views_df(spark.createDataFrame(views, VIEW_COLS), spark.createDataFrame(purchases, VIEW_COLS)).collect()
    expected = _brute(views, purchases)
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_bucket_edges(spark):
    # A view just before a one-minute border pairs with a purchase just after it.
    border = datetime(2026, 3, 2, 0, 10, 0)
    views = [("u", "p", border - timedelta(seconds=30), 0, 1, 200), ("u", "p", border - timedelta(seconds=90), 0, 2, 200)]
    purchases = [("u", "p", border + timedelta(seconds=20), 0, 10, 200), ("u", "p", border + timedelta(seconds=31), 0, 11, 200)]
    got = {r["purchase_offset"]: r for r in pair_purchases_with_views_df(
        spark.createDataFrame(views, VIEW_COLS), spark.createDataFrame(purchases, VIEW_COLS)).collect()}
    assert got[10]["view_offset"] == 1 and got[10]["seconds_between"] == 50
    assert got[11]["view_offset"] is None
