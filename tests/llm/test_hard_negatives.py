"""Hard negatives against all pairs, and how the sorted lists narrow the search."""

from __future__ import annotations

import numpy as np
import pytest

from shopflow.llm import hard_negatives
from shopflow.llm.hard_negatives import Bucket, mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<double>, score string"


def all_pairs(rows, every):
    """The same result by scoring every row with every anchor."""
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows]
    found = set()
    for anchor, label, v in rows:
        if anchor % every:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in rows if i != anchor and len(w) == len(v))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -n) for n, i, other in scored if other != label and 50 * -minus <= 100 * -n <= 95 * -minus][:3]
            found |= {(anchor, positive, k + 1, i, -minus, n) for k, (i, n) in enumerate(inside)}
    return found


@pytest.mark.parametrize(("bucket", "block"), [(hard_negatives.BUCKET, hard_negatives.BLOCK), (40, 7)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    random = np.random.default_rng(8)
    centres = random.standard_normal((6, 5))
    rows = [(i, int(random.integers(0, 3)), (random.choice([0.1, 1, 30]) * (centres[i % 6] + 0.3 * random.standard_normal(5))).tolist()) for i in range(300)]
    # Ties, a zero vector, a label of one row, and a vector of another length.
    rows += [(i, i % 3, rows[10][2]) for i in range(300, 340)] + [(340, 1, [0.0] * 5), (341, 77, rows[3][2]), (342, 1, [1.0, 2.0]), (345, 2, [1.0, 1.5])]
    # Left out: without a label, an id, a vector, or with components that are no numbers.
    odd = [(500, None, [1.0] * 5), (None, 1, [1.0] * 5), (505, 1, None), (510, 1, []), (515, 1, [1.0, None, 1.0, 1.0, 1.0]), (520, 1, [float("nan")] * 5), (525, 2, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, "clashes") for r in [*rows, *odd, rows[0], rows[5]]], VECTORS)
    assert {tuple(r) for r in mine_hard_negatives(table, every=5).collect()} == all_pairs(rows, 5)
    assert mine_hard_negatives(table.limit(0)).count() == 0


def test_sorted_lists_keep_all_rows_that_reach_a_score():
    random = np.random.default_rng(9)
    rows = random.standard_normal((2000, 6))
    rows = np.rint(2000 * rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.int64)
    bucket, sizes = Bucket(np.arange(2000), rows), []
    for anchor in rows[:50]:
        scores = rows @ anchor
        least = np.sort(scores)[-10]
        among = bucket.feasible(anchor, float(least))
        assert among is None or {*np.flatnonzero(scores >= least)} <= {*among}
        sizes.append(2000 if among is None else len(among))
    assert np.median(sizes) < 1000
