"""The sweep cutoff against a direct simulation of the sweep, on built polls.

One poll holds most rows, so its scan spans several ranges; runs start at a
poll's first endpoint, at range edges and at the last endpoint.
"""

from __future__ import annotations

import random

import pytest

from verdant.operators.landing import miss_run_cutoff


def _sweep(rows, n):
    """Successes a sweep returns: ascending ids, stop at the n-th miss in a row."""
    out = []
    polls = {}
    for poll_id, endpoint_id, is_miss in rows:
        polls.setdefault(poll_id, []).append((endpoint_id, is_miss))
    for poll_id, items in polls.items():
        run, stop, kept = 0, None, []
        for endpoint_id, is_miss in sorted(items):
            if is_miss:
                run += 1
                if run >= n:
                    stop = endpoint_id
                    break
            else:
                run = 0
                kept.append(endpoint_id)
        out += [(poll_id, e, stop) for e in kept]
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("n", [1, 2, 5])
def test_cutoff_matches_sweep(spark, n):
    rng = random.Random(n)
    rows = []
    for endpoint_id in range(1, 3001):  # the hot poll
        rows.append((1, endpoint_id, rng.random() < (0.2 if endpoint_id < 2900 else 0.9)))
    for poll_id in range(2, 40):
        size = rng.randint(1, 30)
        for endpoint_id in rng.sample(range(1, 200), size):
            rows.append((poll_id, endpoint_id, rng.random() < 0.5))
    rows += [(40, 1, True), (40, 2, True), (40, 3, True), (40, 4, True), (40, 5, True), (40, 6, False)]
    rows += [(41, 7, False)]
    df = spark.createDataFrame(rows, "poll_id long, endpoint_id long, is_miss boolean")
    got = sorted(tuple(r) for r in miss_run_cutoff(df, n).collect())
    assert got == _sweep(rows, n)
