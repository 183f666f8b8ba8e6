"""Budgeted actions against the best choice found by dynamic programming, on made-up actions."""

import random

import pytest

from meterlens.operators.budget import EFFORT, budgeted_actions


@pytest.mark.parametrize("limit", [0, 1, 57, 200, None, 10_000])
def test_choice_is_near_the_best(spark, limit):
    rng = random.Random(1)
    kinds = [("low", 2000.0, 8000.0), ("low", 4000.0, 6000.0), ("medium", 9000.0, 11000.0), ("medium", 3000.0, 15000.0), ("high", 8000.0, 30000.0), ("high", 10.0, 20.0)]
    rows = [(b, f"action {i}", round(rng.choice([1.0, 2.5, 9.0]), 3), *rng.choice(kinds)) for b in range(90) for i in range(rng.randrange(1, 4))]
    found = budgeted_actions(spark.createDataFrame(rows, "building_id long, recommendation_code string, ranking_score double, difficulty string, usd_low double, usd_high double"), limit).collect()
    room = 90 if limit is None else limit
    assert sum(r.effort for r in found) <= room
    best = [0.0] * (min(room, 600) + 1)
    for *_, difficulty, low, high in rows:
        for e in range(len(best) - 1, EFFORT[difficulty] - 1, -1):
            best[e] = max(best[e], best[e - EFFORT[difficulty]] + (low + high) / 2)
    assert sum(r.value_usd for r in found) >= best[-1] - 19000
    taken = {(r.building_id, r.recommendation_code) for r in found}
    assert len(taken) == len(found)
    facts = [((EFFORT[d], (lo + hi) / 2), score, (b, code) in taken) for b, code, score, d, lo, hi in rows]
    for kind in {k for k, _, _ in facts}:
        left_out = [s for k, s, t in facts if k == kind and not t]
        assert all(s >= max(left_out, default=0) for k, s, t in facts if k == kind and t)
