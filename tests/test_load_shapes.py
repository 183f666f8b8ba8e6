"""Peers with similar yearly profiles against a comparison of all pairs, on made-up profiles."""

import numpy as np
import pytest

from meterlens.operators.load_shapes import _Cells, load_profiles, load_shape_peers


def _profiles(n, seed=5):
    rng = np.random.default_rng(seed)
    shapes = 1 + 0.5 * np.sin(np.arange(12) / 2 + rng.choice([0, 1, 3], size=(n, 1))) + rng.normal(scale=0.1, size=(n, 12))
    shapes[: n // 3] = shapes[0]  # a third of all buildings are alike
    return shapes / shapes.sum(axis=1, keepdims=True), rng.uniform(1, 9, size=n)


@pytest.mark.parametrize("n", [1, 5, 90, 700])
def test_peers_are_the_nearest(spark, n):
    profiles, intensity = _profiles(n)
    df = spark.createDataFrame([(i, profiles[i].tolist(), float(intensity[i])) for i in range(n)], "building_id long, profile array<double>, intensity double")
    found = load_shape_peers(df, block=50).toPandas()
    apart = np.sqrt(np.square(profiles[:, None] - profiles[None]).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    k = min(10, n - 1)
    assert len(found) == n * k and not found.duplicated(["building_id", "peer_id"]).any() and (found.building_id != found.peer_id).all()
    if k:
        assert np.allclose(found.distance, apart[found.building_id, found.peer_id], atol=1e-12)
        assert np.allclose(found.intensity_ratio, intensity[found.building_id] / intensity[found.peer_id])
        near = found.distance <= np.sort(apart, axis=1)[found.building_id, k - 1] + 1e-12
        assert near.mean() >= (0.9 if n > 100 else 1)
        ordered = found.sort_values(["building_id", "distance", "peer_id"])
        assert (ordered["rank"].to_numpy() == np.tile(np.arange(1, k + 1), n)).all()


def test_cells_are_of_even_size_and_found_nearest_first():
    profiles, _ = _profiles(4000)
    places = profiles + np.random.default_rng(1).uniform(-1e-9, 1e-9, profiles.shape)  # as equal profiles are told apart
    cells = _Cells(places[::2], 5)
    near = cells.nearest(places, 32)
    assert (np.sort(near, axis=1) == np.arange(32)).all() and (near[:, :6] == cells.nearest(places, 6)).all()
    assert np.bincount(near[:, 0], minlength=32).max() < 2 * 4000 / 32


def test_profiles_need_every_month_usage_and_area(spark):
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    rows = [(b, "electricity", m, 30, 30.0 * (i + 1) if b != 3 else 0.0) for b in (1, 2, 3, 4) for i, m in enumerate(months) if (b, i) != (2, 5)]
    rows += [(1, "electricity", "2023-01", 10, 250.0), (1, "gas", "2023-01", 10, 9999.0)]
    monthly = spark.createDataFrame(rows, "building_id long, utility_type string, billing_month string, days_covered long, usage double")
    areas = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 10.0), (4, 0.0)], "building_id long, floor_area_sqft double")
    (only,) = load_profiles(monthly, areas).collect()
    daily = [280 / 40, *range(2, 13)]
    assert only.building_id == 1 and only.intensity == pytest.approx(sum(daily) / 10)
    assert only.profile == pytest.approx([d / sum(daily) for d in daily])
