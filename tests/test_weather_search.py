"""Stitched and nearest weather against day-by-day and all-pairs searches on made-up answers."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from meterlens.operators.weather_search import nearest_answers, stitched_weather
from meterlens.sources.tables import POINT_WEATHER_RESPONSES

LOCATED = "building_id long, latitude double, longitude double, start_date date, end_date date"
DAY = dt.timedelta(days=1)


def test_stitched_weather_equals_day_by_day_search(spark):
    rng = random.Random(2)
    first = dt.date(2024, 1, 10)
    answers = []
    for i in range(40):
        start = first + DAY * rng.randrange(-20, 110)
        days = [start + DAY * rng.choice([k, k, k, 0]) for k in range(rng.randrange(1, 40))]
        temps = [rng.choice([None, float(rng.randrange(90)), float(rng.randrange(90))]) for _ in days]
        body = {"daily": {"time": [str(d) for d in days], "temperature_2m_mean": temps[:-1] if i % 9 == 8 else temps}}
        answers.append((i, 1.5 + i % 2, 2.0, str(days[0]), str(days[-1]), dt.datetime(2025, 1, 1 + rng.randrange(4)), json.dumps(body if i % 10 else {"error": True}), days, temps))
    located = [(b, 1.5 + b % 3, 2.0, first + DAY * rng.randrange(40), first + DAY * rng.randrange(40, 120)) for b in range(20)]
    months, uncovered = stitched_weather(spark.createDataFrame(located, LOCATED), spark.createDataFrame([a[:7] for a in answers], POINT_WEATHER_RESPONSES))
    found = {(r.building_id, r.billing_month): (r.days, r.covered_days, r.avg_temp, r.hdd, r.cdd) for r in months.collect()}
    gaps = {(r.building_id, r.from_date + DAY * i) for r in uncovered.collect() for i in range((r.to_date - r.from_date).days + 1)}
    expected, open_days = {}, set()
    for b, lat, _, start, end in located:
        by_month = defaultdict(list)
        for i in range((end - start).days + 1):
            day = start + DAY * i
            known = [(a[5], a[0], -k, t) for a in answers if a[1] == lat and a[0] % 10 and a[0] % 9 != 8 for k, (d, t) in enumerate(zip(a[7], a[8])) if d == day and t is not None]
            by_month[f"{day:%Y-%m}"].append(max(known)[3] if known else None)
            open_days |= set() if known else {(b, day)}
        for month, temps in by_month.items():
            known = [t for t in temps if t is not None]
            mean = sum(known) / len(known) if known else None
            expected[b, month] = (len(temps), len(known), *((mean, max(65 - mean, 0), max(mean - 65, 0)) if known else (None,) * 3))
    assert gaps == open_days and found.keys() == expected.keys()
    for key, row in found.items():
        assert row == pytest.approx(expected[key]), key


def kilometres(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_answers_equal_all_pairs(spark):
    rng = random.Random(9)
    # Around the date line, near a pole, on cell edges, in a dense town, and far from everything.
    place = lambda: rng.choice([(rng.uniform(-2, 2), rng.choice([-180.0, 180.0, 179.99, -179.98, 179.5])), (89.9, rng.uniform(-180, 180)), (rng.randrange(40, 43) * 0.05, -0.05 * rng.randrange(3)),
                                (40.7 + rng.random() / 50, -74.0), (rng.uniform(-90, 90), rng.uniform(-180, 180))])
    date = lambda month: dt.date(2024, month, 1)
    answers = [(i, dt.datetime(2025, 1, 1 + i % 3), *place(), date(1 + i % 2), date(11 + i % 2)) for i in range(150)]
    answers += [(200 + i, dt.datetime(2025, 1, 1 + i % 2), *answers[i // 2][2:]) for i in range(20)]
    wanted = {(*place(), date(rng.choice([1, 2])), date(rng.choice([11, 12]))) for _ in range(120)}
    found = nearest_answers(spark.createDataFrame(list(wanted), LOCATED.partition(", ")[2]),
                            spark.createDataFrame(answers, "response_id long, fetched_at timestamp, latitude double, longitude double, a_start date, a_end date"), first_cell=0.8)
    rows = {tuple(r)[:4]: (r.response_id, r.distance_km) for r in found.collect()}
    assert rows.keys() == {w for w in wanted if any(a[4] <= w[2] and a[5] >= w[3] for a in answers)}
    by_id = {a[0]: a for a in answers}
    for (lat, lon, start, end), (response, distance) in rows.items():
        usable = [(kilometres((lat, lon), a[2:4]), a) for a in answers if a[4] <= start and a[5] >= end]
        least = min(d for d, _ in usable)
        assert distance == pytest.approx(least, abs=1e-6)
        same = [a for _, a in usable if a[2:4] == by_id[response][2:4]]
        assert response == max((a[1], a[0]) for a in same)[1]
