"""Certain income differences, relief sites, transit rides and factor effects against plain computations."""

from __future__ import annotations

import math
import random
import tempfile

import numpy as np
import pytest

from areapulse.plans import factors, relief
from areapulse.sources.workspace import Workspace


@pytest.fixture
def workspace(spark):
    return Workspace(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_income_differences_beyond_their_margins(spark, workspace):
    order = random.Random(4)
    rows = [(f"a{i}", None, order.choice([30000, order.randrange(20000, 90000)]), order.choice([0, 3000, order.randrange(9000)])) for i in range(300)]
    rows += [("edge", "x", 100000, 3000), ("edge2", "y", 105000, 4000), ("past", "z", 105001, 4000), ("no margin", "n", 5, None), (None, None, None, 7)]
    found = relief.income_certainty(spark.createDataFrame(rows, "muni_id string, muni_name string, pc_inc long, me_pc_inc long"), workspace)
    compared = [(x, m) for _, _, x, m in rows if x is not None and m is not None]
    wanted = set()
    for name, label, x, m in rows:
        poorer = richer = unclear = None
        if x is not None and m is not None:
            poorer = sum(x > y and (x - y) ** 2 > m * m + k * k for y, k in compared)
            richer = sum(x < y and (x - y) ** 2 > m * m + k * k for y, k in compared)
            unclear = len(compared) - 1 - poorer - richer
        wanted.add((name, label, x, poorer, richer, unclear))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(rows) and set(got) == wanted
    assert sum(r[3] or 0 for r in got) == sum(r[4] or 0 for r in got)


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("corner", [(42.3, -71.1), (-16.5, 179.98), (89.97, 10.0)])
def test_sites_match_a_plain_choice(spark, workspace, corner):
    order = random.Random(9)
    wide = 0.1 / math.cos(math.radians(corner[0]))
    turn = lambda lon: (lon + 180) % 360 - 180
    tracts = [f"{t:011d}" for t in range(30)]
    centres = {t: (min(90.0, corner[0] + order.uniform(0, 0.1)), corner[1] + order.uniform(0, wide)) for t in tracts}
    blocks = {}
    for i in range(400):
        t = order.choice(tracts)
        blocks[f"{t}{i:04d}"] = (min(90.0, centres[t][0] + order.uniform(0, 0.01)), turn(centres[t][1] + order.uniform(0, wide / 10)))
    workers = {b: order.choice([0, 3, order.randrange(40)]) for b in blocks} | {"unplaced": 50}
    middle = {}
    for t in {b[:11] for b in blocks}:
        own = [p for b, p in blocks.items() if b[:11] == t]
        middle[t] = tuple(sum(x) / len(own) for x in zip(*own))
    served = {t: {b for b, p in blocks.items() if kilometres(p, c) <= 2.0} for t, c in middle.items()}
    wanted, done = [], set()
    while len(wanted) < 12:
        gain, tract = min((-sum(workers[b] for b in served[t] - done), t) for t in served)
        if not gain:
            break
        done |= served[tract]
        wanted.append((len(wanted) + 1, tract, -gain, pytest.approx(sum(workers[b] for b in done) / sum(workers.values()))))
    found = relief.choose_sites(
        spark.createDataFrame(list(workers.items()), "block string, workers long"),
        spark.createDataFrame([(b, *p) for b, p in blocks.items()], "block string, lat double, lon double"), workspace, 2.0, 12)
    assert [tuple(r) for r in found.orderBy("pos").collect()] == wanted


def test_no_workers_need_no_site(spark, workspace):
    workers = spark.createDataFrame([("00000000001x", 0)], "block string, workers long")
    blocks = spark.createDataFrame([("00000000001x", 42.0, -71.0)], "block string, lat double, lon double")
    assert relief.choose_sites(workers, blocks, workspace).collect() == []
    assert relief.choose_sites(workers.limit(0), blocks.limit(0), workspace).collect() == []


def test_rides_take_the_quickest_way(spark, workspace):
    order = random.Random(1)
    nodes = [f"p{i}" for i in range(25)]
    trips = [(order.choice(nodes), order.choice(nodes), order.choice([0.0, order.uniform(200, 3000)])) for _ in range(90)]
    trips += [("far", "p0", 3600.0), ("p1", "late", 3600.001), (None, "p0", 5.0), ("p0", None, 5.0), ("p2", "p3", None)]
    trips += [(f"c{i}", f"c{i + 1}", 300.0) for i in range(14)]
    places = {p for o, d, _ in trips for p in (o, d) if p}
    best = {(o, d): math.inf for o in places for d in places} | {(p, p): 0.0 for p in places}
    for o, d, s in trips:
        if o and d and s:
            best[o, d] = min(best[o, d], s)
    for via in places:
        for o in places:
            for d in places:
                best[o, d] = min(best[o, d], best[o, via] + best[via, d])
    starts = sorted(places - {"p5"})
    found = relief.quickest_rides(spark.createDataFrame(trips, "origin string, place string, s double"), spark.createDataFrame([(p,) for p in starts], "origin string"), workspace, 3600)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(o, d) for (o, d), s in best.items() if o in starts and o != d and round(s, 3) <= 3600}


def test_effects_match_least_squares(spark):
    order = np.random.default_rng(3)
    x = order.normal(50, 9, (60, 6)) * [1000, 1, 1, 0.1, 1, 20]
    rate = 7 + x @ [-2e-4, 0.05, 0.0, 0.3, -0.02, 1e-3] + order.normal(0, 0.5, 60)
    rows = np.column_stack([x, rate]).tolist()
    schema = ", ".join(f"{c} double" for c in [*factors.EFFECT_FACTORS, "unemp_avg_rate"])
    holes = [[math.nan, *rows[0][1:]], [*rows[1][:6], None]]
    found = {r.factor: r for r in factors.effects(spark.createDataFrame(rows + holes, schema)).collect()}
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    weights, left, *_ = np.linalg.lstsq(z, rate, rcond=None)
    assert [found[f].effect for f in factors.EFFECT_FACTORS] == pytest.approx(weights.tolist())
    assert {(r.areas, round(r.explained, 9)) for r in found.values()} == {(60, round(1 - left[0] / (rate @ rate), 9))}

    unclear = [rows[:7], [[*r[:5], 4.0, r[6]] for r in rows], [[*r[:6], 4.0] for r in rows], [[*r[:5], r[0] - 3 * r[1], r[6]] for r in rows], []]
    for case in unclear:
        assert [tuple(r)[1:] for r in factors.effects(spark.createDataFrame(case, schema)).collect()] == [(None, len(case), None)] * 6
