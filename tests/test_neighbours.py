"""Nearest addresses, compared with every pair in plain Python."""

import math
import os
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from wattgap.operators.neighbours import compare_with_neighbours
from wattgap.plans import dashboard

COLUMNS = "address_ban string, latitude double, longitude double, conso_logement_kwh double"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def expected(rows, k=10):
    usable = defaultdict(list)
    for address, lat, lon, kwh in rows:
        if None not in (lat, lon, kwh) and not any(map(math.isnan, (lat, lon, kwh))) and kwh > 0:
            usable[address].append((lat, lon, kwh))
    at = {a: min(r[:2] for r in own) for a, own in usable.items()}
    kwh = {a: mean(r[2] for r in own) for a, own in usable.items()}
    result = {}
    for a in at:
        near = sorted((round(metres(at[a], at[b]), 5), b) for b in at if b != a)[:k]
        around = mean(kwh[b] for _, b in near) if near else None
        gap = 100 * (kwh[a] - around) / around if near else None
        result[a] = (kwh[a], len(near), near[-1][0] if near else None, around, gap)
    return result


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:] == tuple(None if x is None else pytest.approx(x, rel=1e-9, abs=1e-4) for x in want[r.address_ban])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, name):
    base = os.path.join(data_root, name)
    rows = spark.read.parquet(f"{base}/linked_dwellings.parquet").select("address_ban", "latitude", "longitude", "conso_logement_kwh")
    want = expected(rows.collect())
    assert want
    check(dashboard.compare_with_neighbours(spark, base).collect(), want)


@pytest.mark.parametrize("area_places", [15, 40, 10_000])
def test_towns_islands_and_crowded_places(spark, area_places):
    draw = np.random.default_rng(5)
    town = [(48 + y / 1000, 2 + x / 1000) for x, y in draw.normal(size=(250, 2))]
    country = [(lat, lon) for lat, lon in draw.uniform((-90, -180), (90, 180), size=(60, 2))]
    edges = [(0.0, 180.0), (0.01, -179.99), (-0.0, -180.0), (90.0, 7.0), (89.99, -120.0), (-90.0, 0.0)]
    crowded = [(45.5, 4.5)] * 40
    places = [*town, *country, *edges, *crowded]
    rows = [(f"{i * 37 % 401:03} Rue É", float(lat), float(lon), 1000.0 + i) for i, (lat, lon) in enumerate(places)]
    rows += [rows[3], (rows[4][0], 10.0, 10.0, 5.0), ("none", None, 1.0, 1.0), ("nan", 1.0, math.nan, 1.0), ("zero", 1.0, 1.0, 0.0)]
    check(compare_with_neighbours(spark.createDataFrame(rows, COLUMNS), area_places=area_places).collect(), expected(rows))


def test_few_addresses(spark):
    table = lambda rows: spark.createDataFrame(rows, COLUMNS)
    assert compare_with_neighbours(table([])).collect() == []
    one = [("a", 1.0, 1.0, 5.0)]
    assert [tuple(r) for r in compare_with_neighbours(table(one)).collect()] == [("a", 5.0, 0, None, None, None)]
    three = [*one, ("b", 1.0, 1.0, 7.0), ("c", 2.0, 1.0, 9.0)]
    check(compare_with_neighbours(table(three)).collect(), expected(three))
