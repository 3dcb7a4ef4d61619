"""Compare every address with the addresses nearest to it, wherever they lie.

The earth's surface is cut into areas with about equally many places each.
Every place is first searched for in its own area; what it finds there bounds
how far its neighbours can be, so only places near a border are sent to other
areas too. Distances are those between points on a sphere, so neither the
poles nor the 180th meridian are special.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgap.sources.storage import stored

EARTH_M = 6_371_000.0
#: Places in an area, about, and the most areas. Beyond 65 million places areas have more.
AREA_PLACES, MOST_AREAS = 2_000, 1 << 15
#: Places for each area that the borders are chosen from. Results do not depend on them.
BORDER_SAMPLE = 32
#: Distances are compared in micrometres; shorter differences are rounding errors.
PER_METRE = 1e6
#: Distances that a task works out at once.
BATCH = 2_000_000
FOUND = "array<struct<metres:double,address:string,kwh:double>>"


def points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Places on a sphere of radius 1, as rows of three coordinates."""
    lat, lon = np.radians(np.asarray(lat, float)), np.radians(np.asarray(lon, float))
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


class Areas:
    """Space halved again and again, each time across its longest side."""

    def __init__(self, sample: np.ndarray, halvings: int):
        self.halvings = halvings
        self.axis, self.border = np.zeros(2**halvings - 1, int), np.zeros(2**halvings - 1)
        parts = [sample]
        for node in range(len(self.axis)):
            part = parts[node]
            if len(part):
                self.axis[node] = np.argmax(np.ptp(part, axis=0))
                self.border[node] = np.median(part[:, self.axis[node]])
            low = part[:, self.axis[node]] <= self.border[node]
            parts[node] = None
            parts += [part[low], part[~low]]

    def within(self, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, area) for every area that comes within ``reach`` of a row's point; without reach, its own area."""
        row, node = np.arange(len(at)), np.zeros(len(at), int)
        for _ in range(self.halvings):
            beyond = at[row, self.axis[node]] - self.border[node]
            low, high = beyond - reach[row] <= 0, beyond + reach[row] > 0
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return row, node


def nearest(places: pd.DataFrame, addresses: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``addresses`` (lat, lon, address, kwh) for each of ``places`` (lat, lon), nearest first."""
    addresses = addresses.sort_values("address", ignore_index=True)
    n, found = len(addresses), []
    there, at = points(addresses["lat"], addresses["lon"]), points(places["lat"], places["lon"])
    names, kwh = addresses["address"].to_numpy(), addresses["kwh"].to_numpy()
    step = max(1, BATCH // max(n, 1))
    for first in range(0, len(at) if n else 0, step):
        chord = np.sqrt(sum((at[first : first + step, i, None] - there[None, :, i]) ** 2 for i in range(3)))
        metres = 2 * EARTH_M * np.arcsin(np.minimum(chord / 2, 1))
        # One number holds the distance and, for ties, the place in the order of addresses.
        order = np.rint(metres * PER_METRE).astype(np.int64) * n + np.arange(n)
        if n > k:
            order = np.partition(order, k - 1, axis=1)[:, :k]
        order.sort(axis=1)
        for row in order:
            found.append([
                {"metres": float(d), "address": names[i], "kwh": float(kwh[i])} for d, i in zip(row // n / PER_METRE, row % n)
            ])
    places = places[["lat", "lon"]].iloc[: len(found)]
    return places.assign(found=pd.Series(found, index=places.index, dtype=object))


def _areas(addresses: DataFrame, area_places: int) -> Areas:
    """Areas with about ``area_places`` addresses each, from a bounded sample of the places."""
    rows = addresses.count()
    areas = min(MOST_AREAS, max(1, rows // area_places))
    share = max(1, rows // (areas * BORDER_SAMPLE)) if areas > 1 else 1
    sample = addresses.where(F.pmod(F.xxhash64("lat", "lon"), F.lit(share)) == 0).select("lat", "lon").distinct()
    sample = sample.toPandas() if areas > 1 else pd.DataFrame({"lat": [], "lon": []})
    return Areas(points(sample["lat"], sample["lon"]), ceil(log2(areas)))


def _areas_within(areas: Areas, lat: str, lon: str, metres: Column) -> Column:
    """The areas within some metres of a place; null metres reach everywhere."""

    @F.pandas_udf("array<int>")
    def within(lat: pd.Series, lon: pd.Series, metres: pd.Series) -> pd.Series:
        # The straight line through the sphere, and a little more for rounding.
        reach = np.where(metres == 0, 0, 2 * np.sin(np.minimum(metres / (2 * EARTH_M), np.pi / 2)) + 1e-11)
        row, area = areas.within(points(lat, lon), np.where(np.isnan(metres), 3.0, reach))
        order = np.argsort(row, kind="stable")
        ends = np.cumsum(np.bincount(row, minlength=len(lat)))[:-1]
        return pd.Series(np.split(area[order].astype(np.int32), ends)[: len(lat)], dtype=object)

    return within(F.col(lat), F.col(lon), metres)


def nearest_addresses(addresses: DataFrame, k: int, area_places: int = AREA_PLACES) -> DataFrame:
    """For each place of ``addresses`` (address, lat, lon, kwh) the ``k`` nearest addresses, its own included.

    Returns (lat, lon, found), ``found`` being (metres, address, kwh) in order
    of distance and then of address. Of the addresses at one place only the
    first ``k`` can be among anyone's nearest, so no task holds more of them,
    however many share it.
    """
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("address"))
    known = stored(addresses.withColumn("n", first).where(F.col("n") <= k).drop("n"), "places")
    areas = _areas(known, area_places)
    own = F.get(_areas_within(areas, "lat", "lon", F.lit(0.0)), F.lit(0))
    known = stored(known.withColumn("area", own), "areas")
    places = known.select("area", "lat", "lon").distinct()

    def search(visits: DataFrame) -> DataFrame:
        find = lambda places, addresses: nearest(places, addresses, k)
        return visits.groupBy("area").cogroup(known.groupBy("area")).applyInPandas(find, f"lat double, lon double, found {FOUND}")

    near = stored(search(places), "nearest-in-area")
    farthest = F.when(F.size("found") == k, F.element_at("found", -1)["metres"])
    reached = near.select("lat", "lon", F.explode(_areas_within(areas, "lat", "lon", farthest)).alias("area"))
    others = search(reached.join(places, ["lat", "lon", "area"], "left_anti"))
    both = near.union(others).groupBy("lat", "lon").agg(F.flatten(F.collect_list("found")).alias("found"))
    return both.select("lat", "lon", F.slice(F.sort_array("found"), 1, k).alias("found"))


def compare_with_neighbours(linked: DataFrame, k: int = 10, area_places: int = AREA_PLACES) -> DataFrame:
    """Each address's mean consumption per dwelling beside that of the ``k`` nearest other addresses.

    Rows without a positive consumption or without a position are left out. An
    address lies at the smallest (latitude, longitude) of its rows; of equally
    near addresses the first in code-point order counts. If there are fewer
    than ``k`` others, all are neighbours; without any, their figures are null.
    """
    use, lat, lon = F.col("conso_logement_kwh"), F.col("latitude"), F.col("longitude")
    usable = linked.where((use > 0) & ~F.isnan(use) & lat.isNotNull() & ~F.isnan(lat) & lon.isNotNull() & ~F.isnan(lon))
    # Adding zero turns -0.0 into 0.0.
    addresses = usable.groupBy(F.col("address_ban").alias("address")).agg(
        F.min(F.struct((lat + 0.0).alias("lat"), (lon + 0.0).alias("lon"))).alias("at"), F.avg(use).alias("kwh")
    )
    addresses = stored(addresses.select("address", "at.lat", "at.lon", "kwh"), "addresses")
    others = F.slice(F.filter("found", lambda x: ~x["address"].eqNullSafe(F.col("address"))), 1, k)
    joined = addresses.join(nearest_addresses(addresses, k + 1, area_places), ["lat", "lon"]).withColumn("near", others)
    total = F.aggregate("near", F.lit(0.0), lambda sum_, x: sum_ + x["kwh"])
    compared = joined.select(
        F.col("address").alias("address_ban"),
        F.col("kwh").alias("conso_kwh"),
        F.size("near").alias("n_voisins"),
        F.try_element_at("near", F.lit(-1))["metres"].alias("distance_max_m"),
        F.when(F.size("near") > 0, total / F.size("near")).alias("conso_voisins_kwh"),
    )
    gap = 100 * (F.col("conso_kwh") - F.col("conso_voisins_kwh")) / F.col("conso_voisins_kwh")
    return compared.withColumn("ecart_pct", gap)
