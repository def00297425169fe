"""Radius joins on planar coordinates.

Points are mapped to kilometres (``y = lat * km_per_deg_lat``,
``x = lon * km_per_deg_lon``) and bucketed into square cells as wide as the
radius.  Every pair within the radius lies in the same or an adjacent cell, so
the probe side is exploded into its 3 x 3 neighbourhood and equi-joined on the
cell, then the exact distance filter runs.  That replaces the nested loop a
theta join would plan.

Repeated coordinates are collapsed into one weighted point before the join, so
a spot shared by a large share of the rows costs one join row, not millions.

Where only the number of points matters, or whether two cells of points touch, no
pairs are made: ``counts_within`` adds up whole runs of sorted points in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KM_PER_DEG_LAT = 111.085
KM_PER_DEG_LON = 85.395
#: Points nearer than this to the edge of a circle are compared one by one.
SLACK_KM = 1e-6
#: Places that are compared with a strip of points at once.
PLACES = 2_000
#: Points of a tile, unless it would be smaller than the radius, and points that a task holds, about.
TILE_SPOTS = 20_000
SPOTS = 500_000
#: Side of the cells of ``touching_cells``, in radii: all points of one cell lie within the radius of each other.
CELL = 0.7
#: Cells along the side of a tile, which one task compares.
TILE = 10


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> Column:
    dy = (lat1 - lat2) * F.lit(km_lat)
    dx = (lon1 - lon2) * F.lit(km_lon)
    return F.sqrt(dx * dx + dy * dy)


def _cells(lat: Column, lon: Column, size: float, km_lat: float, km_lon: float):
    return (F.floor(lat * F.lit(km_lat) / F.lit(size)).cast("long"),
            F.floor(lon * F.lit(km_lon) / F.lit(size)).cast("long"))


def _neighbourhood() -> Column:
    return F.explode(F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db"))
                               for a in (-1, 0, 1) for b in (-1, 0, 1)]))


def radius_pairs(probes: DataFrame, probe_key: str, probe_lat: str, probe_lon: str,
                 points: DataFrame, point_lat: str, point_lon: str, radius_km: float,
                 inclusive: bool = False, weight: str | None = None,
                 km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> DataFrame:
    """Pairs (probe_key, point lat, lon, weight, distance) within the radius.

    ``points`` is collapsed to distinct coordinates with a weight (the number of
    rows at that spot, or the sum of ``weight``).  Points with a null coordinate
    never match.
    """
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    pts = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()) \
        .groupBy(F.col(point_lat).alias("_plat"), F.col(point_lon).alias("_plon")).agg(w.alias("_w"))
    ca, cb = _cells(F.col("_plat"), F.col("_plon"), radius_km, km_lat, km_lon)
    pts = pts.withColumn("_ca", ca).withColumn("_cb", cb)
    pa, pb = _cells(F.col(probe_lat), F.col(probe_lon), radius_km, km_lat, km_lon)
    pr = probes.where(F.col(probe_lat).isNotNull() & F.col(probe_lon).isNotNull()) \
        .select(F.col(probe_key), F.col(probe_lat).alias("_qlat"), F.col(probe_lon).alias("_qlon"),
                pa.alias("_qa"), pb.alias("_qb")) \
        .select("*", _neighbourhood().alias("_n")) \
        .select(probe_key, "_qlat", "_qlon", (F.col("_qa") + F.col("_n.da")).alias("_ca"),
                (F.col("_qb") + F.col("_n.db")).alias("_cb"))
    j = pr.join(pts, ["_ca", "_cb"])
    d = planar_distance(F.col("_qlat"), F.col("_qlon"), F.col("_plat"), F.col("_plon"), km_lat, km_lon)
    cond = d <= F.lit(radius_km) if inclusive else d < F.lit(radius_km)
    return j.where(cond).select(probe_key, "_plat", "_plon", "_w", d.alias("_d"))


def _strips(lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, km_lat: float, km_lon: float) -> Iterator[tuple]:
    """Points of flat strips from south to north, sorted from west to east: x, latitudes,
    longitudes, weights, and the weight before each point.  A strip is about as high as a
    square that holds 16 points, where both kinds of work in ``counts_within`` are even."""
    y, x = lat * km_lat, lon * km_lon
    high, wide = np.ptp(y), np.ptp(x)
    strips = math.sqrt(len(y) * min(1, high / (wide + SLACK_KM))) / 4
    for rows in np.array_split(np.argsort(y, kind="stable"), max(1, math.ceil(strips))):
        rows = rows[np.argsort(x[rows], kind="stable")]
        yield x[rows], lat[rows], lon[rows], weight[rows], np.concatenate([[0], weight[rows].cumsum()])


def counts_within(lat: np.ndarray, lon: np.ndarray, point_lat: np.ndarray, point_lon: np.ndarray, weight: np.ndarray, radius_km: float,
                  inclusive: bool = False, km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> np.ndarray:
    """For each place ``(lat, lon)`` the weight of all points within the radius.

    The points are cut into flat strips.  In each, the points well inside the circle are
    added up by two searches, and only those near its edge are compared one by one."""
    total = np.zeros(len(lat), dtype=np.int64)
    strips = [(*strip, strip[1].min() * km_lat, strip[1].max() * km_lat) for strip in _strips(point_lat, point_lon, weight, km_lat, km_lon)]
    order = np.argsort(lon, kind="stable")
    for some in (order[s:s + PLACES] for s in range(0, len(order), PLACES)):
        for x, lats, lons, w, before, south, north in strips:
            qy = lat[some] * km_lat
            least = np.maximum(np.maximum(south - qy, qy - north) - SLACK_KM, 0)
            met = some[least <= radius_km]
            if not len(met):
                continue
            qx, qy, least = lon[met] * km_lon, lat[met] * km_lat, least[least <= radius_km]
            most = np.maximum(np.abs(qy - south), np.abs(qy - north)) + SLACK_KM
            outer = np.sqrt((radius_km + SLACK_KM)**2 - least**2) + SLACK_KM
            inner = np.sqrt(np.maximum((radius_km - SLACK_KM)**2 - most**2, 0)) - SLACK_KM
            west, east = np.searchsorted(x, qx - outer, "left"), np.searchsorted(x, qx + outer, "right")
            first = np.where(inner > 0, np.searchsorted(x, qx - inner, "left"), west)
            last = np.where(inner > 0, np.searchsorted(x, qx + inner, "right"), west)
            # the points from west to first and from last to east
            start, length = np.concatenate([west, last]), np.concatenate([first - west, east - last])
            of = np.repeat(np.tile(np.arange(len(met)), 2), length)
            point = np.arange(len(of)) + np.repeat(start - (length.cumsum() - length), length)
            dy, dx = (lat[met][of] - lats[point]) * km_lat, (lon[met][of] - lons[point]) * km_lon
            d = np.sqrt(dx * dx + dy * dy)
            hit = d <= radius_km if inclusive else d < radius_km
            edge = np.bincount(of[hit], w[point[hit]], len(met)).astype(np.int64)
            total[met] += before[last] - before[first] + edge
    return total


def radius_count(probes: DataFrame, probe_lat: str, probe_lon: str,
                 points: DataFrame, point_lat: str, point_lon: str, radius_km: float,
                 out: str = "count", inclusive: bool = False,
                 km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> DataFrame:
    """Every probe row with the number of point rows strictly within the radius
    (0 when none).

    Probes are dealt to square tiles, at least as wide as the radius.  A task counts the
    points of one flat band around one tile, and the counts of the bands are added up.
    The more points there are, the smaller are the tiles and then the bands."""
    def places(df: DataFrame, lat: str, lon: str) -> DataFrame:
        known = df.select(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
        return known.where(~F.isnan("lat") & ~F.isnan("lon")).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))

    spots, asked = places(points, point_lat, point_lon), places(probes, probe_lat, probe_lon).drop("w")
    densest = spots.groupBy(*_cells(F.col("lat"), F.col("lon"), radius_km, km_lat, km_lon)).count().agg(F.max("count")).first()[0] or 1
    side = radius_km * max(1, math.sqrt(TILE_SPOTS / densest))
    height = side / math.ceil(3 * densest / SPOTS)
    y, x, reach = F.col("lat") * km_lat, F.col("lon") * km_lon, radius_km + SLACK_KM
    within = lambda of, size: F.explode(F.sequence(F.floor((of - reach) / size), F.floor((of + reach) / size)))
    asked_in = asked.select("lat", "lon", F.floor(y / side).alias("a"), F.floor(x / side).alias("b"), within(y, height).alias("band"))
    spots_in = spots.select("*", within(y, side).alias("a")).select("*", within(x, side).alias("b"), F.floor(y / height).alias("band"))
    # few bytes take long to count, so the number of tasks is given
    deal = lambda df: df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b", "band").groupBy("a", "b", "band")

    def count(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if q.empty or p.empty:
            return pd.DataFrame({"lat": [], "lon": [], "n": []})
        n = counts_within(*(c.to_numpy() for c in (q["lat"], q["lon"], p["lat"], p["lon"], p["w"])), radius_km, inclusive, km_lat, km_lon)
        return pd.DataFrame({"lat": q["lat"], "lon": q["lon"], "n": n})

    counts = deal(asked_in).cogroup(deal(spots_in)).applyInPandas(count, "lat double, lon double, n long") \
        .groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(F.sum("n").alias("_n"))
    return probes.join(counts, (F.col(probe_lat) == F.col("_lat")) & (F.col(probe_lon) == F.col("_lon")), "left") \
        .withColumn(out, F.coalesce("_n", F.lit(0).cast("bigint"))).drop("_lat", "_lon", "_n")


def touching_cells(points: DataFrame, key: str, lat: str, lon: str, radius_km: float,
                   km_lat: float = KM_PER_DEG_LAT, km_lon: float = KM_PER_DEG_LON) -> tuple[DataFrame, DataFrame]:
    """Points by small cells: ``(key, cell)``, and ``(src, dst)`` for any two cells with
    points at most the radius apart.  All points of one cell are that near to each
    other, and its least key names it."""
    a, b = _cells(F.col(lat), F.col(lon), radius_km * CELL, km_lat, km_lon)
    placed = points.select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), a.alias("a"), b.alias("b"))
    cells = placed.groupBy("a", "b").agg(F.min("key").alias("cell"))
    placed = placed.join(cells, ["a", "b"])
    # a tile also gets the cells across its border that its own may touch
    tile = lambda c, back: F.floor((F.col(c) - back) / TILE)
    tiles = F.array_distinct(F.array(*[F.struct(tile("a", i).alias("ta"), tile("b", j).alias("tb")) for i in (0, 2) for j in (-2, 0, 2)]))
    ahead = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]

    def touch(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held = {c: (r["cell"].iloc[0], r["lat"].to_numpy(), r["lon"].to_numpy()) for c, r in rows.groupby(["a", "b"])}
        found = []
        for (i, j), (cell, y, x) in held.items():
            if (i // TILE, j // TILE) != group:
                continue
            for other, oy, ox in (held[i + di, j + dj] for di, dj in ahead if (i + di, j + dj) in held):
                if counts_within(y, x, oy, ox, np.ones(len(oy), dtype=np.int64), radius_km, True, km_lat, km_lon).any():
                    found.append((cell, other))
        return pd.DataFrame(found, columns=["src", "dst"])

    kind = cells.schema["cell"].dataType.simpleString()
    links = placed.select("cell", "lat", "lon", "a", "b", F.explode(tiles).alias("t")).select("*", "t.*").drop("t") \
        .repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ta", "tb").groupBy("ta", "tb").applyInPandas(touch, f"src {kind}, dst {kind}")
    return placed.select("key", "cell"), links
