"""Buildings compared with those that spread their electricity over the year in the same way."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.columns import exact_sum
from meterlens.session import fresh_path

MONTHS = 12
CHECKED = 200  # buildings whose true neighbours are searched among all others
SAMPLED = 1 << 18  # profiles, at most, that the cells are fitted to
AT_ONCE = 100  # profiles compared with a cell in one step, whose products stay in the processor's cache


def load_profiles(monthly: DataFrame, defaults: DataFrame) -> DataFrame:
    """Twelve-month electricity profile (shares that add up to 1) and daily intensity per building.

    ``monthly`` has one row per building, fuel and month.  Buildings without electricity in some calendar
    month, with a total of zero or less, or without floor area are left out.
    """
    per_month = monthly.where("utility_type = 'electricity'").groupBy("building_id", F.substring("billing_month", 6, 2).alias("month")).agg(
        (exact_sum(F.col("usage")) / F.sum("days_covered")).alias("daily")).where("daily IS NOT NULL")
    year = per_month.groupBy("building_id").agg(F.array_sort(F.collect_list(F.struct("month", "daily")))["daily"].alias("daily"))  # twelve at most
    year = year.where(F.size("daily") == MONTHS).withColumn("total", F.aggregate("daily", F.lit(0.0), lambda a, b: a + b)).where("total > 0")
    return year.join(defaults.where("floor_area_sqft > 0").select("building_id", "floor_area_sqft"), "building_id").select(
        "building_id", F.transform("daily", lambda d: d / F.col("total")).alias("profile"), (F.col("total") / F.col("floor_area_sqft")).alias("intensity"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of rows of ``a`` to those of ``b``, added up in one fixed order, so that equal pairs give equal values."""
    total = np.zeros(np.broadcast_shapes(a.shape, b.shape)[:-1])
    for k in range(a.shape[-1]):
        total += np.square(a[..., k] - b[..., k])
    return np.sqrt(total)


def _matrix(profiles: pa.ChunkedArray) -> np.ndarray:
    return profiles.combine_chunks().flatten().to_numpy().reshape(-1, MONTHS)


class _Cells:
    """A portfolio halved ``depth`` times, each half across the direction in which its profiles differ most."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.directions, self.middles = np.zeros((2 ** depth - 1, MONTHS)), np.zeros(2 ** depth - 1)
        parts = [sample]
        for node in range(2 ** depth - 1):
            part = parts[node]
            if len(part) > 1:
                self.directions[node] = np.linalg.eigh(np.cov(part.T))[1][:, -1]
                self.middles[node] = np.median(part @ self.directions[node])
            upper = part @ self.directions[node] > self.middles[node]
            parts += [part[~upper], part[upper]]

    def nearest(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` cells nearest to each point, by the cuts that lie between; its own cell comes first."""
        node, apart = np.zeros((len(points), 1), dtype=np.int64), np.zeros((len(points), 1))
        for _ in range(self.depth):
            beyond = np.einsum("pnk,pk->pn", self.directions[node], points) - self.middles[node]
            upper = beyond > 0
            node = np.hstack([2 * node + 1 + upper, 2 * node + 2 - upper])
            apart = np.hstack([apart, apart + np.square(beyond)])
            order = np.argsort(apart, axis=1, kind="stable")[:, :n]
            node, apart = np.take_along_axis(node, order, axis=1), np.take_along_axis(apart, order, axis=1)
        return node - (2 ** self.depth - 1)


def _cells_needed(profiles: DataFrame, cells: _Cells, k: int, recall: float) -> int:
    """How many of the nearest cells hold ``recall`` of the true peers, for a fixed choice of buildings compared with all others."""
    chosen = profiles.orderBy(F.xxhash64("building_id"), "building_id").limit(CHECKED).toPandas()
    ids, points, places = chosen["building_id"].to_numpy(), np.stack(chosen["profile"].to_numpy()), np.stack(chosen["place"].to_numpy())

    def apart(batch: pd.DataFrame) -> np.ndarray:
        found = _distances(points[:, None], np.stack(batch["profile"].to_numpy())[None])
        found[ids[:, None] == batch["building_id"].to_numpy()[None]] = np.inf
        return found

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(ids), k), np.inf)
        for batch in batches:
            if len(batch):
                best = np.partition(np.hstack([best, apart(batch)]), k - 1, axis=1)[:, :k]
        yield pd.DataFrame({"n": np.repeat(np.arange(len(ids)), k), "distance": best.ravel()})

    tenth = profiles.mapInPandas(closest, "n int, distance double").groupBy("n").agg(F.array_sort(F.collect_list("distance"))[k - 1].alias("limit"))  # k rows per task
    limits = tenth.orderBy("n").toPandas()["limit"].to_numpy()

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                n, peer = np.nonzero(apart(batch) <= limits[:, None])
                yield pd.DataFrame({"n": n, "cell": cells.nearest(np.stack(batch["place"].to_numpy()), 1)[peer, 0]})

    held = np.zeros((len(ids), 2 ** cells.depth))
    for n, cell, peers in profiles.mapInPandas(within, "n int, cell int").groupBy("n", "cell").count().toLocalIterator():
        held[n, cell] = peers
    reached = np.minimum(np.cumsum(np.take_along_axis(held, cells.nearest(places, 2 ** cells.depth), axis=1), axis=1), k).mean(axis=0) / k
    return int(np.argmax(reached >= recall)) + 1


def _nearest_in_cell(k: int):
    def search(cell: pa.Table) -> pa.Table:
        ids, profiles, own = cell["building_id"].to_numpy(), _matrix(cell["profile"]), cell["own"].to_numpy()
        order = np.flatnonzero(own)[np.argsort(ids[own])]
        peer_ids, peers = ids[order], profiles[order]
        middle = peers.mean(axis=0) if len(peers) else 0.0
        factors = np.column_stack([-2 * (peers - middle), np.square(peers - middle).sum(axis=1)]).T
        near = min(2 * k + 1, len(peers))  # more than asked for, as products are less exact than distances
        found_ids, found = [], []
        for start in range(0, len(ids), AT_ONCE):
            asked, asked_ids = profiles[start:start + AT_ONCE], ids[start:start + AT_ONCE]
            rough = np.column_stack([asked - middle, np.ones(len(asked))]) @ factors  # squared distances, less a constant per row
            chosen = np.sort(np.argpartition(rough, near - 1, axis=1)[:, :near], axis=1) if near else np.zeros((len(asked), 0), dtype=int)
            apart = _distances(asked[:, None], peers[chosen])
            apart[peer_ids[chosen] == asked_ids[:, None]] = np.inf
            best = np.argsort(apart, axis=1, kind="stable")[:, :k]  # ties go to the smaller id
            found.append(np.take_along_axis(apart, best, axis=1))
            found_ids.append(peer_ids[np.take_along_axis(chosen, best, axis=1)])
        distance, peer_id = np.vstack(found), np.vstack(found_ids)
        pairs = pa.StructArray.from_arrays([pa.array(distance.ravel()), pa.array(peer_id.ravel())], ["distance", "peer_id"])
        ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * distance.shape[1])
        return pa.table({"building_id": ids, "peers": pa.ListArray.from_arrays(ends, pairs)})
    return search


def load_shape_peers(profiles: DataFrame, k: int = 10, block: int = 1000, recall: float = 0.95) -> DataFrame:
    """The ``k`` buildings with the most similar profile for each building, or all others when there are fewer.

    The portfolio is divided into cells of one to two blocks of similar profiles, fitted to a sample.  Each building
    is compared with all buildings of the cells nearest to it: as many cells as it takes to find at
    least ``recall`` of the true peers of a fixed choice of buildings.  A portfolio of less than two blocks is one cell.
    """
    spark = profiles.sparkSession
    # Equal profiles get places a billionth apart, so that any number of them can be divided.
    place = F.transform("profile", lambda share, month: share + F.xxhash64("building_id", month) * F.lit(1e-28))
    path = fresh_path(spark, "profiles")
    profiles.withColumn("place", place).write.parquet(path)
    profiles = spark.read.parquet(path)
    buildings = profiles.count()
    depth = max(0, int(np.log2(max(buildings, 1) / block)))
    sample = profiles.where(F.pmod(F.xxhash64("building_id", F.lit("sample")), F.lit(max(buildings, 1))) < SAMPLED) if depth else profiles.limit(0)
    cells = _Cells(np.array(sample.select("place").toPandas()["place"].tolist()).reshape(-1, MONTHS), depth)
    width = _cells_needed(profiles, cells, k, recall) if depth else 1

    @F.pandas_udf("array<int>")
    def nearest_cells(places: pd.Series) -> pd.Series:
        return pd.Series(list(cells.nearest(np.stack(places.to_numpy()), width))) if len(places) else places

    asked = profiles.select("building_id", "profile", F.posexplode(nearest_cells("place")).alias("nth", "cell"))
    found = asked.select("cell", "building_id", "profile", (F.col("nth") == 0).alias("own")).groupBy("cell").applyInArrow(
        _nearest_in_cell(k), "building_id long, peers array<struct<distance: double, peer_id: long>>")
    peers = F.filter(F.flatten(F.collect_list("peers")), lambda p: p["distance"] < float("inf"))  # k per cell
    by_building = found.groupBy("building_id").agg(F.slice(F.array_sort(peers), 1, k).alias("peers"))
    own = profiles.select("building_id", "intensity")
    ranked = own.join(by_building, "building_id").select("building_id", "intensity", F.posexplode("peers").alias("place", "peer"))
    ranked = ranked.select("building_id", "intensity", "peer.peer_id", (F.col("place") + 1).alias("rank"), "peer.distance")
    return ranked.join(own.toDF("peer_id", "peer_intensity"), "peer_id").select(
        "building_id", "peer_id", "rank", "distance", (F.col("intensity") / F.col("peer_intensity")).alias("intensity_ratio"))
