"""Near copies among embeddings: an exact range join over cells around pivots."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

MOST_PIVOTS, ROWS_A_PIVOT = 1024, 64
ZONE_ROWS = 8_192
TILE_ROWS = 1_024
SLACK = 1e-6  # radians; far above rounding errors, far below any angle of interest


def directions(vectors: pd.Series) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1, 1))


def spread_pivots(sample: np.ndarray, apart: float) -> np.ndarray:
    """The rows that are more than ``apart`` from each one chosen before."""
    chosen: list[int] = []
    for number, row in enumerate(sample):
        if not chosen or angles(row[None], sample[chosen]).min() > apart:
            chosen.append(number)
    return sample[chosen]


class Plan(NamedTuple):
    """Which zones a vector belongs to and has to visit.

    A cell holds the vectors nearest to one pivot: cell 2p those so close to
    pivot p that all are links of each other (its core), cell 2p + 1 the others.
    Each cell covers ``parts`` zones from ``first`` on; small cells share one.
    """

    pivots: np.ndarray
    reach: float
    nearest: np.ndarray
    farthest: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    core_zones: int

    def visits(self, rows: np.ndarray, cells: np.ndarray, homes: np.ndarray) -> list[np.ndarray]:
        """The zones other than its own in which each vector may have links and is the one to travel.

        By the triangle inequality, a link of a vector lies in a cell only if the
        vector's angle to the pivot is within ``reach`` of the angles in that cell,
        and exceeds the angle to its own pivot by no more than twice ``reach``.
        """
        away = angles(rows, self.pivots)
        near = away <= away.min(axis=1, keepdims=True) + 2 * self.reach + SLACK
        open_cells = np.repeat(near, 2, axis=1)
        away = np.repeat(away, 2, axis=1)
        open_cells &= (away <= self.farthest + self.reach + SLACK) & (away >= self.nearest - self.reach - SLACK)
        core = cells % 2 == 0
        open_cells[np.flatnonzero(core), cells[core]] = False
        row, cell = np.nonzero(open_cells)
        parts = self.parts[cell]
        ends = np.cumsum(parts)
        zone = np.repeat(self.first[cell] - ends + parts, parts) + np.arange(ends[-1] if len(ends) else 0)
        row = np.repeat(row, parts)
        travels = self._travels(homes[row], zone)
        row, zone = np.divmod(np.unique(row[travels] << 40 | zone[travels]), 1 << 40)
        return np.split(zone, np.searchsorted(row, np.arange(1, len(rows))))

    def _travels(self, home: np.ndarray, zone: np.ndarray) -> np.ndarray:
        """Of two zones one receives the other's vectors: the core, as few can have links there, or else every second time the lower."""
        home_core, zone_core = home < self.core_zones, zone < self.core_zones
        lower_receives = (home + zone) % 2 == 0
        return (home != zone) & np.where(home_core != zone_core, zone_core, lower_receives == (zone < home))


def make_plan(pivots: np.ndarray, cells: pd.DataFrame, reach: float, zone_rows: int) -> Plan:
    """Zones of about ``zone_rows`` vectors: large cells are cut into several, cells of neighbouring pivots are put together."""
    count = 2 * len(pivots)
    size, first, parts = np.zeros(count, int), np.zeros(count, int), np.zeros(count, int)
    nearest, farthest = np.full(count, np.inf), np.full(count, -np.inf)
    at = cells["cell"].to_numpy()
    size[at], nearest[at], farthest[at] = cells["size"], cells["nearest"], cells["farthest"]
    route, left = [0], set(range(1, len(pivots)))
    while left:
        others = np.fromiter(left, int)
        route.append(int(others[np.argmax(pivots[others] @ pivots[route[-1]])]))
        left.remove(route[-1])
    zone, ends = 0, []
    for kind in (0, 1):
        filled = 0
        for cell in (2 * p + kind for p in route if size[2 * p + kind]):
            if filled and filled + size[cell] > zone_rows:
                zone, filled = zone + 1, 0
            first[cell], parts[cell] = zone, -(-size[cell] // zone_rows)
            filled += size[cell]
            if filled >= zone_rows:
                zone, filled = zone + parts[cell], 0
        zone += filled > 0
        ends.append(zone)
    return Plan(pivots, reach, nearest, farthest, first, parts, core_zones=ends[0])


class Zone:
    """The vectors at home in one zone, and what was found out about their links."""

    def __init__(self, rows: pd.DataFrame, least: float):
        self.least, self.keys = least, rows["key"].to_numpy()
        self.points, self.copies = directions(rows["vector"]), rows["copies"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.links = np.zeros(len(rows), np.int64)
        self.group = np.arange(len(rows))
        self.edges: list[tuple[str, str]] = []
        for start in range(0, len(rows), TILE_ROWS):
            self._meet(start)

    def _hits(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Which vectors are links of those at home; links within a core are known already and left out."""
        return (points @ self.points.T >= self.least) & ((cells[:, None] != self.cells) | (cells % 2 == 1)[:, None])

    def _count(self, hits: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Add the links to those at home, and return how many each of the others has here."""
        row, column = np.nonzero(hits)
        self.links += np.bincount(column, copies[row], len(self.links)).astype(np.int64)
        return np.bincount(row, self.copies[column], len(hits)).astype(np.int64)

    def _join(self, key: str, row: np.ndarray) -> list[tuple[str, str]]:
        """Connect a vector with those at home that ``row`` marks, in no more steps than it takes."""
        groups, members = np.unique(self.group[row], return_index=True)
        if len(groups) > 1:
            self.group[np.isin(self.group, groups[1:])] = groups[0]
        return [(key, self.keys[m]) for m in np.flatnonzero(row)[members]]

    def _meet(self, start: int) -> None:
        """Let some of those at home meet those that come after them."""
        own = slice(start, start + TILE_ROWS)
        hits = np.triu(self._hits(self.points[own], self.cells[own]), start + 1)
        self.links[own] += self._count(hits, self.copies[own])
        for number in np.flatnonzero(hits.any(axis=1)):
            hits[number, start + number] = True
            edges = self._join(self.keys[start + number], hits[number])
            self.edges += edges if len(edges) > 1 else []

    def visit(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The number of links that each visitor has here, and connections to reach them all."""
        copies, keys = rows["copies"].to_numpy(), rows["key"].to_numpy()
        points, cells = directions(rows["vector"]), rows["cell"].to_numpy()
        counts, edges = [], []
        for start in range(0, len(rows), TILE_ROWS):
            own = slice(start, start + TILE_ROWS)
            hits = self._hits(points[own], cells[own])
            counts.append(self._count(hits, copies[own]))
            for number in np.flatnonzero(hits.any(axis=1)):
                edges += self._join(keys[start + number], hits[number])
        return _found(keys, np.concatenate(counts), edges)

    def result(self) -> pd.DataFrame:
        """The links counted at home, and the connections found there."""
        return _found(self.keys, self.links, self.edges)


def _found(keys: np.ndarray, links: np.ndarray, edges: list[tuple[str, str]]) -> pd.DataFrame:
    counted = pd.DataFrame({"a": keys, "b": None, "links": links})
    return pd.concat([counted[links > 0], pd.DataFrame(edges, columns=["a", "b"], dtype=object).assign(links=0)], ignore_index=True)


def _meetings(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Let visitors meet those at home, zone by zone; the rows come ordered by zone, those at home first."""
    number, zone, home = None, None, []
    for batch in batches:
        for current, rows in batch.groupby("zone", sort=True):
            if current != number:
                if home:
                    yield (zone or Zone(pd.concat(home), least)).result()
                number, zone, home = current, None, []
            visitor = rows["visitor"].to_numpy()
            if not visitor.all():
                home.append(rows[~visitor])
            if visitor.any() and home:
                zone = zone or Zone(pd.concat(home), least)
                yield zone.visit(rows[visitor])
    if home:
        yield (zone or Zone(pd.concat(home), least)).result()


def _usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 zone_rows: int = ZONE_ROWS, most_pivots: int = MOST_PIVOTS) -> DataFrame:
    """Links between vectors with a cosine of at least ``least`` (above 0): the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and that vector is the one kept. Vectors
    that are null, empty or zero or hold a null or non-finite component are
    linked with nothing. All others have one length. Each row is a vector of its
    own, also if its id repeats. Of the input's columns only these two are read.

    Equal vectors become one class. Up to ``most_pivots`` vectors, drawn by a
    hash of their ids, are pivots, and each class belongs to the cell of its
    nearest one. A class also visits the cells where the triangle inequality
    allows links, so each cell is joined alone and no link is lost. Classes
    within half the greatest angle from their pivot are all linked; they are
    counted without being compared, so large groups of near copies cost no more
    than other rows. Vectors far from all others prune little when they have many
    dimensions: their cells are compared in blocks, each pair once.
    """
    spark, reach = vectors.sparkSession, math.acos(least)
    hashed = F.concat_ws(":", F.xxhash64(vector_col), F.xxhash64(F.lit(1), vector_col))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.when(_usable(vector_col), hashed).alias("key"))
    known = rows.where(F.col("key").isNotNull())
    wanted = max(1, min(most_pivots, known.count() // ROWS_A_PIVOT))
    sample = known.orderBy(F.xxhash64("id"), "key").select("vector").limit(wanted).toPandas()
    if sample.empty:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    pivots = spark.sparkContext.broadcast(spread_pivots(directions(sample["vector"]), reach / 2))
    kind = vectors.schema[vector_col].dataType.simpleString()
    id_kind = vectors.schema[id_col].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch[s:s + TILE_ROWS] for s in range(0, len(batch), TILE_ROWS)):
                away = angles(directions(rows["vector"]), pivots.value)
                pivot, angle = away.argmin(axis=1), away.min(axis=1)
                yield rows.assign(cell=2 * pivot + (angle > reach / 2 - SLACK), angle=angle)

    classes = known.groupBy("key").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    columns = f"key string, least_id {id_kind}, copies long, vector {kind}, cell int"
    placed = stored(classes.mapInPandas(place, f"{columns}, angle double"), "vector-cells")
    cells = stored(placed.groupBy("cell").agg(F.count("*").alias("size"), F.sum("copies").alias("copies"), F.min("angle").alias("nearest"),
                                              F.max("angle").alias("farthest"), F.min("key").alias("first_key")), "cell-sizes")
    plan = spark.sparkContext.broadcast(make_plan(pivots.value, cells.toPandas(), reach, zone_rows))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch[s:s + TILE_ROWS] for s in range(0, len(batch), TILE_ROWS)):
                cell = rows["cell"].to_numpy()
                home = plan.value.first[cell] + rows["draw"].to_numpy() % plan.value.parts[cell]
                visits = plan.value.visits(directions(rows["vector"]), cell, home)
                yield rows.drop(columns="draw").assign(home=home, zones=[np.append(v, h) for v, h in zip(visits, home)])

    routed = placed.select("key", "copies", "vector", "cell", F.pmod(F.xxhash64("key"), F.lit(2**31)).alias("draw")).mapInPandas(
        route, f"key string, copies long, vector {kind}, cell int, home long, zones array<long>")
    met = (routed.withColumn("zone", F.explode("zones")).withColumn("visitor", F.col("zone") != F.col("home")).drop("zones", "home")
           .repartition("zone").sortWithinPartitions("zone", "visitor"))
    found = stored(met.mapInPandas(lambda batches: _meetings(batches, least), "a string, b string, links long"), "vector-links")

    core = cells.where("cell % 2 = 0").select("cell", F.col("copies").alias("all_copies"), "first_key")
    counted = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("outside"))
    inside = F.coalesce("all_copies", "copies") - 1
    totals = (placed.select("key", "least_id", "copies", "cell").join(core, "cell", "left").join(counted, "key", "left")
              .select("key", "least_id", "first_key", (inside + F.coalesce("outside", F.lit(0))).alias("n_links")))
    totals = stored(totals, "link-counts")
    links = found.where("b IS NOT NULL").select("a", "b").unionByName(
        totals.where("first_key != key").select(F.col("key").alias("a"), F.col("first_key").alias("b")))
    groups = connected(links).withColumnRenamed("node", "key")
    named = totals.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least_ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labelled = stored(named.join(least_ids, "component").select("key", "n_links", "component_id"), "vector-groups")
    result = rows.select("id", "key").join(labelled, "key", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return near_vectors(read_table(spark, folder, "embeddings"))
