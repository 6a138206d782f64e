"""Exact top-k search by inner product: KD-trees per shard, searched best box first."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

SHARD_ROWS, QUERY_ROWS = 16_384, 4_096
LEAF_ROWS = 256


class BoxTree:
    """A KD-tree over whole-number vectors; every node has the tight bounding box of its rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.arange(len(ids))
        self.ids, self.points = ids, points
        self.nodes: list[tuple[int, int, int, int]] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self._split(0, len(ids))
        self.ids, self.points = ids[self.order], points[self.order]

    def _split(self, start: int, end: int) -> int:
        """Add the node of rows start to end, halved at the median of the widest side, and return its number."""
        rows = self.points[self.order[start:end]]
        low, high = rows.min(axis=0), rows.max(axis=0)
        number = len(self.nodes)
        self.nodes.append((start, end, 0, 0))
        self.low.append(low)
        self.high.append(high)
        if end - start > LEAF_ROWS and (high > low).any():
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(rows[:, np.argmax(high - low)], middle)]
            self.nodes[number] = (start, end, self._split(start, start + middle), self._split(start + middle, end))
        return number

    def best(self, query: np.ndarray, own_id: int, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The k highest (score, -id) of rows with another id; rows that score below ``floor`` may be missing.

        The node whose box allows the highest score is opened first, until no
        box left allows more than the kth score found.
        """
        bound = lambda n: -int(np.maximum(query * self.low[n], query * self.high[n]).sum())
        found: list[tuple[int, int]] = []
        waiting = [(bound(0), 0)]
        while waiting:
            most, number = heapq.heappop(waiting)
            least = found[0][0] if len(found) == k else floor
            if least is not None and -most < least:
                break
            start, end, left, right = self.nodes[number]
            if left:
                for child in (left, right):
                    heapq.heappush(waiting, (bound(child), child))
                continue
            ids, scores = self.ids[start:end], self.points[start:end] @ query
            fit = ids != own_id if least is None else (ids != own_id) & (scores >= least)
            for row in zip(scores[fit].tolist(), (-ids[fit]).tolist()):
                if len(found) < k:
                    heapq.heappush(found, row)
                elif row > found[0]:
                    heapq.heapreplace(found, row)
        return found


def _search(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(candidates) and len(queries):
        tree = BoxTree(candidates["vec_id"].to_numpy(), np.stack(candidates["point"].to_numpy()).astype(np.int64))
        floors = queries["floor"].astype(object).where(queries["floor"].notna(), None)
        for own, point, floor in zip(queries["query_id"], queries["point"], floors):
            query = point.astype(np.int64)
            rows += [(own, -ident, score) for score, ident in tree.best(query, own, k, None if floor is None else int(floor))]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` candidates of highest inner product: query_id, rank from 1, vec_id, score.

    Components become ``floor(scale * x)``; their products must stay within 64
    bits. Ties go to the smaller id. A candidate with the query's own id is no
    match. Vectors that are null, empty or hold a null or non-finite component
    take no part, nor do rows without an id. All others have one length.
    Repeated candidate rows are matches of their own; repeated queries count once.

    Candidates are dealt evenly into shards and queries into blocks, and each
    shard meets each block in a task of its own. First every query searches
    one shard; the kth score found there is the floor for its other searches.
    The numbers that decide a candidate's shard are stored with it, so that all
    searches see the same shards however the table is split when read.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    point = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(vector_col, finite)
    rows = stored(candidates.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), point.alias("point"),
                                                  F.monotonically_increasing_id().alias("number")), "vectors")
    asked = stored(queries.where(usable).select(F.col(id_col).cast("long").alias("query_id"), point.alias("point")).distinct(), "queries")
    shards, blocks = (max(1, -(-df.count() // most)) for df, most in ((rows, SHARD_ROWS), (asked, QUERY_ROWS)))
    dealt = rows.select("vec_id", "point", (F.col("number") % shards).alias("shard"))
    placed = asked.withColumns({"block": F.monotonically_increasing_id() % blocks,
                                "first": F.pmod(F.xxhash64("query_id"), F.lit(shards))})
    everywhere = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def matches(asking: DataFrame) -> DataFrame:
        return (everywhere.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
                .applyInPandas(lambda c, q: _search(c, q, k), "query_id long, vec_id long, score long"))

    start = stored(matches(placed.withColumns({"shard": F.col("first"), "floor": F.lit(None).cast("long")})), "first-matches")
    floors = start.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("first"))
    rest = matches(placed.join(floors, "query_id", "left").withColumn("shard", F.explode(others)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (start.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)
