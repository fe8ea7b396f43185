"""Approximate nearest neighbours by navigable small-world graphs.

The vectors are dealt to shards at random. Each shard builds a hierarchical graph, kept as flat arrays
of neighbours, one for each layer: a search descends greedily through the sparse upper layers and
then follows the best candidates on the lowest one. Every query is searched in every shard, in blocks,
and the shards' results are merged.

Equal vectors are one entry of a graph, with the ids of as many of them as a query can ask for; so
a vector that occurs very often does not cut the graph into islands.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import shared_dir

SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
#: Neighbours of an entry on the upper layers; twice as many on the lowest.
DEGREE = 16
#: Candidates that are followed when an entry is added and when a query is searched.
BUILD_WIDTH = 64
SEARCH_WIDTH = 160


class SmallWorldGraph:
    """Hierarchical navigable small-world graph over the rows of ``vectors``.

    Distances are computed in single precision, so vectors are first moved to around 0 and scaled to 1."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scale = float(np.abs(vectors).max()) or 1.0  # squares of very large numbers are out of range
        self.middle = (vectors / self.scale).mean(axis=0)
        self.spread = float(np.abs(vectors / self.scale - self.middle).max()) or 1.0
        self.vectors = self.placed(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.seen = np.zeros(len(vectors), bool)
        self.layers: list[np.ndarray] = []
        self.entry = self.top = 0

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as the graph holds them."""
        return np.ascontiguousarray((vectors / self.scale - self.middle) / self.spread, np.float32)

    @classmethod
    def built(cls, vectors: np.ndarray, seed: int = 0) -> SmallWorldGraph:
        """A graph with every vector added."""
        graph, rows = cls(vectors), len(vectors)
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(rows)) / np.log(DEGREE)).astype(int)
        graph.layers = [np.full((rows, DEGREE * (2 if level == 0 else 1)), -1, np.int32) for level in range(levels.max() + 1)]
        graph.top = int(levels[0])
        for row in range(1, rows):
            graph._add(row, int(levels[row]))
        return graph

    @classmethod
    def stored(cls, vectors: np.ndarray, layers: list[bytes], entry: int) -> SmallWorldGraph:
        """A graph from its flat neighbour arrays."""
        graph = cls(vectors)
        graph.layers = [np.frombuffer(layer, np.int32).reshape(len(vectors), -1) for layer in layers]
        graph.entry, graph.top = entry, len(layers) - 1
        return graph

    def _distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own square."""
        return self.squares[rows] - 2 * (self.vectors[rows] @ query)

    def _follow(self, query: np.ndarray, start: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest entries met on a layer, nearest first."""
        links, touched = self.layers[layer], [row for _, row in start]
        self.seen[touched] = True
        ahead, best = list(start), [(-d, row) for d, row in start]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            distance, row = heapq.heappop(ahead)
            if len(best) >= width and distance > -best[0][0]:
                break
            near = links[row]
            near = near[near >= 0]
            near = near[~self.seen[near]]
            if not len(near):
                continue
            self.seen[near] = True
            touched.extend(near.tolist())
            for d, other in zip(self._distances(query, near).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, other))
                else:
                    continue
                heapq.heappush(ahead, (d, other))
        self.seen[touched] = False
        return sorted((-d, row) for d, row in best)

    def _spread(self, near: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
        """Of candidates, nearest first, those nearer to the new entry than to one already chosen,
        filled up with the nearest others."""
        vectors = self.vectors[near]
        apart = self.squares[near][:, None] + self.squares[near][None] - 2 * (vectors @ vectors.T)
        chosen: list[int] = []
        for i in range(len(near)):
            if len(chosen) == most:
                break
            if not chosen or distances[i] < apart[i, chosen].min():
                chosen.append(i)
        rest = [i for i in range(len(near)) if i not in set(chosen)]
        return near[chosen + rest[: most - len(chosen)]]

    def _add(self, row: int, level: int) -> None:
        query = self.vectors[row]
        found = [(float(self._distances(query, np.array([self.entry]))[0]), self.entry)]
        for layer in range(self.top, level, -1):
            found = self._follow(query, found, 1, layer)
        for layer in range(min(level, self.top), -1, -1):
            found = self._follow(query, found, BUILD_WIDTH, layer)
            near = np.array([other for _, other in found])
            chosen = self._spread(near, np.array([d for d, _ in found]) + self.squares[row], DEGREE)
            links = self.layers[layer]
            links[row, : len(chosen)] = chosen
            for other in chosen.tolist():
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = row
                    continue
                linked = np.append(links[other], row)
                distances = self._distances(self.vectors[other], linked) + self.squares[other]
                order = np.argsort(distances, kind="stable")
                links[other] = self._spread(linked[order], distances[order], links.shape[1])
        if level > self.top:
            self.entry, self.top = row, level

    def search(self, query: np.ndarray, width: int) -> np.ndarray:
        """Rows near a query, nearest first, ``width`` at most."""
        found = [(float(self._distances(query, np.array([self.entry]))[0]), self.entry)]
        for layer in range(self.top, 0, -1):
            found = self._follow(query, found, 1, layer)
        return np.array([row for _, row in self._follow(query, found, width, 0)])


def usable(vector: Column) -> Column:
    """Whether a vector has a finite number in every place, and not zero in all."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


_SHARD = "length int, shard int, points binary, ids array<array<long>>, layers array<binary>, entry int"


def _build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """A shard's vectors and graph in one row."""
    points = np.stack(shard["embedding"].to_list())
    graph = SmallWorldGraph.built(points)
    row = [shard["length"].iloc[0], shard["shard"].iloc[0], points.tobytes(), shard["ids"].to_list(), [x.tobytes() for x in graph.layers[: graph.top + 1]], graph.entry]
    return pd.DataFrame([row], columns=["length", "shard", "points", "ids", "layers", "entry"])


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, by Euclidean distance in double
    precision: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. A vector is no neighbour of the
    query of its own id. Ties go to the smaller ``vec_id``, and a query has fewer neighbours only if
    there are no more. Vectors that are null, zero, or hold a null or non-finite number take no part,
    nor do rows without an id; vectors of different lengths are not compared. Rows that share an id
    must be copies, and count once.
    """
    shared_dir(vectors.sparkSession)  # checkpoints need a folder
    known = [t.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"]) for t in (vectors, queries)]
    # of equal vectors, a query can ask for no more than the first ones and perhaps its own
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = known[0].withColumn("place", first).where(F.col("place") <= neighbours + 1)
    entries = entries.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = entries.withColumn("length", F.size("embedding")).checkpoint()
    counts = entries.groupBy("length").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    dealt = entries.join(counts, "length").withColumn("shard", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int"))
    # a graph takes long to build for its few bytes, so shards are dealt to as many tasks as there are
    shards = int(counts.agg(F.sum("shards")).first()[0] or 1)
    graphs = dealt.select("length", "shard", "embedding", "ids").repartition(shards, "length", "shard").groupBy("length", "shard").applyInPandas(_build_shard, _SHARD).checkpoint()

    blocks = max(1, -(-known[1].count() // QUERY_BLOCK))
    asked = known[1].select("vec_id", "embedding", F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.join(graphs.select("length", "shard"), "length")
    asked = asked.toDF(*asked.columns)  # both sides of the search stem from the graphs
    searched = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(shard) and len(block):
            stored = shard.iloc[0]
            points = np.frombuffer(stored["points"], np.float64).reshape(-1, stored["length"])
            graph = SmallWorldGraph.stored(points, stored["layers"], stored["entry"])
            for query_id, query in zip(block["vec_id"], block["embedding"]):
                rows = graph.search(graph.placed(query), max(SEARCH_WIDTH, 2 * neighbours))
                exact = np.sqrt(((points[rows] - query) ** 2).sum(axis=1))
                near = sorted((d, i) for d, row in zip(exact, rows) for i in stored["ids"][row] if i != query_id)
                found += [(query_id, i, d) for d, i in near[:neighbours]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = "length", "shard", "block"
    found = searched.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
