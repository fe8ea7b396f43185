"""Groups of vectors that point in nearly the same direction, found with spherical-cap filters.

A filter is a direction; the vectors within a cap around it pass. Directions are made of two halves,
each from a random code, so a vector's filters are found by combining its products with the two codes
rather than by trying every direction. Similar vectors pass common filters, so only vectors of one
filter are compared, on the original numbers. How high and how many the caps are follows from the number
of vectors: a filter lets about the same number pass at every size, and two vectors of the least
similarity that counts share the same number of filters on average.

A pair counts in the first filter that it shares. Pairs are not listed: a task returns, for each vector,
how many it is linked with and one other vector of its group.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.neighbours import usable
from rollcall.operators.components import connected_components
from rollcall.session import shared_dir

#: Vectors that pass a filter, and filters that a barely similar pair shares, on average.
FILTER_VECTORS, SHARED_FILTERS = 100, 24
#: Filters let no larger share of vectors pass, so that small tables have several.
MOST_PASSING = 0.02
#: Vectors with fewer numbers are filled up with zeros.
LEAST_DIMENSIONS = 8

#: Vectors that a task compares with each other or with another such block, and how many at once.
BLOCK_VECTORS, TILE_VECTORS = 16_384, 1024

#: More than single precision can err in the cosine of unit vectors.
SINGLE_ERROR = 1e-5


@dataclass(frozen=True)
class CapFilters:
    """Random filters for vectors of ``dimensions`` numbers: ``codewords`` halves on either side, and
    the least cosine to a filter's direction that passes."""

    dimensions: int
    codewords: int
    height: float

    @classmethod
    def suited(cls, dimensions: int, vectors: int, cosine: float) -> CapFilters:
        """Filters for that many vectors, of which pairs of ``cosine`` or more are sought."""
        dimensions = max(dimensions, LEAST_DIMENSIONS)
        t = np.linspace(-1, 1, 20_001)

        def above(power: float) -> np.ndarray:
            """The chance that a random direction's cosine exceeds each ``t``."""
            weight = (1 - t**2) ** power
            return 1 - np.cumsum(weight) / weight.sum()

        passing = above((dimensions - 3) / 2)
        start = int(np.searchsorted(-passing, -min(MOST_PASSING, FILTER_VECTORS / max(vectors, 1))))
        start = min(start, len(t) - 100)
        inner, height = t[start:-1], t[start]
        # a vector at that angle to one with cosine t to the filter passes if the rest of it leans far enough
        lean = (height - cosine * inner) / np.sqrt((1 - min(cosine, 1 - 1e-9) ** 2) * (1 - inner**2))
        both = float(np.sum(-np.diff(passing[start:]) * np.interp(lean, t, above((dimensions - 4) / 2))))
        return cls(dimensions, math.ceil(math.sqrt(SHARED_FILTERS / both)), float(height))

    @functools.cached_property
    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """The two codes, turned by a random rotation so that no vector lies in one half alone."""
        rng, half = np.random.default_rng(3), self.dimensions // 2
        rotation, _ = np.linalg.qr(rng.normal(size=(self.dimensions, self.dimensions)))
        codes = [rng.normal(size=(self.codewords, n)) for n in (half, self.dimensions - half)]
        codes = [c / np.linalg.norm(c, axis=1, keepdims=True) / math.sqrt(2) for c in codes]
        return (codes[0] @ rotation[:half]).astype(np.float32), (codes[1] @ rotation[half:]).astype(np.float32)

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filters that each unit vector passes: rows and filters, in order of both."""
        left, right = (units @ code[:, : units.shape[1]].T for code in self.codes)
        # only halves that some other half can complete
        row, one = np.nonzero(left >= self.height - right.max(axis=1, keepdims=True))
        found, other = np.nonzero(right[row] >= self.height - left[row, one][:, None])
        return row[found], one[found] * self.codewords + other


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    flat = pa.chunked_array(vectors) if isinstance(vectors, pa.Array) else vectors
    rows = np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks)]).astype(np.float64).reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers are out of range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_filters(vectors: DataFrame, filters: dict[int, CapFilters]) -> DataFrame:
    """``vectors`` with the sorted list of ``filters`` that each passes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                part, caps = batch.filter(pa.array(lengths == length)), filters[length]
                step = max(1, 4_000_000 // (caps.codewords * 8))
                for start in range(0, len(part), step):
                    rows = part.slice(start, step)
                    row, passed = caps.passed(unit_vectors(rows["embedding"], length).astype(np.float32))
                    first = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                    yield rows.append_column("filters", pa.ListArray.from_arrays(pa.array(first), pa.array(passed, pa.int64())))

    return vectors.mapInArrow(decode, T.StructType([*vectors.schema.fields, T.StructField("filters", T.ArrayType(T.LongType()))]))


class _Side:
    """Vectors of one block, and which of them pass each filter of a cell."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.ids, self.copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        self.units = unit_vectors(rows["embedding"], length)
        self.single = self.units.astype(np.float32)
        lists = rows["filters"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        self.first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        self.filters = lists.flatten().to_numpy()
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.first))

    def members(self, low: int, high: int) -> dict[int, np.ndarray]:
        """The rows that pass each filter from ``low`` to before ``high``."""
        inside = np.flatnonzero((self.filters >= low) & (self.filters < high))
        inside = inside[np.argsort(self.filters[inside], kind="stable")]
        passed, starts = np.unique(self.filters[inside], return_index=True)
        return dict(zip(passed.tolist(), np.split(self.row[inside], starts[1:])))

    def earlier(self, rows: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
        """The filters below ``before`` that rows pass, each with the place of its row."""
        sizes = self.first[rows + 1] - self.first[rows]
        place = np.repeat(np.arange(len(rows)), sizes)
        filters = self.filters[np.repeat(self.first[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        return place[filters < before], filters[filters < before]


def _new_links(one: _Side, other: _Side, rows: np.ndarray, columns: np.ndarray, found_in: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The similar pairs between rows of two sides that share no filter before ``found_in``."""
    products = one.single[rows] @ other.single[columns].T
    near = products >= cosine + SINGLE_ERROR
    a, b = np.nonzero((products >= cosine - SINGLE_ERROR) & ~near)
    near[a, b] = np.einsum("ij,ij->i", one.units[rows[a]], other.units[columns[b]]) >= cosine
    if one is other:
        near &= rows[:, None] < columns[None]
    used_a, used_b = near.any(axis=1), near.any(axis=0)
    if not used_a.any():
        return rows[:0], columns[:0]
    rows, columns, near = rows[used_a], columns[used_b], near[np.ix_(used_a, used_b)]
    (place_a, filters_a), (place_b, filters_b) = one.earlier(rows, found_in), other.earlier(columns, found_in)
    common = np.intersect1d(filters_a, filters_b)
    if len(common):
        shared = []
        for size, place, filters in ((len(rows), place_a, filters_a), (len(columns), place_b, filters_b)):
            at = np.minimum(np.searchsorted(common, filters), len(common) - 1)
            passes = np.zeros((size, len(common)), np.float32)
            passes[place[common[at] == filters], at[common[at] == filters]] = 1
            shared.append(passes)
        near &= shared[0] @ shared[1].T == 0
    a, b = np.nonzero(near)
    return rows[a], columns[b]


def _roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the least one that the links ``a``, ``b`` lead to."""
    label, before = np.arange(nodes), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, b, label[a])
        np.minimum.at(label, a, label[b])
    return label


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``,
    ``embedding``).

    Vectors are linked when their cosine is ``cosine`` (above 0) or more: of those pairs nearly all are found,
    and no others. ``n_links`` counts the other vectors linked with a vector, ``component_id`` is the least
    ``vec_id`` reachable over links, and the vector that bears it is ``kept``.

    Vectors that are null, zero, or hold a null or non-finite number are linked with nothing, nor are
    rows without ``vec_id``, whose component is null and which are kept. Vectors of different lengths are
    not compared. Rows that share a ``vec_id`` must be copies, and count as one.
    """
    spark = vectors.sparkSession
    shared_dir(spark)  # checkpoints need a folder
    known = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    # equal vectors are one from here on
    classes = known.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("length", F.size("embedding")).checkpoint()
    # one row for each length of vectors
    filters = {length: CapFilters.suited(length, n, cosine) for length, n in classes.groupBy("length").count().collect()}
    marked = _with_filters(classes, filters).checkpoint()

    # a cell is a run of filters of one first half, few enough for a block of vectors
    width = BLOCK_VECTORS // FILTER_VECTORS
    halves = F.create_map(*(F.lit(x) for length, f in filters.items() for x in (length, f.codewords))) if filters else F.create_map(F.lit(0), F.lit(1))
    codewords = F.element_at(halves, F.col("length")).cast("long")
    cell = F.array_distinct(F.transform("filters", lambda f: f - F.pmod(F.pmod(f, codewords), F.lit(width))))
    dealt = marked.withColumn("cell", F.explode(cell))
    blocks = dealt.groupBy("length", "cell").agg(F.count("*").alias("n")).where("n > 1").select("length", "cell", F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    dealt = dealt.join(blocks, ["length", "cell"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("length", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "vec_id", "copies", "embedding", "filters")

    def compare(rows: pa.Table) -> pa.Table:
        length, start, low, high = (rows[c][0].as_py() for c in ("length", "cell", "low", "high"))
        # a cell ends where the next first half begins
        end = min(start + width, (start // filters[length].codewords + 1) * filters[length].codewords)
        one = _Side(rows.filter(pa.array(rows["own"].to_numpy() == low)), length)
        other = one if low == high else _Side(rows.filter(pa.array(rows["own"].to_numpy() == high)), length)
        groups, partners = one.members(start, end), other.members(start, end)
        shift = 0 if one is other else len(one.ids)
        ids = one.ids if one is other else np.concatenate([one.ids, other.ids])
        linked, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for passed in groups.keys() & partners.keys():
            a, b = groups[passed], partners[passed]
            for i in range(0, len(a), TILE_VECTORS):
                for j in range(i if one is other else 0, len(b), TILE_VECTORS):
                    row, column = _new_links(one, other, a[i : i + TILE_VECTORS], b[j : j + TILE_VECTORS], passed, cosine)
                    if len(row):
                        np.add.at(linked, row, other.copies[column])
                        np.add.at(linked, column + shift, one.copies[row])
                        # earlier roots are links too
                        nodes = np.arange(len(ids))
                        roots = _roots(np.concatenate([row, nodes]), np.concatenate([column + shift, roots]), len(ids))
        found = np.flatnonzero(linked)
        return pa.table({"vec_id": ids[found], "links": linked[found], "root": ids[roots[found]]})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    links = dealt.groupBy("length", "cell", "low", "high").applyInArrow(compare, f"vec_id {kind}, links long, root {kind}").checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))).withColumnRenamed("node", "vec_id")
    found = classes.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    told = known.join(found, "embedding").drop("embedding")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(told, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
