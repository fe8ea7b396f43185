"""Groups of similar vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rollcall.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, links string, length string"


def turned(rng, base, cosines):
    """Unit vectors with given cosines to ``base``."""
    other = rng.normal(size=(len(cosines), len(base)))
    other -= np.outer(other @ base, base)
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return cosines[:, None] * base + np.sqrt(1 - cosines**2)[:, None] * other


def all_pairs(vectors, cosine):
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    near = units @ units.T >= cosine
    label = np.arange(len(units))
    while (label != (label := np.where(near, label, len(units)).min(axis=1))).any():
        pass
    return near.sum(axis=1) - 1, label


@pytest.mark.parametrize("block, tile", [(near_vectors.BLOCK_VECTORS, near_vectors.TILE_VECTORS), (200, 16)])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, block, tile):
    """Also when a group is dealt to several blocks and compared in tiles."""
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", tile)
    rng, vectors = np.random.default_rng(6), []
    for size in (1, 2, 3, 40, 300):
        base = rng.normal(size=64)
        vectors += [*turned(rng, base / np.linalg.norm(base), np.linspace(0.97, 0.999, size)) * rng.uniform(1e-20, 1e20)]
    vectors += [vectors[5]] * 50 + [*rng.normal(size=(600, 64))]
    links, label = all_pairs(vectors, 0.9)
    rows = [(i, v.tolist(), "own", "own") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0]]
    rows += [(10_000 + i, v, "own", "own") for i, v in enumerate(odd)] + [(None, vectors[5].tolist(), None, None), rows[3]]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.vec_id: r for r in found}
    assert [by_id[i].n_links for i in range(len(vectors))] == links.tolist()
    assert [by_id[i].component_id for i in range(len(vectors))] == label.tolist()
    assert all(by_id[10_000 + i][1:] == (0, 10_000 + i, True) for i in range(len(odd)))
    assert by_id[None][1:] == (0, None, True)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_pairs_at_the_threshold_are_found(spark):
    """Also the least similar pairs that count, in vectors of several lengths; none below is linked."""
    rng, vectors = np.random.default_rng(7), []
    for length in (16, 64):
        for cosine in np.tile([0.899, 0.901], 150):
            base = rng.normal(size=length)
            base /= np.linalg.norm(base)
            vectors += [base, turned(rng, base, np.array([cosine]))[0]]
    rows = [(i, v.tolist(), None, None) for i, v in enumerate(vectors)]
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    for length in (16, 64):
        ids = [i for i, v in enumerate(vectors) if len(v) == length]
        links, _ = all_pairs([vectors[i] for i in ids], 0.9)
        got = np.array([found[i] for i in ids])
        assert (got <= links).all() and got.sum() >= 0.95 * links.sum()


def test_empty_table(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
