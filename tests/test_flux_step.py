"""The flux step rebuilt in NumPy for some galaxies, and the jobs built on it."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from galphot import queries
from galphot.operators.fluxes import with_igm
from galphot.operators.grid import multilinear

BANDS = {"cam_u": "cam_u", "nir_j": "nir_j", "ref_r01_abs": "ref_r01", "cam_g_abs": "cam_g"}


def interpolate(nodes: dict, axes: list[np.ndarray], point: list[float]) -> float:
    """Straight lines along one axis after the other, also outside the grid."""
    places = []
    for axis, x in zip(axes, point):
        k = min(max(int((axis <= x).sum()) - 1, 0), len(axis) - 2)
        places.append(((k, (axis[k + 1] - x) / (axis[k + 1] - axis[k])), (k + 1, (x - axis[k]) / (axis[k + 1] - axis[k]))))
    return sum(np.prod([w for _, w in corner]) * nodes[tuple(i for i, _ in corner)] for corner in itertools.product(*places))


@pytest.fixture(scope="module")
def enriched(spark, sf0001):
    return queries.add_fluxes(spark, sf0001).toPandas().set_index("gal_id").sort_index()


def test_one_lookup_serves_all_grids():
    rng, shape = np.random.default_rng(4), (3, 1, 4, 5)
    axes, grids = [np.sort(rng.random(n)) for n in shape], rng.random((60, 2))
    grids[7, 1] = np.nan
    coords = [rng.uniform(-0.5, 1.5, 3000) for _ in shape]
    coords[0][5] = np.nan
    found = multilinear(grids, axes, coords)
    assert found.shape == (2, 3000) and np.isnan(found[:, 5]).all()
    # An axis of one node has the same value everywhere.
    wide = [a if len(a) > 1 else np.array([0.0, 1.0]) for a in axes]
    for k in range(0, 3000, 211):
        for g in range(2):
            nodes = grids[:, g].reshape(shape).repeat(2, axis=1)
            want = interpolate({i: nodes[i] for i in np.ndindex(nodes.shape)}, wide, [c[k] for c in coords])
            np.testing.assert_allclose(found[g, k], want, rtol=1e-9, atol=1e-12)


def test_intergalactic_factors_of_all_bands_are_one_column(spark, sf0001):
    igm = queries.context(spark, sf0001).setup().igm
    rows = with_igm(spark.createDataFrame([(0.5,), (99.0,), (None,)], "z double"), F.col("z"), igm)
    assert rows.columns == ["z", "_igm"]
    found = {r.z: r["_igm"] for r in rows.collect()}
    assert len(found[0.5]) == len(found[99.0]) == len(igm.bands)
    assert found[None] is None or set(found[None]) == {None}
