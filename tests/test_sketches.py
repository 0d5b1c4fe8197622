"""Approximate distinct counts against exact counts over all deliveries."""

from __future__ import annotations

import numpy as np

from compare import duckdb_result
from galphot import queries


def test_approx_distinct_per_pixel_within_five_percent(spark, sf001):
    got = queries.approx_distinct_per_pixel(spark, sf001).toPandas().set_index("healpix_id").sort_index()
    exact = duckdb_result(
        sf001,
        "SELECT healpix_id, count(*) AS n_rows, count(DISTINCT halo_id) AS halos, count(DISTINCT gal_id) AS gals "
        "FROM galaxy_catalog GROUP BY healpix_id",
    ).set_index("healpix_id").sort_index()
    assert list(got.index) == list(exact.index)
    assert (got.n_rows.to_numpy() == exact.n_rows.to_numpy()).all()
    for est, ref in ((got.approx_halos, exact.halos), (got.approx_galaxies, exact.gals)):
        assert np.all(np.abs(est.to_numpy() - ref.to_numpy()) <= 0.05 * ref.to_numpy())
