"""Distances against a brute-force integral (composite Simpson rule on a fine
mesh, accurate to far below the tolerances used here)."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from galphot import queries
from galphot.operators.cosmology import comoving_distance

HUBBLE_DISTANCE = 299792.458 / 70.0


def comoving(z: float, steps: int = 20_000) -> float:
    if z == 0:
        return 0.0
    x = np.linspace(0.0, z, steps + 1)
    f = 1.0 / np.sqrt(0.3 * (1.0 + x) ** 3 + 0.7)
    h = z / steps
    return HUBBLE_DISTANCE * h / 3.0 * (f[0] + f[-1] + 4.0 * f[1:-1:2].sum() + 2.0 * f[2:-1:2].sum())


@pytest.fixture(scope="module")
def sample(spark, odd):
    return queries.luminosity_distance(spark, odd).toPandas()


def test_luminosity_distance_and_modulus(sample):
    assert len(sample) > 0
    for r in sample.itertuples():
        if r.z_true is None or np.isnan(r.z_true):
            continue
        d_l = (1.0 + r.z_true) * comoving(r.z_true)
        assert r.d_l_mpc == pytest.approx(d_l, rel=1e-9, abs=1e-9)
        if d_l > 0:
            assert r.dm == pytest.approx(5.0 * (np.log10(d_l * 1e6) - 1.0), abs=1e-9)
        else:
            assert r.dm is None or np.isnan(r.dm)


def test_redshift_at_distance_inverts_the_distance(spark, odd):
    rows = queries.redshift_at_distance(spark, odd).toPandas()
    assert len(rows) > 0
    for r in rows.itertuples():
        assert r.r_mpc > 0
        if r.z_from_r is None or np.isnan(r.z_from_r):
            assert r.r_mpc > comoving(20.0) * (1 - 1e-9)
            continue
        assert 0.0 <= r.z_from_r <= 20.0
        assert comoving(r.z_from_r) == pytest.approx(r.r_mpc, rel=1e-8)
        assert r.dz == pytest.approx(r.z_from_r - r.z_true, abs=1e-12)


def test_distance_check_flags_disagreeing_rows(spark, odd):
    rows = queries.catalog_distance_check(spark, odd).toPandas()
    assert len(rows) > 0
    for r in rows.itertuples():
        expected = comoving(r.z_true)
        assert r.expected_mpc == pytest.approx(expected, rel=1e-9, abs=1e-9)
        if expected != 0:
            rel = r.r_mpc / expected - 1.0
            assert r.rel_diff == pytest.approx(rel, abs=1e-8)
            assert bool(r.consistent) == (abs(rel) <= 1e-4)


def test_distances_at_any_redshift(spark):
    """Far beyond the catalogue, below 0 and close to -1."""
    zs = [50.0, 1000.0, 0.0, 1e-6, -0.5, -0.95, -0.999]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select(comoving_distance(F.col("z"))).collect()
    for z, (d,) in zip(zs, got):
        assert d == pytest.approx(comoving(z, 2_000_000), rel=1e-8, abs=1e-12), z
    other = spark.createDataFrame([(1.0,)], "z double").select(comoving_distance(F.col("z"), 100.0)).first()[0]
    assert other == pytest.approx(0.7 * comoving(1.0), rel=1e-9)
    assert spark.createDataFrame([(-1.5,), (None,)], "z double").select(comoving_distance(F.col("z")).alias("d")).filter("d IS NOT NULL").count() == 0


def test_a_distance_is_a_short_expression(spark, capsys):
    """Java doesn't compile the very long methods that a term for each node of the integral makes."""
    spark.range(3).select(comoving_distance(F.col("id") * 1.0)).explain()
    assert capsys.readouterr().out.lower().count("power(") < 10
