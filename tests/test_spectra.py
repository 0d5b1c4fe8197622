"""Relational spectrum operators against NumPy on the common grid."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from galphot import queries

GRID = 600.0 + np.arange(23_400, dtype=np.float64)


def resampled(raw, library):
    out = {}
    for key, g in raw[raw.library == library].groupby("curve_key"):
        g = g.sort_values("wavelength")
        w, v = g.wavelength.to_numpy(), g.value.to_numpy()
        out[int(key)] = np.where((GRID >= w[0]) & (GRID <= w[-1]), np.interp(GRID, w, v), 0.0)
    return np.array([out[k] for k in range(len(out))])


def blend(lib: np.ndarray, x: float) -> np.ndarray:
    k = int(min(max(np.floor(x), 0), lib.shape[0] - 2))
    t = x - k
    return (1 - t) * lib[k] + t * lib[k + 1]


def dense(pdf, value="value"):
    out = np.zeros(23_400)
    out[pdf.i.to_numpy()] = pdf[value].to_numpy(dtype=float)
    return out


def test_emission_line_spectra(spark, sf0001):
    widths = queries.line_widths(spark, sf0001).filter(F.col("sigma_a").isNotNull())
    ids = [r.gal_id for r in widths.select("gal_id").distinct().orderBy("gal_id").limit(6).collect()]
    lines = widths.filter(F.col("gal_id").isin(ids)).toPandas()
    got = queries.add_emission_lines(spark, sf0001).filter(F.col("gal_id").isin(ids)).toPandas()
    for gid in ids:
        mine = lines[lines.gal_id == gid]
        near = np.zeros(23_400, dtype=bool)
        want = np.zeros(23_400)
        for ln in mine.itertuples():
            win = np.abs(GRID - ln.mu) <= 8 * ln.sigma_a
            near |= win
            want += ln.line_flux * np.exp(-((GRID - ln.mu) ** 2) / (2 * ln.sigma_a**2)) / (ln.sigma_a * np.sqrt(2 * np.pi)) * win
        g = got[got.gal_id == gid]
        assert set(g.i) == set(np.nonzero(near)[0])
        assert np.allclose(g.value.to_numpy(dtype=float), want[g.i.to_numpy()], rtol=1e-10, atol=1e-30)


def test_line_samples_are_not_grouped(spark, sf0001):
    """Lines are grouped by galaxy below the step that spreads them over samples."""
    plan = queries.add_emission_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")
