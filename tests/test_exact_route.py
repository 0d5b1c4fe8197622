"""The exact route against a brute-force rebuild of a sample of galaxies:
template blend, dust, redshift by straight-line interpolation of the shifted
samples, Gaussian lines on the grid, Milky Way dust and the band mean."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_same
from galphot import queries
from galphot.operators import exact

GRID = 600.0 + np.arange(23_400, dtype=np.float64)
WEIGHT = np.ones(23_400)
WEIGHT[0] = WEIGHT[-1] = 0.5
C = 2.99792458e18


def resampled(raw, library):
    out = {}
    for key, g in raw[raw.library == library].groupby("curve_key"):
        g = g.sort_values("wavelength")
        w, v = g.wavelength.to_numpy(), g.value.to_numpy()
        out[key] = np.where((GRID >= w[0]) & (GRID <= w[-1]), np.interp(GRID, w, v), 0.0)
    return out


def blend(lib: np.ndarray, x: float) -> np.ndarray:
    k = int(min(max(np.floor(x), 0), lib.shape[0] - 2))
    t = x - k
    return (1 - t) * lib[k] + t * lib[k + 1]


def band_mean(spec: np.ndarray, trans: np.ndarray) -> float:
    norm = np.sum(WEIGHT * trans / GRID)
    return np.sum(WEIGHT * spec * trans * GRID) / (C * norm)


def extinction(lam: np.ndarray, r_v: float = 3.1) -> np.ndarray:
    """A(lambda) / E(B-V): Cardelli, Clayton & Mathis (1989), in the optical O'Donnell (1994)."""
    x = 1e4 / lam
    y = x - 1.82
    a_opt = 1 + 0.104 * y - 0.609 * y**2 + 0.701 * y**3 + 1.137 * y**4 - 1.718 * y**5 - 0.827 * y**6 + 1.647 * y**7 - 0.505 * y**8
    b_opt = 1.952 * y + 2.908 * y**2 - 3.989 * y**3 - 7.985 * y**4 + 11.102 * y**5 + 5.491 * y**6 - 10.805 * y**7 + 3.347 * y**8
    bump = np.where(x >= 5.9, x - 5.9, 0)
    a_uv = 1.752 - 0.316 * x - 0.104 / ((x - 4.67) ** 2 + 0.341) - 0.04473 * bump**2 - 0.009779 * bump**3
    b_uv = -3.090 + 1.825 * x + 1.206 / ((x - 4.62) ** 2 + 0.263) + 0.2130 * bump**2 + 0.1207 * bump**3
    v = x - 8
    a_far, b_far = -1.073 - 0.628 * v + 0.137 * v**2 - 0.070 * v**3, 13.670 + 4.257 * v - 0.420 * v**2 + 0.374 * v**3
    where = [x < 1.1, x < 3.3, x < 8]
    return r_v * np.select(where, [0.574 * x**1.61, a_opt, a_uv], a_far) + np.select(where, [-0.527 * x**1.61, b_opt, b_uv], b_far)


def distance_modulus(z: float) -> float:
    """Flat universe, H0 = 70 km/s/Mpc, matter density 0.3."""
    steps = np.linspace(0, z, 20_001)
    inverse = 1 / np.sqrt(0.3 * (1 + steps) ** 3 + 0.7)
    return 5 * np.log10((1 + z) * 299792.458 / 70 * np.trapezoid(inverse, steps) * 1e5)


def reference_terms(s_d: np.ndarray, ref: np.ndarray, g) -> dict[str, float]:
    """K-correction, apparent magnitude and norm of one galaxy, by its kind."""
    if g.kind in ("QSO", "HIGH_Z"):
        seen = (1 + g.z_obs) * np.sum(WEIGHT * s_d * ref * GRID) / np.sum(WEIGHT * ref * GRID)
        kcorr, unit = -2.5 * np.log10(1 + g.z_obs), C / {"QSO": 1450.0, "HIGH_Z": 1500.0}[g.kind] ** 2
    else:
        seen, unit = band_mean(shifted(s_d, g.z_obs), ref), 1.0
        kcorr = 2.5 * np.log10(band_mean(s_d, ref) / seen) if seen > 0 else np.nan
    app_mag = g.abs_mag + distance_modulus(g.z_true) + kcorr
    correct = unit * 10 ** (-0.4 * (app_mag + 48.6))
    return {"fnu_observed": seen, "kcorr": kcorr, "app_mag": app_mag, "fnu_correct": correct, "norm": correct / seen if seen > 0 else np.nan}


def same(got, want) -> bool:
    return (got is None or np.isnan(got)) if np.isnan(want) else got == pytest.approx(want, rel=2e-7, abs=1e-45)


def dusty(t_lib, d_lib, g) -> np.ndarray:
    s = blend(t_lib, g.sed_1)
    e = blend(d_lib, g.ext_1)
    e0 = d_lib[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(e0 != 0, e / np.where(e0 != 0, e0, 1), np.where(e == 0, 1.0, np.nan))
        ratio = np.where(ratio < 0, np.nan, ratio)
        return np.where(s == 0, 0.0, s * ratio ** (g.ebv_1 / 0.2))


def shifted(s_d: np.ndarray, z: float) -> np.ndarray:
    lam = GRID * (1 + z)
    inside = (GRID >= lam[0]) & (GRID <= lam[-1])
    return np.where(inside, np.interp(GRID, lam, s_d / (1 + z)), 0.0)


def test_preview_has_the_smallest_ids(spark, sf0001):
    rows, whole = queries.preview(spark, sf0001).toPandas(), queries.add_fluxes(spark, sf0001).toPandas()
    assert_same(rows, whole.sort_values("gal_id").head(20), rtol=1e-6, atol=0)
