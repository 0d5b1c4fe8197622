"""The exact route's kernel against plain sums over whole spectra, and how much it builds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from galphot import queries
from galphot.operators import exact
from galphot.operators import spectral as S


def whole_spectra(lib, bands, sed, ext, ebv, z, mw, line):
    """Rest and observed reference flux, and flux per band with Milky Way dust, from every sample."""
    s = S.dusty_spectra(lib, sed, ext, ebv)
    bad = np.isnan(s).any(axis=1) | ~np.isfinite(z) | (z <= -1)
    s, z = np.nan_to_num(s), np.where(bad, 0.0, z)
    every = np.arange(lib.grid.n)
    seen = S.shift_gather(s, z, every, lib.grid)
    dim = 10 ** (-0.4 * mw[:, None] * S.mw_law(lib.grid.wavelengths, 3.1))
    mu, sigma, flux = line
    x = (lib.grid.wavelengths - mu) / sigma
    gauss = np.where(np.abs(x) <= 8, flux * np.exp(-x * x / 2) / (sigma * np.sqrt(2 * np.pi)), 0.0)
    ref = S.band_weights(lib.filters["ref_r01"], lib.grid)
    out = [s[:, ref.idx] @ ref.coef, seen[:, ref.idx] @ ref.coef]
    for b in bands:
        w = S.band_weights(lib.filters[b], lib.grid)
        out += [(seen * dim)[:, w.idx] @ w.coef, (gauss * dim)[:, w.idx] @ w.coef]
    return np.where(bad, np.nan, np.array(out)), bad


def test_terms_equal_sums_over_whole_spectra(spark, sf0001):
    lib, rng, n = queries.context(spark, sf0001).library().value, np.random.default_rng(5), 300
    bands = ["cam_g", "nir_h", "uv_nuv"]
    sed = rng.choice([0, 1.5, 3.25, len(lib.templates) - 1, -0.5, len(lib.templates) + 1, np.nan], n)
    ext = rng.choice([0, 1, 1.5, len(lib.dust) - 1, len(lib.dust) + 0.5, np.nan], n)
    ebv = rng.choice([0, 0.1, 0.7, np.nan], n)
    z = rng.choice([0, 0.3, 1.7, 6.5, 30, -0.5, -1, np.nan], n)
    mw = rng.choice([0, 0.05, 0.4], n)
    line = 5007.0, 3.5, 2e-16
    got = S.exact_terms(lib, "ref_r01", bands, sed, ext, ebv, z, mw, *[np.full((n, 1), v) for v in line], 3.1)
    want, bad = whole_spectra(lib, bands, sed, ext, ebv, z, mw, line)
    assert 0 < bad.sum() < n
    np.testing.assert_allclose(got.fnu_rest, want[0], rtol=1e-11)
    np.testing.assert_allclose(got.fnu_obs, want[1], rtol=1e-11, atol=1e-300)
    for i in range(len(bands)):
        np.testing.assert_allclose(got.cont_mw[:, i], want[2 + 2 * i], rtol=1e-11, atol=1e-300)
        np.testing.assert_allclose(got.line_mw[~bad, i], want[3 + 2 * i][~bad], rtol=1e-11, atol=1e-300)


def test_only_samples_that_a_filter_sees_are_built(spark, sf0001, monkeypatch):
    lib, built, samples = queries.context(spark, sf0001).library().value, [], S.DustySpectra.samples

    def counted(self, *args):
        out = samples(self, *args)
        built.append(len(out))
        return out

    monkeypatch.setattr(S.DustySpectra, "samples", counted)
    one, none = np.ones(1), np.full((1, 1), np.nan)
    terms = S.exact_terms(lib, "ref_r01", ["cam_g"], one, one, 0.2 * one, one, 0 * one, none, none, none, 3.1)
    assert terms.cont[0, 0] > 0
    seen = len(S.band_weights(lib.filters["ref_r01"]).idx) * 1.5 + len(S.band_weights(lib.filters["cam_g"]).idx) / 2
    assert sum(built) == pytest.approx(seen, abs=10)


def test_a_spectrum_is_shifted_once_for_all_bands_and_the_reference(spark, sf0001, monkeypatch):
    lib, calls, shifted = queries.context(spark, sf0001).library().value, [], S.shifted
    monkeypatch.setattr(S, "shifted", lambda *args: calls.append(1) or shifted(*args))
    x, none = np.ones(3), np.full((3, 1), np.nan)
    both, apart = [S.exact_terms(lib, "ref_r01", bands, x, x, 0.2 * x, x, 0 * x, none, none, none, 3.1)
                   for bands in (["cam_g", "ref_r01", "nir_h"], ["cam_g"])]
    assert len(calls) == 3 + 2 * 3
    np.testing.assert_allclose(both.fnu_obs, apart.fnu_obs, rtol=1e-13)


def test_lists_with_nulls_and_of_any_length_become_rows():
    lists = pa.array([[1.0, 2.0], None, [], [3.0]], pa.list_(pa.float64()))
    np.testing.assert_array_equal(exact.padded(lists), [[1, 2], [np.nan] * 2, [np.nan] * 2, [3, np.nan]])
    np.testing.assert_array_equal(exact.padded(lists[1:3]), [[np.nan]] * 2)
    assert exact.as_lists(np.array([[1.0, 2.0], [3.0, 4.0]])).to_pylist() == [[1, 2], [3, 4]]


def test_lines_are_joined_without_a_second_merge_of_the_deliveries(spark, sf0001):
    ctx = queries.context(spark, sf0001)
    rows = exact.with_lines(ctx.clean(), ctx.inputs.emission_lines)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "healpix_id" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("n", [1, 3, 5, 20])
def test_galaxies_taken_together_keep_their_own_spectra(spark, sf0001, n):
    lib, none = queries.context(spark, sf0001).library().value, np.full((n, 1), np.nan)
    sed, ext, ebv, z = np.linspace(0.2, 9, n), np.arange(n) % 3 * 1.0, np.linspace(0.1, 0.5, n), np.linspace(2, 0, n)
    want, _ = whole_spectra(lib, [], sed, ext, ebv, z, np.zeros(n), (5007.0, 3.5, 0.0))
    got = S.exact_terms(lib, "ref_r01", [], sed, ext, ebv, z, np.zeros(n), none, none, none, 3.1)
    np.testing.assert_allclose([got.fnu_rest, got.fnu_obs], want, rtol=1e-11)


def test_the_reference_band_is_integrated_for_blocks_of_galaxies(spark, sf0001, monkeypatch):
    lib, rng, n, alone = queries.context(spark, sf0001).library().value, np.random.default_rng(6), 64, []
    sed, ext, ebv, z = rng.uniform(0, len(lib.templates) - 1, n), rng.integers(0, len(lib.dust), n) * 1.0, rng.uniform(0.01, 0.5, n), rng.uniform(0, 6, n)
    none = np.full((n, 1), np.nan)
    want, _ = whole_spectra(lib, [], sed, ext, ebv, z, np.zeros(n), (5007.0, 3.5, 0.0))
    samples, block, built = S.DustySpectra.samples, S.DustySpectra.block, []

    def counted(self, *args):
        out = block(self, *args)
        built.append(out.size)
        return out

    monkeypatch.setattr(S.DustySpectra, "samples", lambda self, *args: alone.append(args) or samples(self, *args))
    monkeypatch.setattr(S.DustySpectra, "block", counted)
    got = S.exact_terms(lib, "ref_r01", [], sed, ext, ebv, z, np.zeros(n), none, none, none, 3.1)
    assert not alone
    # At rest, and what the filter sees once shifted: no more than at rest for all.
    assert sum(built) < 2 * n * len(S.band_weights(lib.filters["ref_r01"]).idx)
    np.testing.assert_allclose(got.fnu_rest, want[0], rtol=1e-11)
    np.testing.assert_allclose(got.fnu_obs, want[1], rtol=1e-11, atol=1e-300)


@pytest.mark.parametrize(("low", "high", "by_nodes"), [(0.0, 0.3, True), (0.05, 0.05, True), (-0.2, 0.1, True), (0.0, 50.0, False)])
def test_exponentials_by_nodes_equal_those_computed_one_by_one(low, high, by_nodes):
    logs, factors, out = np.linspace(-9, 0, 500), np.linspace(low, high, 101), np.empty((101, 500))
    some = S.Exponentials(logs, factors)
    some.rows(factors, out)
    assert (some.nodes is not None) == by_nodes
    np.testing.assert_allclose(out, np.exp(np.outer(factors, logs)), rtol=1e-13)
