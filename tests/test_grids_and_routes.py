"""Independent checks of the grid, the lookups and the two flux routes.

These queries have no SQL statement of their result; they are held to
closed forms, brute-force NumPy versions and to each other.
"""

from __future__ import annotations

import numpy as np
import pytest

from galphot import queries
from galphot.operators import spectral as S
from galphot.constants import ANCHOR_FLUX, REF_BAND
from galphot.operators.axes import GridAxes
from galphot.operators.spectral import grid_node_fluxes


def test_blocked_shift_kernels_equal_one_dense_kernel():
    rng = np.random.default_rng(7)
    trans = np.zeros(S.GRID_N)
    trans[4000:5200] = np.hanning(1200)
    zs = np.linspace(0.0, 3.0, 97)
    spectra = rng.uniform(0.5, 2.0, size=(5, S.GRID_N))
    j0, k = S.shift_kernel(S.band_weights(trans), zs)
    dense = spectra[:, j0:j0 + k.shape[0]] @ k
    blocked = S.apply_shift(spectra, S.shift_kernel_blocks(trans, zs, block=10), len(zs))
    assert np.allclose(blocked, dense, rtol=1e-12, atol=0)


def test_shift_kernel_matches_explicit_redshift_and_integral():
    rng = np.random.default_rng(3)
    trans = np.zeros(S.GRID_N)
    trans[2000:2600] = 1.0
    bw = S.band_weights(trans)
    spectra = rng.uniform(0.5, 2.0, size=(3, S.GRID_N))
    zs = np.array([0.0, 0.37, 1.9])
    via_kernel = S.apply_shift(spectra, S.shift_kernel_blocks(trans, zs), len(zs))
    for zi, z in enumerate(zs):
        shifted = S.shift_gather(spectra, np.full(3, z), bw.idx)
        assert np.allclose(via_kernel[:, zi], shifted @ bw.coef, rtol=1e-12)


def test_grid_value_at_a_node_equals_the_exact_route(spark, sf0001):
    """A CENTRAL galaxy placed on a grid node, with no lines and no Milky Way
    dust, gets the same apparent flux (before IGM) from both routes."""
    ctx = queries.context(spark, sf0001)
    setup, lib = ctx.setup(), ctx.library().value
    band = "ref_r01" if "ref_r01" in setup.grid_config else sorted(setup.grid_config)[0]
    ax = setup.axes[setup.grid_config[band]]
    sed, ext, ebv, z = ax.sed[3], ax.ext[1], ax.ebv[5], ax.z_obs[7]
    node = S.grid_node_fluxes(lib, "ref_r01", [band], np.array([sed]), np.array([ext]), np.array([ebv]),
                              np.array([z]), 1.0)[0, 0, 0]
    terms = S.exact_terms(lib, "ref_r01", [band], np.array([sed]), np.array([ext]), np.array([ebv]),
                          np.array([z]), np.array([0.0]), np.full((1, 1), np.nan), np.full((1, 1), np.nan),
                          np.full((1, 1), np.nan), 3.1)
    # Exact CENTRAL flux for a unit anchor: <S_z>_T / <S_d>_R.
    assert node == pytest.approx(terms.cont[0, 0] / terms.fnu_rest[0], rel=1e-9)


def centre_error_by_slab(lib, bands: list[str], ax: GridAxes, i_sed: int, zs: np.ndarray,
                         ref: str = REF_BAND, anchor: float = ANCHOR_FLUX) -> dict[str, np.ndarray]:
    """Errors at the cell centres of one sed cell (all ext, ebv and z cells).

    The grid values at the cell's corner nodes and the exact flux at its centre
    points are computed with the grid kernel; the lookup at a centre is the
    multilinear interpolation there: the mean of its sed, ebv and z corners,
    and on the ext axis (whose centres are its nodes) weight 1 on the node and
    weight 0 on its cell neighbour, which still spreads NaN as a lookup does.
    Returns, per band, the error array (NaN = NULL).
    """
    sed = np.asarray(ax.sed, dtype=np.float64)
    ext = np.asarray(ax.ext, dtype=np.float64)
    ebv = np.asarray(ax.ebv, dtype=np.float64)
    n_ext, n_ebv, nb = len(ext), len(ebv), len(bands)
    zc = (zs[:-1] + zs[1:]) / 2.0
    # Corner nodes: 2 sed nodes x every ext x every ebv, at every z node.
    s_n = np.repeat(sed[i_sed:i_sed + 2], n_ext * n_ebv)
    e_n = np.tile(np.repeat(ext, n_ebv), 2)
    b_n = np.tile(ebv, 2 * n_ext)
    nodes = grid_node_fluxes(lib, ref, bands, s_n, e_n, b_n, zs, anchor).reshape(nb, 2, n_ext, n_ebv, len(zs))
    m = 0.5 * (nodes[:, 0] + nodes[:, 1])
    m = 0.5 * (m[:, :, :-1] + m[:, :, 1:])
    m = 0.5 * (m[..., :-1] + m[..., 1:])  # [nb, n_ext, n_ebv - 1, n_z - 1]
    if n_ext > 1:
        k = np.minimum(np.arange(n_ext), n_ext - 2)
        t = (np.arange(n_ext) == n_ext - 1).astype(np.float64)[None, :, None, None]
        look = (1.0 - t) * m[:, k] + t * m[:, k + 1]
    else:
        look = m
    # Exact flux at the centre points: sed midpoint x every ext x ebv midpoints.
    ebv_c = (ebv[:-1] + ebv[1:]) / 2.0
    s_c = np.full(n_ext * len(ebv_c), (sed[i_sed] + sed[i_sed + 1]) / 2.0)
    e_c = np.repeat(ext, len(ebv_c))
    b_c = np.tile(ebv_c, n_ext)
    exact = grid_node_fluxes(lib, ref, bands, s_c, e_c, b_c, zc, anchor).reshape(nb, n_ext, len(ebv_c), len(zc))
    with np.errstate(divide="ignore", invalid="ignore"):
        err = np.where((look > 0) & (exact > 0), np.abs(2.5 * np.log10(look / exact)), np.nan)
    return {b: err[bi].reshape(-1) for bi, b in enumerate(bands)}
