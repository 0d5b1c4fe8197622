"""Vectorised spectral kernels for the two heavy jobs.

At full resolution a spectrum has 23,400 samples, so the relational long form
(one row per sample) costs 23,400 rows per galaxy or grid node. The grid build
and the exact route therefore run these NumPy kernels inside Arrow-batched
tasks: Spark partitions the nodes or galaxies, and each task builds its spectra
in chunks of a few hundred rows and reduces them to band fluxes at once.

The curve libraries the kernels need (templates, dust curves and filters on the
common grid) are a bounded input, `n_curves x 23,400` doubles, shipped to the
executors once as a broadcast variable after a size check.

Grid nodes share their redshifts, so their spectra are dense rows of a matrix product. Galaxies don't; the
exact route builds and shifts only the samples of each that a filter sees.

The formulas are the relational operators' (`resample`, `blend_templates`,
`apply_dust`, `redshift_spectra`, `band_mean`, `add_emission_lines`); tests hold
the kernels equal to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from galphot.constants import (
    C_ANGSTROM_S, COMMON_GRID, DUST_EBV_UNIT, GRID_N, GRID_START, GRID_STEP, LINE_WINDOW_SIGMAS, WavelengthGrid,
)

LAMBDA = COMMON_GRID.wavelengths
# Largest curve library shipped to executors (bytes).
MAX_LIBRARY_BYTES = 512 * 1024 * 1024


@dataclass
class CurveArrays:
    """Curve libraries on one wavelength grid (dense, float64)."""

    templates: np.ndarray  # [n_templates, grid.n]
    dust: np.ndarray  # [n_dust, grid.n]; row 0 is the baseline curve
    filters: dict[str, np.ndarray] = field(default_factory=dict)  # band -> [grid.n]
    grid: WavelengthGrid = COMMON_GRID

    def nbytes(self) -> int:
        return self.templates.nbytes + self.dust.nbytes + sum(v.nbytes for v in self.filters.values())


@dataclass
class BandWeights:
    """Mean-flux weights of one filter: f_nu = sum(spectrum[idx] * coef)."""

    idx: np.ndarray  # grid indices where the filter is not 0
    coef: np.ndarray  # w_i T_i lambda_i / (c * integral T/lambda)
    norm_inv: float  # integral of T/lambda; 0 for a filter off the grid


def band_weights(trans: np.ndarray, grid: WavelengthGrid = COMMON_GRID) -> BandWeights:
    idx = np.nonzero(trans)[0]
    w, lam = grid.weights[idx] * trans[idx], grid.wavelengths[idx]
    norm_inv = float(np.sum(w / lam))
    coef = w * lam / (C_ANGSTROM_S * norm_inv) if norm_inv != 0 else np.zeros(len(idx))
    return BandWeights(idx, coef, norm_inv)


def blend(lib: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Curve at fractional library index x: k = clamp(floor(x), 0, n-2),
    t = x - k (not clamped, so indices past the ends extrapolate)."""
    n = lib.shape[0]
    if n == 1:
        return np.repeat(lib[:1], len(x), axis=0)
    k = np.clip(np.floor(np.nan_to_num(x, nan=0.0)), 0, n - 2).astype(np.int64)
    t = (x - k)[:, None]
    return (1.0 - t) * lib[k] + t * lib[k + 1]


def dust_factor(dust: np.ndarray, ext: np.ndarray, ebv: np.ndarray) -> np.ndarray:
    """(E_ext / E_0) ** (ebv / 0.2) per row and sample. Where both curves are 0
    the ratio is 1; where only E_0 is 0, or the ratio is negative, NaN."""
    out = np.empty((len(ext), dust.shape[1]))
    power = (ebv / DUST_EBV_UNIT)[:, None]
    whole = np.isin(ext, np.arange(len(dust)))
    with np.errstate(divide="ignore", invalid="ignore"):
        # Most galaxies have a library curve as it is; its logarithm is taken once, not for each of them.
        for k in np.unique(ext[whole]).astype(int):
            own = ext == k
            out[own] = np.exp(power[own] * np.log(dust_ratio(dust[k], dust[0])))
        out[~whole] = np.power(dust_ratio(blend(dust, ext[~whole]), dust[0]), power[~whole])
    out[ebv == 0] = 1.0
    return out


def dust_ratio(e: np.ndarray, e0: np.ndarray) -> np.ndarray:
    ratio = np.where(e0 != 0, e / np.where(e0 != 0, e0, 1.0), np.where(e == 0, 1.0, np.nan))
    return np.where(ratio < 0, np.nan, ratio)


def dusty_spectra(lib: CurveArrays, sed: np.ndarray, ext: np.ndarray | None, ebv: np.ndarray | None) -> np.ndarray:
    """S_d = S_sed * dust factor; NaN marks an undefined sample (only where the
    blended template is not 0)."""
    s = blend(lib.templates, sed)
    if ext is None:
        return s
    d = dust_factor(lib.dust, ext, ebv)
    return np.where(s == 0, 0.0, s * d)


def shift_gather(spec: np.ndarray, z: np.ndarray, idx: np.ndarray, grid: WavelengthGrid = COMMON_GRID) -> np.ndarray:
    """Redshifted spectra at grid samples idx: S_z(lambda_i) = S(lambda_i/(1+z))/(1+z),
    linear between grid samples, 0 outside the shifted grid."""
    opz = (1.0 + z)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        u = (grid.wavelengths[idx][None, :] / opz - grid.start) / grid.step
    valid = (u >= 0) & (u <= grid.n - 1)
    u0 = np.where(valid, u, 0.0)
    j = np.minimum(np.floor(u0).astype(np.int64), grid.n - 2)
    t = u0 - j
    a = np.take_along_axis(spec, j, axis=1)
    b = np.take_along_axis(spec, j + 1, axis=1)
    out = ((1.0 - t) * a + t * b) / opz
    return np.where(valid, out, 0.0)


def shift_kernel(bw: BandWeights, zs: np.ndarray) -> tuple[int, np.ndarray]:
    """Matrix K with <S_z>_T = S[:, j0:j0+len(K)] @ K[:, z] for every z in zs.

    Resampling a shifted spectrum and integrating it are both linear, so for a
    fixed z they fold into one weight per source sample.
    """
    if len(bw.idx) == 0:
        return 0, np.zeros((1, len(zs)))
    opz = 1.0 + zs
    u = (LAMBDA[bw.idx][None, :] / opz[:, None] - GRID_START) / GRID_STEP  # [nz, ni]
    valid = (u >= 0) & (u <= GRID_N - 1)
    u0 = np.where(valid, u, 0.0)
    j = np.minimum(np.floor(u0).astype(np.int64), GRID_N - 2)
    t = u0 - j
    c = np.where(valid, bw.coef[None, :] / opz[:, None], 0.0)
    j0 = int(j[valid].min()) if valid.any() else 0
    j1 = int(j[valid].max()) + 2 if valid.any() else 1
    nz = len(zs)
    zi = np.broadcast_to(np.arange(nz)[:, None], j.shape)
    rows = j - j0
    k = np.zeros((j1 - j0) * nz)
    np.add.at(k, (rows * nz + zi)[valid], (c * (1.0 - t))[valid])
    np.add.at(k, ((rows + 1) * nz + zi)[valid], (c * t)[valid])
    return j0, k.reshape(j1 - j0, nz)


# z values per block of a shift kernel: each block's matrix spans only the
# source samples its own redshifts need, not those of the whole z axis.
Z_BLOCK = 16
_KERNELS: dict[tuple, list] = {}
_MAX_CACHED_KERNELS = 512


def shift_kernel_blocks(trans: np.ndarray, zs: np.ndarray, block: int = Z_BLOCK) -> list[tuple[slice, int, np.ndarray]]:
    """`shift_kernel` over consecutive blocks of `zs`: [(z slice, j0, K)].

    Kept per Python worker (keyed by the filter curve and the z values), so
    tasks that reuse a worker do not rebuild them.
    """
    key = (hash(trans.tobytes()), hash(zs.tobytes()), block)
    hit = _KERNELS.get(key)
    if hit is not None:
        return hit
    bw = band_weights(trans)
    out = []
    for z0 in range(0, len(zs), block):
        zb = zs[z0:z0 + block]
        j0, k = shift_kernel(bw, zb)
        out.append((slice(z0, z0 + len(zb)), j0, k))
    if len(_KERNELS) >= _MAX_CACHED_KERNELS:
        _KERNELS.clear()
    _KERNELS[key] = out
    return out


def apply_shift(s: np.ndarray, blocks: list[tuple[slice, int, np.ndarray]], n_z: int) -> np.ndarray:
    """<S_z>_T for every row of `s` and every z: [rows, n_z]."""
    out = np.empty((s.shape[0], n_z))
    for zsl, j0, k in blocks:
        out[:, zsl] = s[:, j0:j0 + k.shape[0]] @ k
    return out


def grid_node_fluxes(lib: CurveArrays, ref: str, bands: list[str], sed: np.ndarray, ext: np.ndarray,
                     ebv: np.ndarray, zs: np.ndarray, anchor: float, chunk: int = 128) -> np.ndarray:
    """Reference-galaxy flux at grid nodes: anchor * <S_z>_T / <S_d>_R.

    Rows are (sed, ext, ebv) combinations, columns every z of the axis; returns
    [n_bands, n_rows, n_z] with NaN where the flux is undefined (filter off the
    grid, <S_d>_R <= 0, <S_z>_R <= 0, or an undefined sample in S_d).
    """
    zs = np.ascontiguousarray(zs, dtype=np.float64)
    n_z = len(zs)
    ref_w = band_weights(lib.filters[ref])
    ref_k = shift_kernel_blocks(lib.filters[ref], zs)
    kernels = []
    for b in bands:
        curve = lib.filters.get(b)  # None: the filter's file was rejected, so its fluxes are undefined
        bw = None if curve is None else band_weights(curve)
        kernels.append((bw, shift_kernel_blocks(curve, zs) if bw is not None and bw.norm_inv != 0 else None))
    out = np.empty((len(bands), len(sed), n_z))
    for s0 in range(0, len(sed), chunk):
        sl = slice(s0, s0 + chunk)
        s_d = dusty_spectra(lib, sed[sl], ext[sl], ebv[sl])
        bad = np.isnan(s_d).any(axis=1)
        s_d = np.nan_to_num(s_d, nan=0.0, posinf=0.0, neginf=0.0)
        rest = s_d[:, ref_w.idx] @ ref_w.coef if len(ref_w.idx) else np.zeros(len(s_d))
        obs_ref = apply_shift(s_d, ref_k, n_z)
        ok = (~bad)[:, None] & (rest > 0)[:, None] & (obs_ref > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = anchor / rest
        for bi, (bw, blocks) in enumerate(kernels):
            if blocks is None:
                out[bi, sl, :] = np.nan
                continue
            f = apply_shift(s_d, blocks, n_z) * scale[:, None]
            out[bi, sl, :] = np.where(ok, f, np.nan)
    return out


# O'Donnell (1994) optical / Cardelli, Clayton & Mathis (1989) extinction law:
# A(lambda)/A(V) = a(x) + b(x)/R_V with x = 1e4/lambda in inverse microns.
# Optical polynomial coefficients in y = x - 1.82, lowest power first.
ODONNELL_A = (1.0, 0.104, -0.609, 0.701, 1.137, -1.718, -0.827, 1.647, -0.505)
ODONNELL_B = (0.0, 1.952, 2.908, -3.989, -7.985, 11.102, 5.491, -10.805, 3.347)
# Far-UV polynomial coefficients in y = x - 8, lowest power first.
FUV_A = (-1.073, -0.628, 0.137, -0.070)
FUV_B = (13.670, 4.257, -0.420, 0.374)


def mw_law(lam: np.ndarray, r_v: float) -> np.ndarray:
    """k(lambda) = R_V * (a + b / R_V), so that W = 10**(-0.4 * E(B-V) * k)."""
    x = 1e4 / lam
    a = np.empty_like(x)
    b = np.empty_like(x)
    ir = x < 1.1
    a[ir] = 0.574 * x[ir] ** 1.61
    b[ir] = -0.527 * x[ir] ** 1.61
    opt = (x >= 1.1) & (x < 3.3)
    y = x[opt] - 1.82
    a[opt] = np.polynomial.polynomial.polyval(y, ODONNELL_A)
    b[opt] = np.polynomial.polynomial.polyval(y, ODONNELL_B)
    uv = (x >= 3.3) & (x < 8.0)
    xu = x[uv]
    yu = np.maximum(xu - 5.9, 0.0)
    a[uv] = 1.752 - 0.316 * xu - 0.104 / ((xu - 4.67) ** 2 + 0.341) - 0.04473 * yu**2 - 0.009779 * yu**3
    b[uv] = -3.090 + 1.825 * xu + 1.206 / ((xu - 4.62) ** 2 + 0.263) + 0.2130 * yu**2 + 0.1207 * yu**3
    fuv = x >= 8.0
    yf = x[fuv] - 8.0
    a[fuv] = np.polynomial.polynomial.polyval(yf, FUV_A)
    b[fuv] = np.polynomial.polynomial.polyval(yf, FUV_B)
    return r_v * a + b


@dataclass
class ExactTerms:
    """Per-galaxy spectral terms of the exact route (NaN = undefined)."""

    fnu_rest: np.ndarray  # <S_d>_R
    fnu_obs: np.ndarray  # <S_z>_R
    uv_obs: np.ndarray  # (1+z) * int S_d R lambda / int R lambda
    cont: np.ndarray  # [n, bands] <S_z>_T
    cont_mw: np.ndarray  # [n, bands] <S_z W>_T
    line: np.ndarray  # [n, bands] <L>_T
    line_mw: np.ndarray  # [n, bands] <L W>_T


# Fewer galaxies than these are quicker one by one than as a block.
SMALL_BLOCK = 5


class DustySpectra:
    """Galaxies' dusty spectra, `dusty_spectra` on demand: only the samples asked for are built.

    They are built in the same memory each time: getting new memory takes longer than the arithmetic.
    """

    def __init__(self, lib: CurveArrays):
        self.lib = lib
        self.numbers = np.arange(float(lib.grid.n))
        self.lines = np.empty(lib.grid.n, np.complex128)
        self.slope, self._blend, self._dimmed = np.empty((3, lib.grid.n))
        self.u, self.at, self.line = np.empty(lib.grid.n), np.empty(lib.grid.n, np.int64), np.empty(lib.grid.n, np.complex128)
        self._steps = np.diff(lib.templates, axis=0)
        self._ratios: dict[int, np.ndarray] = {}
        self._logs: dict[int, np.ndarray] = {}
        self._gaps: dict[int, np.ndarray] = {}

    def ratio(self, k: int) -> np.ndarray:
        if k not in self._ratios:
            self._ratios[k] = dust_ratio(self.lib.dust[k], self.lib.dust[0])
        return self._ratios[k]

    def log_ratio(self, k: int) -> np.ndarray:
        if k not in self._logs:
            self._logs[k] = np.log(self.ratio(k))
        return self._logs[k]

    def gaps(self, k: int) -> np.ndarray:
        """Samples where dust curve k has no ratio to the baseline."""
        if k not in self._gaps:
            self._gaps[k] = np.nonzero(np.isnan(self.ratio(k)))[0]
        return self._gaps[k]

    def template(self, sed: float, at) -> np.ndarray:
        lib = self.lib.templates
        if len(lib) == 1:
            return lib[0, at]
        k = int(min(max(np.floor(sed), 0), len(lib) - 2))
        t = sed - k
        if t == 0 or t == 1:
            return lib[k + int(t), at]
        step = self._steps[k, at]
        s = np.multiply(step, t, out=self._blend[:len(step)])
        s += lib[k, at]
        return s

    def undefined(self, sed: float, ext: float, ebv: float) -> bool:
        """Whether a sample of the spectrum is undefined where the template is not 0."""
        if np.isnan(sed) and len(self.lib.templates) > 1:
            return True
        if ebv == 0:
            return False
        n = len(self.lib.dust)
        if np.isnan(ebv) or (np.isnan(ext) and n > 1):
            return bool(np.any(self.template(sed, slice(None))))
        if n == 1:
            gaps = self.gaps(0)
        elif 0 <= ext < n and ext == int(ext):
            gaps = self.gaps(int(ext))
        else:
            k = int(min(max(np.floor(ext), 0), n - 2))
            if 0 <= ext - k <= 1 and not len(self.gaps(k)) and not len(self.gaps(k + 1)):
                return False
            gaps = np.nonzero(np.isnan(dust_ratio(blend(self.lib.dust, np.array([ext]))[0], self.lib.dust[0])))[0]
        return bool(len(gaps) and np.any(self.template(sed, gaps)))

    def samples(self, sed: float, ext: float, ebv: float, at: slice) -> np.ndarray:
        """A defined spectrum's samples `at`."""
        s = self.template(sed, at)
        if ebv == 0:
            return s
        power, n = ebv / DUST_EBV_UNIT, len(self.lib.dust)
        if n == 1 or (0 <= ext < n and ext == int(ext)):
            d = np.multiply(self.log_ratio(0 if n == 1 else int(ext))[at], power, out=self._dimmed[:len(s)])
            np.exp(d, out=d)
        else:
            k = int(min(max(np.floor(ext), 0), n - 2))
            t = ext - k
            d = dust_ratio((1.0 - t) * self.lib.dust[k, at] + t * self.lib.dust[k + 1, at], self.lib.dust[0, at]) ** power
        d *= s
        # Where the template is 0, so is the spectrum, whatever the dust.
        return d if power > 0 and not np.isnan(d @ d) else np.nan_to_num(np.where(s == 0, 0.0, d), nan=0.0)

    def whole(self, ext: np.ndarray) -> np.ndarray:
        """The dust curve of each galaxy that has one of the library as it is, else -1."""
        n = len(self.lib.dust)
        if n == 1:
            return np.zeros(len(ext), np.int64)
        k = np.where((ext >= 0) & (ext < n), ext, -1.0).astype(np.int64)
        return np.where(k == ext, k, -1)

    def defined(self, sed: np.ndarray, ext: np.ndarray, ebv: np.ndarray) -> np.ndarray:
        """Which galaxies' spectra are defined wherever the template is not 0."""
        curve = self.whole(ext)
        complete = np.array([not len(self.gaps(k)) for k in range(len(self.lib.dust))])
        out = (curve >= 0) & complete[curve] & np.isfinite(sed) & np.isfinite(ebv)
        for r in np.nonzero(~out)[0]:
            out[r] = not self.undefined(sed[r], ext[r], ebv[r])
        return out

    def block(self, sed: np.ndarray, ext: np.ndarray, ebv: np.ndarray, at: slice) -> np.ndarray:
        """`samples` of several galaxies, as rows."""
        if len(sed) < SMALL_BLOCK:
            return np.stack([self.samples(*galaxy, at).copy() for galaxy in zip(sed, ext, ebv)])
        lib = self.lib.templates
        if len(lib) == 1:
            s = np.repeat(lib[:1, at], len(sed), axis=0)
        else:
            k = np.clip(np.floor(sed), 0, len(lib) - 2).astype(np.int64)
            s = self._steps[k, at]
            s *= (sed - k)[:, None]
            s += lib[k, at]
        curve = self.whole(ext)
        for c in np.unique(curve[curve >= 0]):
            self.log_ratio(c)
        d = np.stack([self._logs[max(c, 0)][at] if c >= 0 else s[i] for i, c in enumerate(curve)])
        d *= (ebv / DUST_EBV_UNIT)[:, None]
        np.exp(d, out=d)
        d *= s
        for i in np.nonzero((curve < 0) | (ebv == 0) | ~np.isfinite(d.sum(axis=1)))[0]:
            d[i] = self.samples(sed[i], ext[i], ebv[i], at)
        return d


def shifted_block(spectra: DustySpectra, sed: np.ndarray, ext: np.ndarray, ebv: np.ndarray, z: np.ndarray, wavelengths: np.ndarray) -> np.ndarray:
    """`shifted` for several galaxies, as rows. The nearer their redshifts, the fewer samples are built."""
    if len(sed) < SMALL_BLOCK or not len(wavelengths):
        out = np.empty((len(sed), len(wavelengths)))
        for i, galaxy in enumerate(zip(sed, ext, ebv)):
            shifted(spectra, galaxy, z[i], wavelengths, out[i])
        return out
    grid, opz = spectra.lib.grid, (1.0 + z)[:, None]
    u = wavelengths * (1.0 / (opz * grid.step))
    u -= grid.start / grid.step
    low = min(max(int(u[:, 0].min()), 0), grid.n - 2)
    s = spectra.block(sed, ext, ebv, slice(low, min(max(int(u[:, -1].max()), low) + 2, grid.n)))
    u -= low
    at = np.clip(u.astype(np.int64), 0, s.shape[1] - 2)
    u -= at
    at += np.arange(len(s))[:, None] * s.shape[1]
    flat = s.reshape(-1)
    out = flat.take(at)
    at += 1
    u *= flat.take(at) - out
    out += u
    if wavelengths[0] < grid.start * opz.max() or wavelengths[-1] > grid.wavelengths[-1] * opz.min():
        out[(wavelengths < grid.start * opz) | (wavelengths > (grid.start + (grid.n - 1) * grid.step) * opz)] = 0.0
    return out


def shifted(spectra: DustySpectra, galaxy: tuple[float, float, float], z: float, wavelengths: np.ndarray, out: np.ndarray) -> None:
    """One galaxy's spectrum at redshift z times 1 + z, at rising `wavelengths` of the grid, as `shift_gather` has it."""
    grid, opz = spectra.lib.grid, 1.0 + z
    first = wavelengths.searchsorted(grid.start * opz)
    last = wavelengths.searchsorted((grid.start + (grid.n - 1) * grid.step) * opz, side="right")
    out[:first] = out[last:] = 0.0
    if first == last:
        return
    seen, out = wavelengths[first:last], out[first:last]
    scale, start = 1.0 / (opz * grid.step), grid.start / grid.step
    low = min(max(int(seen[0] * scale - start), 0), grid.n - 2)
    s = spectra.samples(*galaxy, slice(low, min(max(int(seen[-1] * scale - start), low) + 2, grid.n)))
    # The straight line after each sample, as its value at sample `low` and its slope; both are fetched at once.
    n = len(s) - 1
    lines, slope = spectra.lines[:n], np.subtract(s[1:], s[:-1], out=spectra.slope[:n])
    lines.imag = slope
    slope *= spectra.numbers[:n]
    np.subtract(s[:-1], slope, out=lines.real)
    u, at, line = spectra.u[:len(seen)], spectra.at[:len(seen)], spectra.line[:len(seen)]
    np.multiply(seen, scale, out=u)
    u -= start + low
    np.copyto(at, u, casting="unsafe")
    lines.take(at, mode="clip", out=line)
    np.multiply(u, line.imag, out=out)
    out += line.real


class Exponentials:
    """exp(factor * logs) for many factors.

    In the factor this is so smooth that a polynomial through a few nodes gives it to rounding, for every
    sample at once: a small matrix product takes the place of most exponentials. Where the exponents'
    range asks for more than `MOST` nodes, or there are few factors, they are computed one by one.
    """

    MOST = 20

    def __init__(self, logs: np.ndarray, factors: np.ndarray):
        self.logs, self.nodes = logs, None
        low, high = (factors.min(), factors.max()) if len(factors) else (0.0, 0.0)
        half = (high - low) / 2 * np.abs(logs).max(initial=0.0)
        # The error at n Chebyshev nodes, relative to the smallest value.
        sizes = np.arange(1, self.MOST + 1)
        error = 2 * np.exp(2 * half) * np.cumprod(half / 2 / sizes)
        enough = np.nonzero(error < 1e-16)[0]
        if len(enough) and sizes[enough[0]] < len(factors):
            n = int(sizes[enough[0]])
            angle = (np.arange(n) + 0.5) * np.pi / n
            self.at = (low + high) / 2 + (high - low) / 2 * np.cos(angle)
            self.weights = np.sin(angle) * (-1.0) ** np.arange(n)
            self.nodes = np.exp(np.multiply.outer(self.at, logs))

    def rows(self, factors: np.ndarray, out: np.ndarray) -> None:
        """One row for each factor, all among those given before."""
        if self.nodes is None:
            np.exp(np.multiply.outer(factors, self.logs, out=out), out=out)
            return
        apart = factors[:, None] - self.at
        hit = apart == 0
        share = self.weights / np.where(hit, 1.0, apart)
        share = np.where(hit.any(axis=1)[:, None], hit, share)
        np.matmul(share / share.sum(axis=1)[:, None], self.nodes, out=out)


# Galaxies whose shifted spectra are integrated at a time.
EXACT_BLOCK = 16
# Emission lines whose samples are computed at a time.
LINE_BLOCK = 512


def exact_terms(lib: CurveArrays, ref: str, bands: list[str], sed, ext, ebv, z, mw_ebv,
                mu, sigma, lflux, r_v: float) -> ExactTerms:
    """Spectral integrals of each galaxy's own spectrum for the exact route.

    Only the samples that a filter sees are built, shifted (once for all bands) and dimmed. Those of the reference
    band are few, so a block of galaxies is taken at once, of like redshift; those of all bands galaxy by galaxy,
    so that a spectrum stays in the processor's cache.
    """
    n, nb, grid = len(sed), len(bands), lib.grid
    res = ExactTerms(np.full(n, np.nan), np.full(n, np.nan), np.full(n, np.nan),
                     np.full((n, nb), np.nan), np.full((n, nb), np.nan),
                     np.zeros((n, nb)), np.zeros((n, nb)))
    ref_w = band_weights(lib.filters[ref], grid)
    seen = slice(int(ref_w.idx[0]), int(ref_w.idx[-1]) + 1) if len(ref_w.idx) else slice(0, 0)
    ref_coef = np.zeros(grid.n)
    ref_coef[ref_w.idx] = ref_w.coef
    ref_coef = ref_coef[seen]
    ref_lin = (grid.weights * lib.filters[ref] * grid.wavelengths)[seen]
    ref_lin_sum = float(ref_lin.sum())
    none = np.zeros(grid.n)  # a rejected filter lets nothing through
    bws = [band_weights(lib.filters.get(b, none), grid) for b in bands]
    on_grid = [b for b, bw in enumerate(bws) if bw.norm_inv != 0]
    union = np.unique(np.concatenate([bws[b].idx for b in on_grid])) if on_grid else np.zeros(0, np.int64)
    # Each band's weights lie between its first and last sample in the union, 0 where it sees nothing.
    spans = []
    weights = np.zeros((grid.n, nb))
    for b in on_grid:
        at = np.searchsorted(union, bws[b].idx)
        coef = np.zeros(at[-1] + 1 - at[0])
        coef[at - at[0]] = bws[b].coef
        spans.append((b, slice(int(at[0]), int(at[-1]) + 1), coef))
        weights[bws[b].idx, b] = bws[b].coef
    dimming = (-0.4 * np.log(10.0)) * mw_law(grid.wavelengths, r_v)
    dimming_union, seen_waves, union_waves = dimming[union], grid.wavelengths[seen], grid.wavelengths[union]
    mw = np.nan_to_num(mw_ebv, nan=0.0)
    spectra = DustySpectra(lib)
    # Among the bands, the reference band needs no shift of its own.
    ref_band = next((b for b in on_grid if bands[b] == ref), None)
    ref_weights = np.stack([ref_coef, ref_lin], axis=1)
    plain, dimmed = np.empty((EXACT_BLOCK, len(union))), np.empty((EXACT_BLOCK, len(union)))
    dim = Exponentials(dimming_union, mw)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        good = np.nonzero(np.isfinite(z) & (1.0 + z > 0))[0]
        good = good[spectra.defined(sed[good], ext[good], ebv[good])]
        good = good[np.argsort(z[good], kind="stable")]
        for r0 in range(0, len(good), EXACT_BLOCK):
            rows = good[r0:r0 + EXACT_BLOCK]
            galaxies = sed[rows], ext[rows], ebv[rows]
            rest = spectra.block(*galaxies, seen) @ ref_weights
            res.fnu_rest[rows] = rest[:, 0]
            if ref_lin_sum > 0:
                res.uv_obs[rows] = (1.0 + z[rows]) * rest[:, 1] / ref_lin_sum
            if ref_band is None:
                res.fnu_obs[rows] = shifted_block(spectra, *galaxies, z[rows], seen_waves) @ ref_coef / (1.0 + z[rows])
            if not on_grid:
                continue
            dusty = bool(np.any(mw[rows]))
            for i, galaxy in enumerate(zip(*galaxies)):
                shifted(spectra, galaxy, z[rows[i]], union_waves, plain[i])
            if dusty:
                faded = dimmed[:len(rows)]
                dim.rows(mw[rows], out=faded)
                faded *= plain[:len(rows)]
            opz = 1.0 + z[rows]
            for b, span, coef in spans:
                res.cont[rows, b] = plain[:len(rows), span] @ coef / opz
                res.cont_mw[rows, b] = dimmed[:len(rows), span] @ coef / opz if dusty else res.cont[rows, b]
        if ref_band is not None:
            res.fnu_obs = res.cont[:, ref_band].copy()
        if on_grid:
            _add_lines(res, grid, weights, dimming, mw, mu, sigma, lflux)
    off = [b for b in range(nb) if b not in on_grid]
    res.line[:, off] = res.line_mw[:, off] = np.nan
    return res


def _add_lines(res: ExactTerms, grid: WavelengthGrid, weights: np.ndarray, dimming: np.ndarray, mw, mu, sigma, flux) -> None:
    """Add every emission line's band fluxes to `res`. A line is a Gaussian evaluated at the grid samples within
    8 sigma of its centre (point-sampled, not binned), seen through `weights` [sample, band]."""
    row, slot = np.nonzero(np.isfinite(mu) & np.isfinite(sigma) & np.isfinite(flux) & (sigma > 0))
    centre, width = mu[row, slot], sigma[row, slot]
    height = flux[row, slot] / (width * np.sqrt(2 * np.pi))
    reach = LINE_WINDOW_SIGMAS * width
    first = np.clip(np.ceil((centre - reach - grid.start) / grid.step), 0, grid.n).astype(np.int64)
    end = np.clip(np.floor((centre + reach - grid.start) / grid.step) + 1, first, grid.n).astype(np.int64)
    reached = np.nonzero(first < end)[0]
    for k in range(0, len(reached), LINE_BLOCK):
        part = reached[k:k + LINE_BLOCK]
        count = end[part] - first[part]
        stop = np.cumsum(count)
        at = np.arange(stop[-1]) + np.repeat(first[part] - stop + count, count)
        x = grid.wavelengths[at] - np.repeat(centre[part], count)
        x *= x
        x *= np.repeat(-0.5 / width[part] ** 2, count)
        line = np.empty((2, len(x)))
        np.exp(x, out=line[0])
        x += np.repeat(mw[row[part]], count) * dimming[at]
        np.exp(x, out=line[1])
        seen = np.empty((len(part), 2, weights.shape[1]))
        for out, i, j, m in zip(seen, first[part].tolist(), stop.tolist(), count.tolist()):
            np.matmul(line[:, j - m:j], weights[i:i + m], out=out)
        seen *= height[part, None, None]
        np.add.at(res.line, row[part], seen[:, 0])
        np.add.at(res.line_mw, row[part], seen[:, 1])
