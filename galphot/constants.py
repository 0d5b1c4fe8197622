"""Physical constants and the fixed common wavelength grid.

Every spectrum, dust curve and filter is resampled onto the common grid
lambda_i = GRID_START + i * GRID_STEP, i = 0 .. GRID_N - 1 (600 to 23,999 Angstrom).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class WavelengthGrid:
    """Evenly spaced wavelengths (Angstrom) that curves are resampled onto and integrated over."""

    start: float
    step: float
    n: int

    @cached_property
    def wavelengths(self) -> np.ndarray:
        return self.start + self.step * np.arange(self.n, dtype=np.float64)

    @cached_property
    def weights(self) -> np.ndarray:
        """Trapezoid weights."""
        out = np.full(self.n, self.step)
        out[0] = out[-1] = 0.5 * self.step
        return out


# Common wavelength grid (Angstrom).
GRID_START = 600.0
GRID_STEP = 1.0
GRID_N = 23400
COMMON_GRID = WavelengthGrid(GRID_START, GRID_STEP, GRID_N)

# Speed of light in Angstrom per second and in km per second.
C_ANGSTROM_S = 2.99792458e18
C_KM_S = 299792.458

# AB zero point: m = -2.5 log10(f_nu) - 48.6, f_nu in erg s^-1 cm^-2 Hz^-1.
AB_ZERO_POINT = 48.6

# Flux grids are built for a reference galaxy whose absolute magnitude plus
# distance modulus is ANCHOR_MAG; the grid value at rest in the reference band
# is then 10**(-0.4 * (ANCHOR_MAG + 48.6)) = 10**-11.264.
ANCHOR_MAG = -20.44
ANCHOR_FLUX = 10.0 ** (-0.4 * (ANCHOR_MAG + AB_ZERO_POINT))

# Flat Lambda-CDM cosmology used for distances.
H0 = 70.0
OMEGA_M = 0.3

# Redshift at 10 parsec: H0 * 1e-5 Mpc / c.
Z_10PC = H0 * 1e-5 / C_KM_S

# Dust amounts are relative to E(B-V) = 0.2 in the template dust curves.
DUST_EBV_UNIT = 0.2

# Milky Way extinction: R_V of the O'Donnell (1994) law.
MW_R_V = 3.1

# Emission lines: velocity-width floor (km/s) and the half-width, in sigmas,
# of the window each Gaussian line is evaluated over.
LINE_SIGMA_FLOOR_KMS = 50.0
LINE_WINDOW_SIGMAS = 8.0

# Reference filter the spectra are normalised in.
REF_BAND = "ref_r01"

# Galaxy kinds.
KINDS = ("CENTRAL", "SATELLITE", "QSO", "HIGH_Z")
# Rest wavelength (Angstrom) that anchors the magnitude of the UV kinds.
UV_ANCHOR_WAVELENGTH = {"QSO": 1450.0, "HIGH_Z": 1500.0}

# Curve libraries in the curve-file table.
LIB_TEMPLATES = "galaxy_seds"
LIB_DUST = "galaxy_extincts"
LIB_FILTERS = "filters"

# Axes of the 4-D flux grid, in storage order (last axis fastest).
GRID_AXES = ("sed", "ext", "ebv", "z_obs")
