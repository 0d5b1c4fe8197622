"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galphot.constants import AB_ZERO_POINT, COMMON_GRID, GRID_N, GRID_STEP, WavelengthGrid

# White space at either end, Unicode spaces (such as U+00A0) included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values (NULL included) pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def ab_mag(flux: Column) -> Column:
    """AB magnitude of a flux density in double precision, NULL unless flux > 0."""
    f = flux.cast("double")
    return F.when(f > 0, -2.5 * F.log10(f) - AB_ZERO_POINT)


def grid_wavelength(i: Column, grid: WavelengthGrid = COMMON_GRID) -> Column:
    """Wavelength of common-grid sample i."""
    return F.lit(grid.start) + i.cast("double") * F.lit(grid.step)


def trapezoid_weight(i: Column) -> Column:
    """Trapezoid-rule weight of common-grid sample i (halved at both ends)."""
    return F.when((i == 0) | (i == GRID_N - 1), F.lit(0.5 * GRID_STEP)).otherwise(
        F.lit(GRID_STEP)
    )


def pow10(x: Column) -> Column:
    return F.pow(F.lit(10.0), x)
