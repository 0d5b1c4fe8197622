"""Curves on the common wavelength grid, and integrals over it.

Curves are long tables keyed by any id columns. Resampling turns each pair of
neighbouring samples into a segment and emits the grid indices the segment
covers with `explode(sequence(...))`, so the work is proportional to the output
and all joins are on the integer grid index, never on a double wavelength.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galphot.constants import C_ANGSTROM_S, COMMON_GRID, LIB_FILTERS, LIB_TEMPLATES, WavelengthGrid
from galphot.functions.columns import grid_wavelength, trapezoid_weight


def resample(curves: DataFrame, keys: list[str], x: str = "wavelength", y: str = "value",
             keep_zeros: bool = False, grid: WavelengthGrid = COMMON_GRID) -> DataFrame:
    """Piecewise-linear resampling of every curve onto a wavelength grid.

    Through the samples (sorted by x), both end samples included, 0 outside
    [first, last]. Returns (*keys, i, wavelength, value), rows with value 0
    left out unless `keep_zeros`.
    """
    w = Window.partitionBy(*keys).orderBy(x)
    seg = curves.select(
        *keys,
        F.col(x).alias("_x0"), F.col(y).alias("_y0"),
        F.lead(x).over(w).alias("_x1"), F.lead(y).over(w).alias("_y1"),
    )
    # Grid indices with x0 <= lambda_i < x1; the last sample closes its curve.
    lo = F.ceil((F.col("_x0") - grid.start) / grid.step)
    hi = F.when(
        F.col("_x1").isNull(), F.floor((F.col("_x0") - grid.start) / grid.step)
    ).otherwise(F.ceil((F.col("_x1") - grid.start) / grid.step) - 1)
    lo = F.greatest(lo, F.lit(0)).cast("int")
    hi = F.least(hi, F.lit(grid.n - 1)).cast("int")
    seg = seg.withColumn("_lo", lo).withColumn("_hi", hi)
    # A last sample lying between grid points covers none.
    last_on_grid = F.col("_x1").isNotNull() | (
        grid_wavelength(F.col("_lo"), grid) == F.col("_x0")
    )
    seg = seg.filter((F.col("_lo") <= F.col("_hi")) & last_on_grid)
    pts = seg.select(*keys, "_x0", "_y0", "_x1", "_y1", F.explode(F.sequence("_lo", "_hi")).alias("i"))
    lam = grid_wavelength(F.col("i"), grid)
    frac = (lam - F.col("_x0")) / (F.col("_x1") - F.col("_x0"))
    value = F.when(F.col("_x1").isNull() | (lam == F.col("_x0")), F.col("_y0")).otherwise(
        F.col("_y0") + (F.col("_y1") - F.col("_y0")) * frac
    )
    out = pts.select(*keys, F.col("i").cast("int").alias("i"), lam.alias("wavelength"), value.alias("value"))
    return out if keep_zeros else out.filter(F.col("value") != 0)


def resample_curves(curves: DataFrame, grid: WavelengthGrid = COMMON_GRID) -> DataFrame:
    """Every curve of the validated curve table on a wavelength grid:
    (library, curve_key, i, wavelength, value), non-zero values only."""
    return resample(curves.select("library", "curve_key", "wavelength", "value"), ["library", "curve_key"], grid=grid)


def integrate(resampled: DataFrame, keys: list[str], all_keys: DataFrame | None = None) -> DataFrame:
    """Trapezoid integrals of value, value/lambda and value*lambda per curve.

    `all_keys` lists every curve so those wholly off the grid get 0.
    """
    wv = trapezoid_weight(F.col("i")) * F.col("value")
    lam = grid_wavelength(F.col("i"))
    sums = resampled.groupBy(*keys).agg(
        F.sum(wv).alias("integral"),
        F.sum(wv / lam).alias("integral_over_lambda"),
        F.sum(wv * lam).alias("integral_times_lambda"),
    )
    if all_keys is None:
        return sums
    return all_keys.select(*keys).distinct().join(sums, keys, "left").select(
        *keys,
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("integral", "integral_over_lambda", "integral_times_lambda")],
    )


def integrate_curves(curves: DataFrame) -> DataFrame:
    """(library, curve_key, integral, integral_over_lambda, integral_times_lambda)."""
    return integrate(resample_curves(curves), ["library", "curve_key"], curves)


def filter_table(curves: DataFrame) -> DataFrame:
    """Filters of the validated curve table: (band, wavelength, value)."""
    return curves.filter(F.col("library") == LIB_FILTERS).select(
        F.col("curve_key").alias("band"), "wavelength", "value"
    )


def template_table(curves: DataFrame, library: str = LIB_TEMPLATES) -> DataFrame:
    """A numbered library of the validated curve table: (curve_id, wavelength, value)."""
    return curves.filter(F.col("library") == library).select("curve_id", "wavelength", "value")


def band_norms(curves: DataFrame) -> DataFrame:
    """Per filter: norm_inv = integral of T/lambda, norm_lin = integral of
    T*lambda, pivot wavelength sqrt(norm_lin / norm_inv) (NULL when norm_inv = 0)."""
    filters = filter_table(curves)
    ints = integrate(resample(filters, ["band"]), ["band"], filters)
    return ints.select(
        "band",
        F.col("integral_over_lambda").alias("norm_inv"),
        F.col("integral_times_lambda").alias("norm_lin"),
        F.when(F.col("integral_over_lambda") > 0,
               F.sqrt(F.col("integral_times_lambda") / F.col("integral_over_lambda"))).alias("pivot_wavelength"),
    )


def filter_weights(curves: DataFrame) -> DataFrame:
    """Per band and grid sample, the weight turning a spectrum into the band's
    mean flux density: w_i T_i lambda_i / (c * integral of T/lambda).

    (band, i, weight, weight_inv) where weight_inv = w_i T_i / lambda_i /
    integral(T/lambda) serves transmission averages. Bands wholly off the grid
    have no rows, so their fluxes come out NULL.
    """
    filters = filter_table(curves)
    r = resample(filters, ["band"])
    lam = grid_wavelength(F.col("i"))
    wt = trapezoid_weight(F.col("i")) * F.col("value")
    norm = F.sum(wt / lam).over(Window.partitionBy("band"))
    return r.select(
        "band", "i",
        (wt * lam / (F.lit(C_ANGSTROM_S) * norm)).alias("weight"),
        (wt / lam / norm).alias("weight_inv"),
    )


def band_mean(spectra: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """Mean flux density of long spectra (keys, i, value) through every filter:
    (keys, band, fnu). The filter weights are a bounded table (bands x grid) and
    are broadcast; a NULL sample makes its spectrum's flux NULL."""
    j = spectra.join(F.broadcast(weights.select("band", "i", "weight")), "i")
    return j.groupBy(*keys, "band").agg(
        F.when(F.max(F.col("value").isNull().cast("int")) == 0, F.sum(F.col("value") * F.col("weight"))).alias("fnu")
    )


def band_flux(curves: DataFrame) -> DataFrame:
    """Mean rest-frame flux density of every template through every filter."""
    templates = resample(template_table(curves), ["curve_id"])
    weights = filter_weights(curves)
    fnu = band_mean(templates.select("curve_id", "i", "value"), ["curve_id"], weights)
    # Every (template, band) pair gets a row; a band off the grid gives NULL.
    ids = template_table(curves).select("curve_id").distinct()
    bands = [r["band"] for r in filter_table(curves).select("band").distinct().collect()]
    pairs = expand_list(ids, "band", bands)
    return pairs.join(fnu, ["curve_id", "band"], "left").select("curve_id", "band", "fnu")


def expand_list(df: DataFrame, name: str, values: list) -> DataFrame:
    """One copy of every row per value of a short configured list (bands,
    dust amounts, redshifts), as a projection with `explode`."""
    if not values:
        return df.withColumn(name, F.lit(None)).limit(0)
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
