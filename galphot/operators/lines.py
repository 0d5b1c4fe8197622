"""Emission lines: widths per galaxy and line, and line spectra on the grid.

The line table is wide (one column `el_<rest wavelength>` per line); it is
unpivoted to long rows and joined to the catalogue on gal_id. Both tables grow
with the catalogue, so this is a shuffle join on gal_id (uniform ids, no hot
key); a galaxy's lines are grouped before they are spread over samples.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galphot.constants import C_KM_S, GRID_N, GRID_START, GRID_STEP, LINE_SIGMA_FLOOR_KMS, LINE_WINDOW_SIGMAS
from galphot.functions.columns import grid_wavelength, nan_to_null, pow10

_LINE_COL = re.compile(r"^el_(\d+(?:\.\d+)?)$")


def line_columns(lines: DataFrame) -> dict[str, float]:
    """Line columns of the wide table and their rest wavelengths (Angstrom)."""
    out = {}
    for c in lines.columns:
        m = _LINE_COL.match(c)
        if m:
            out[c] = float(m.group(1))
    return out


def long_lines(lines: DataFrame) -> DataFrame:
    """(gal_id, rest_wavelength, line_flux) for every non-NULL line flux;
    identical repeated rows count once."""
    cols = line_columns(lines)
    uniq = lines.distinct()
    stacked = uniq.select(
        "gal_id",
        F.explode(
            F.array(*[F.struct(F.lit(w).alias("rest_wavelength"), F.col(c).alias("line_flux")) for c, w in cols.items()])
        ).alias("_l"),
    ).select("gal_id", "_l.rest_wavelength", "_l.line_flux")
    return stacked.filter(F.col("line_flux").isNotNull())


def sigma_kms(z: Column, m: Column) -> Column:
    """Velocity width: max(50, 10**((-0.10 + 0.01 z)(M - 3) - 0.05 z)) km/s;
    NULL when z or M is NULL (not the 50 km/s floor)."""
    v = pow10((-0.10 + 0.01 * z) * (m - 3.0) - 0.05 * z)
    return F.when(z.isNotNull() & m.isNotNull(), F.greatest(v, F.lit(LINE_SIGMA_FLOOR_KMS)))


def line_widths(current: DataFrame, lines: DataFrame) -> DataFrame:
    """(gal_id, rest_wavelength, line_flux, sigma_kms, mu, sigma_a) for every
    line of a galaxy in the catalogue."""
    cat = current.select("gal_id", nan_to_null("z_obs").alias("_z"), nan_to_null("abs_mag").alias("_m"))
    j = long_lines(lines).join(cat, "gal_id")
    sk = sigma_kms(F.col("_z"), F.col("_m"))
    mu = F.col("rest_wavelength") * (1.0 + F.col("_z"))
    return j.select(
        "gal_id", "rest_wavelength", "line_flux",
        sk.alias("sigma_kms"), mu.alias("mu"), (mu * sk / C_KM_S).alias("sigma_a"),
    )


def add_emission_lines(widths: DataFrame) -> DataFrame:
    """(gal_id, i, wavelength, value): every galaxy's line spectrum at grid
    samples within 8 sigma of a line centre. Lines are point-sampled Gaussians,
    summed over the galaxy's lines; negative fluxes subtract.

    A galaxy's few lines are brought together before they are spread over samples,
    so samples, which are hundreds of times more, are neither shuffled nor grouped.
    """
    w = widths.filter(F.col("sigma_a").isNotNull() & (F.col("sigma_a") > 0))
    half = LINE_WINDOW_SIGMAS * F.col("sigma_a")
    lo = F.greatest(F.ceil((F.col("mu") - half - GRID_START) / GRID_STEP), F.lit(0)).cast("int")
    hi = F.least(F.floor((F.col("mu") + half - GRID_START) / GRID_STEP), F.lit(GRID_N - 1)).cast("int")
    lines = w.withColumn("lo", lo).withColumn("hi", hi).filter("lo <= hi").groupBy("gal_id").agg(
        F.array_sort(F.collect_list(F.struct("mu", "sigma_a", "line_flux", "lo", "hi"))).alias("_lines"))
    reached = F.array_distinct(F.flatten(F.transform("_lines", lambda line: F.sequence(line["lo"], line["hi"]))))
    lam = grid_wavelength(F.col("i"))

    def inside(line: Column) -> Column:
        return F.abs(lam - line["mu"]) <= LINE_WINDOW_SIGMAS * line["sigma_a"]

    def gauss(line: Column) -> Column:
        return line["line_flux"] * F.exp(-0.5 * F.pow((lam - line["mu"]) / line["sigma_a"], 2)) / (
            line["sigma_a"] * F.lit((2 * 3.141592653589793) ** 0.5))

    value = F.aggregate(F.filter("_lines", inside), F.lit(None).cast("double"), lambda total, line: F.coalesce(total, F.lit(0.0)) + gauss(line))
    return lines.select("gal_id", "_lines", F.explode(reached).alias("i")).filter(F.exists("_lines", inside)).select(
        "gal_id", "i", lam.alias("wavelength"), value.alias("value"))


def galaxy_lines(lines: DataFrame) -> DataFrame:
    """(gal_id, lines): each galaxy's lines as an array of (rest_wavelength, line_flux)."""
    return long_lines(lines).groupBy("gal_id").agg(F.collect_list(F.struct("rest_wavelength", "line_flux")).alias("lines"))


def line_array(lines: str, z: Column, m: Column) -> Column:
    """The usable lines of a column of `galaxy_lines` as a sorted array of (mu, sigma_a, line_flux),
    as in `line_widths`; NULL if there are none."""
    def seen(line: Column) -> Column:
        mu = line["rest_wavelength"] * (1.0 + z)
        return F.struct(mu.alias("mu"), (mu * sigma_kms(z, m) / C_KM_S).alias("sigma_a"), line["line_flux"].alias("line_flux"))

    usable = F.array_sort(F.filter(F.transform(lines, seen), lambda line: line["sigma_a"] > 0))
    return F.when(F.size(usable) > 0, usable)


# ----------------------------------------------------------------- oracles
# DuckDB SQL over galaxy_catalog and emission_lines.

LINE_WIDTHS_SQL = """
WITH cur AS (
  SELECT gal_id,
         CASE WHEN isnan(z_obs) THEN NULL ELSE z_obs END AS z,
         CASE WHEN isnan(abs_mag) THEN NULL ELSE abs_mag END AS m
  FROM (SELECT DISTINCT * FROM galaxy_catalog)
  QUALIFY row_number() OVER (PARTITION BY gal_id ORDER BY delivered_at DESC) = 1
),
l AS (
  UNPIVOT (SELECT DISTINCT * FROM emission_lines)
  ON el_1216, el_3727, el_4861, el_4959, el_5007, el_6563, el_6584
  INTO NAME col VALUE line_flux
),
w AS (
  SELECT l.gal_id, CAST(substr(col, 4) AS DOUBLE) AS rest_wavelength, l.line_flux, cur.z, cur.m,
         CASE WHEN cur.z IS NOT NULL AND cur.m IS NOT NULL
              THEN greatest(pow(10, (-0.10 + 0.01 * cur.z) * (cur.m - 3) - 0.05 * cur.z), 50.0) END AS sigma_kms
  FROM l JOIN cur USING (gal_id)
  WHERE l.line_flux IS NOT NULL
)
SELECT gal_id, rest_wavelength, line_flux, sigma_kms,
       rest_wavelength * (1 + z) AS mu,
       rest_wavelength * (1 + z) * sigma_kms / 299792.458 AS sigma_a
FROM w
"""
