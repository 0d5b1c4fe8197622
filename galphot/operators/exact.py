"""The exact route: every galaxy's own spectrum, integrated through each band.

Spectra are built and reduced inside one vectorised UDF (`spectral.exact_terms`)
that returns, per galaxy, the reference-band integrals and, per band, the
continuum and line integrals with and without Milky Way dust. Everything that
depends on magnitudes, distances and galaxy kind is then plain column
arithmetic, so each exact-route query is a projection of the same terms.

Scale: the catalogue is processed narrow (no shuffle) except for the join to
each galaxy's emission lines, a shuffle join on gal_id between two tables that
grow together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galphot.constants import AB_ZERO_POINT, C_ANGSTROM_S, H0, MW_R_V, OMEGA_M, REF_BAND, UV_ANCHOR_WAVELENGTH
from galphot.functions.columns import ab_mag, nan_to_null, pow10
from galphot.operators.cosmology import distance_modulus_column
from galphot.operators.lines import galaxy_lines, line_array
from galphot.operators.spectral import exact_terms
from galphot.session import ship_package

TERMS_SCHEMA = T.StructType([
    T.StructField("fnu_rest", T.DoubleType()),
    T.StructField("fnu_obs", T.DoubleType()),
    T.StructField("uv_obs", T.DoubleType()),
    T.StructField("cont", T.ArrayType(T.DoubleType())),
    T.StructField("cont_mw", T.ArrayType(T.DoubleType())),
    T.StructField("line", T.ArrayType(T.DoubleType())),
    T.StructField("line_mw", T.ArrayType(T.DoubleType())),
])


def padded(lists: pa.ListArray) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with NaN."""
    count = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    out = np.full((len(lists), max(count.max(initial=0), 1)), np.nan)
    out[np.arange(out.shape[1]) < count[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(rows.reshape(-1)))


def exact_terms_udf(lib_bc, bands: list[str], r_v: float = MW_R_V):
    """Arrow UDF (sed, ext, ebv, z, mw_ebv, mu[], sigma[], flux[]) -> terms."""
    ship_package(SparkSession.getActiveSession())
    bands = list(bands)

    @F.arrow_udf(TERMS_SCHEMA)
    def terms(sed: pa.Array, ext: pa.Array, ebv: pa.Array, z: pa.Array, mw: pa.Array,
              mu: pa.Array, sig: pa.Array, fl: pa.Array) -> pa.Array:
        numbers = [pc.fill_null(c, np.nan).to_numpy(zero_copy_only=False) for c in (sed, ext, ebv, z, mw)]
        t = exact_terms(lib_bc.value, REF_BAND, bands, *numbers, *map(padded, (mu, sig, fl)), r_v)
        columns = [getattr(t, name) for name in TERMS_SCHEMA.names]
        return pa.StructArray.from_arrays([as_lists(c) if c.ndim == 2 else pa.array(c) for c in columns], TERMS_SCHEMA.names)

    return terms


def with_lines(clean: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Clean catalogue rows with `lines`, the array of their emission lines (NULL: none)."""
    if lines is None:
        return clean.withColumn("lines", F.lit(None).cast("array<struct<mu:double,sigma_a:double,line_flux:double>>"))
    return clean.join(galaxy_lines(lines), "gal_id", "left").withColumn("lines", line_array("lines", F.col("z_obs"), F.col("abs_mag")))


def spectral_terms(df: DataFrame, lib_bc, bands: list[str], r_v: float = MW_R_V, own_dust: bool = True, mw_dust: bool = True,
                   h0: float = H0, omega_m: float = OMEGA_M) -> DataFrame:
    """Rows of `with_lines` with their distance modulus, spectral terms, and the
    derived normalisation (columns dm, t, kcorr, fnu_observed, app_mag,
    fnu_correct, norm). The galaxy's own dust and that of the Milky Way can be
    left out; `r_v` is the Milky Way's."""
    none = F.lit(0.0)  # the baseline curve in no amount dims nothing
    ext, ebv = (F.col("ext_1"), F.col("ebv_1")) if own_dust else (none, none)
    df = distance_modulus_column(df, F.col("z_true"), "dm", h0, omega_m)
    udf = exact_terms_udf(lib_bc, bands, r_v)
    df = df.withColumn(
        "t",
        udf("sed_1", ext, ebv, "z_obs", F.col("mw_ebv") if mw_dust else none,
            F.col("lines.mu"), F.col("lines.sigma_a"), F.col("lines.line_flux")),
    )
    return add_normalisation(df)


def with_exact_terms(clean: DataFrame, lines: DataFrame | None, lib_bc, bands: list[str], **choices) -> DataFrame:
    """Clean catalogue rows with their lines and terms; `choices` as in `spectral_terms`."""
    return spectral_terms(with_lines(clean, lines), lib_bc, bands, **choices)


def is_uv(kind: Column) -> Column:
    return kind.isin("QSO", "HIGH_Z")


def add_normalisation(df: DataFrame) -> DataFrame:
    """K-correction, apparent magnitude and spectrum normalisation by kind (F7-F9)."""
    rest = nan_to_null(F.col("t.fnu_rest"))
    obs_gal = nan_to_null(F.col("t.fnu_obs"))
    obs_uv = nan_to_null(F.col("t.uv_obs"))
    z = F.col("z_obs")
    kc_gal = F.when((rest > 0) & (obs_gal > 0), 2.5 * F.log10(rest / obs_gal))
    kc_uv = F.when(1.0 + z > 0, -2.5 * F.log10(1.0 + z))
    uv = is_uv(F.col("kind"))
    fnu_observed = F.when(uv, obs_uv).otherwise(obs_gal)
    kcorr = F.when(uv, kc_uv).otherwise(kc_gal)
    q = (
        F.when(F.col("kind") == "QSO", F.lit(C_ANGSTROM_S / UV_ANCHOR_WAVELENGTH["QSO"] ** 2))
        .when(F.col("kind") == "HIGH_Z", F.lit(C_ANGSTROM_S / UV_ANCHOR_WAVELENGTH["HIGH_Z"] ** 2))
        .otherwise(F.lit(1.0))
    )
    app_mag = F.col("abs_mag") + F.col("dm") + F.col("kcorr")
    return (
        df.withColumn("fnu_observed", fnu_observed)
        .withColumn("kcorr", kcorr)
        .withColumn("app_mag", app_mag)
        .withColumn("fnu_correct", q * pow10(-0.4 * (F.col("app_mag") + AB_ZERO_POINT)))
        .withColumn(
            "norm",
            F.when(F.col("fnu_observed") > 0, F.col("fnu_correct") / F.col("fnu_observed")),
        )
    )


def band_term(name: str, i: int) -> Column:
    return nan_to_null(F.element_at(F.col(f"t.{name}"), i + 1))


def exact_band_columns(bands: list[str]):
    """Per band: (flux, flux_no_mw, continuum, line, line_mw) expressions."""
    out = {}
    for i, b in enumerate(bands):
        cont, cont_mw = band_term("cont", i), band_term("cont_mw", i)
        line, line_mw = band_term("line", i), band_term("line_mw", i)
        out[b] = {
            "flux": F.col("norm") * cont_mw + line_mw,
            "flux_no_mw": F.col("norm") * cont + line,
            "cont": F.col("norm") * cont,
            "line_mw": line_mw,
        }
    return out


def long_by_band(df: DataFrame, keys: list[str], per_band: dict[str, dict[str, Column]], fields: list[str]) -> DataFrame:
    """Rows (keys, band, fields...) from per-band expressions."""
    structs = [
        F.struct(F.lit(b).alias("band"), *[e[f].alias(f) for f in fields])
        for b, e in per_band.items()
    ]
    return df.select(*keys, F.explode(F.array(*structs)).alias("_s")).select(
        *keys, "_s.band", *[f"_s.{f}" for f in fields]
    )


def k_correction(terms: DataFrame) -> DataFrame:
    """CENTRAL and SATELLITE: rest and observed reference-band flux and K."""
    rest = nan_to_null(F.col("t.fnu_rest"))
    obs = nan_to_null(F.col("t.fnu_obs"))
    return terms.filter(F.col("kind").isin("CENTRAL", "SATELLITE")).select(
        "gal_id", rest.alias("fnu_rest"), obs.alias("fnu_observed"),
        F.when((rest > 0) & (obs > 0), 2.5 * F.log10(rest / obs)).alias("kcorr"),
    )


def k_correction_uv(terms: DataFrame) -> DataFrame:
    """QSO and HIGH_Z: mean reference-band flux and the fixed K-correction."""
    return terms.filter(is_uv(F.col("kind"))).select(
        "gal_id", nan_to_null(F.col("t.uv_obs")).alias("fnu_observed"),
        F.when(1.0 + F.col("z_obs") > 0, -2.5 * F.log10(1.0 + F.col("z_obs"))).alias("kcorr"),
    )


def apparent_magnitude(terms: DataFrame) -> DataFrame:
    return terms.select("gal_id", "kind", "app_mag", "fnu_correct")


def normalize_spectra(terms: DataFrame) -> DataFrame:
    return terms.select("gal_id", "kind", "norm")


def exact_fluxes(terms: DataFrame, bands: list[str]) -> DataFrame:
    """(gal_id, band, flux) for every band."""
    return long_by_band(terms, ["gal_id"], exact_band_columns(bands), ["flux"])


def apply_mw_extinction(terms: DataFrame, bands: list[str]) -> DataFrame:
    """How much Milky Way dust dims each galaxy's exact flux per band."""
    rows = long_by_band(
        terms.filter(F.col("mw_ebv").isNotNull()), ["gal_id"], exact_band_columns(bands), ["flux_no_mw", "flux"]
    )
    dim = F.when(F.col("flux_no_mw") != 0, F.col("flux") / F.col("flux_no_mw"))
    return rows.select(
        "gal_id", "band", "flux_no_mw", "flux", dim.alias("dimming"),
        F.when(dim > 0, -2.5 * F.log10(dim)).alias("delta_mag"),
    )


def emission_line_contribution(terms: DataFrame, bands: list[str]) -> DataFrame:
    """Flux added by each galaxy's emission lines per band, and its share."""
    with_lines = terms.filter(F.col("lines").isNotNull() & (F.size("lines") > 0))
    rows = long_by_band(with_lines, ["gal_id"], exact_band_columns(bands), ["line_mw", "flux"])
    return rows.select(
        "gal_id", "band", F.col("line_mw").alias("line_flux"),
        F.when(F.col("flux") != 0, F.col("line_mw") / F.col("flux")).alias("share"),
    )


def exact_catalog_fluxes(terms: DataFrame, clean_columns: list[str], app_bands: list[str], bands: list[str]) -> DataFrame:
    """Clean catalogue columns, then one float exact flux column per apparent band."""
    per = exact_band_columns(bands)
    return terms.select(*clean_columns, *[per[b]["flux"].cast("float").alias(b) for b in sorted(app_bands)])

