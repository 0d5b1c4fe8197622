"""Photometric redshifts: each galaxy's fluxes against template spectra at many redshifts.

A model is one template at one redshift, given by its flux in every band up to a common
factor. For each galaxy the best factor has a closed form, so the least misfit over all
models is a search over a fixed, small table. It is broadcast after a size check, and a
batch of galaxies is compared with all of it by matrix products; the catalogue isn't shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.functions.columns import pow10
from galphot.operators.fluxes import IgmTable, with_igm
from galphot.session import ship_package

#: Most models that are broadcast (templates by redshifts).
MAX_MODELS = 1_000_000
#: Size of the table of misfits that a task holds at a time (numbers).
BLOCK = 2_000_000


def model_fluxes(tracks: DataFrame, igm: IgmTable | None, bands: Sequence[str]) -> DataFrame:
    """(curve_id, z, m) of every model with a flux above 0 in all `bands`; m follows their order.

    `tracks`: magnitude of each template per band and redshift, relative to its rest reference flux.
    """
    flux = pow10(-0.4 * F.col("rel_mag"))
    wide = tracks.filter(F.col("band").isin(*bands)).groupBy("curve_id", "z").agg(*[F.max(F.when(F.col("band") == b, flux)).alias(f"_m_{b}") for b in bands])
    if igm is not None:
        wide = with_igm(wide, F.col("z"), igm)
    seen = [F.col(f"_m_{b}") * (F.col("_igm")[igm.bands.index(b)] if igm is not None and b in igm.bands else F.lit(1.0)) for b in bands]
    rows = wide.select("curve_id", "z", F.array(*seen).alias("m"))
    return rows.filter(F.forall("m", lambda x: F.coalesce(x > 0, F.lit(False))))


def least_misfits(fluxes: np.ndarray, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The model with the least sum of (1 - a * model / flux)**2 over all factors a, and that sum, per row of `fluxes`."""
    best = np.empty(len(fluxes), int)
    inverse = fluxes.min(1, keepdims=True) / fluxes
    step = max(1, BLOCK // len(models))
    for a in range(0, len(fluxes), step):
        part = inverse[a:a + step]
        best[a:a + step] = ((part @ models.T) ** 2 / ((part * part) @ (models * models).T)).argmax(1)
    ratio = models[best] * inverse
    factor = ratio.sum(1, keepdims=True) / (ratio * ratio).sum(1, keepdims=True)
    return best, ((1 - factor * ratio) ** 2).sum(1)


def photometric_redshifts(enriched: DataFrame, models: DataFrame, bands: Sequence[str]) -> DataFrame:
    """(gal_id, z_true, z_phot, curve_id, misfit) of every galaxy with a flux above 0 in all `bands`.

    `models` as from `model_fluxes`. Without any model, no galaxy has a redshift.
    """
    spark = enriched.sparkSession
    schema = "gal_id bigint, z_true double, z_phot double, curve_id int, misfit double"
    table = models.orderBy("curve_id", "z").limit(MAX_MODELS + 1).collect()
    if len(table) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models: use fewer redshifts")
    if not table:
        return spark.createDataFrame([], schema)
    ship_package(spark)
    m = np.array([r["m"] for r in table])
    # A common factor changes no misfit; without it no square leaves the range of numbers.
    shared = spark.sparkContext.broadcast((np.array([r["curve_id"] for r in table]), np.array([r["z"] for r in table]), m / m.max(1, keepdims=True)))

    @F.pandas_udf("z_phot double, curve_id int, misfit double")
    def fit(*columns: pd.Series) -> pd.DataFrame:
        curve_id, z, scaled = shared.value
        best, misfit = least_misfits(np.column_stack([c.to_numpy(float) for c in columns]), scaled)
        return pd.DataFrame({"z_phot": z[best], "curve_id": curve_id[best].astype(np.int32), "misfit": misfit})

    bright = enriched
    for b in bands:
        bright = bright.filter(F.col(b) > 0)
    return bright.select("gal_id", "z_true", fit(*[F.col(b).cast("double") for b in bands]).alias("f")).select("gal_id", "z_true", "f.*")
