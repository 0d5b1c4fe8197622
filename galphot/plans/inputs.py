"""The input tables of a run, and the flux-step setup prepared from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from galphot.operators.bands import select_bands
from galphot.operators.fluxes import FluxSetup, igm_band_table, igm_table
from galphot.plans.grid_store import GridStore, ensure_grids
from galphot.session import path_exists, read_table, table_path, table_state
from galphot.sources.curves import check_required_curves, load_curve_libraries


TABLES = ("galaxy_catalog", "curve_files", "band_config", "grid_axes", "igm_transmission", "emission_lines")


def signature(spark: SparkSession, data_dir: str) -> str:
    """Changes with any input table: by path, length and time of change."""
    return "|".join(table_state(spark, table_path(data_dir, t)) for t in TABLES)


@dataclass
class Inputs:
    """DataFrames of the input tables."""

    spark: SparkSession
    deliveries: DataFrame  # galaxy_catalog
    curve_lines: DataFrame  # curve_files
    band_config: DataFrame
    grid_axes: DataFrame
    igm: DataFrame | None = None  # igm_transmission
    emission_lines: DataFrame | None = None
    signature: str = ""  # of the tables' files

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        def opt(name):
            """None where the table does not exist; any other trouble is raised."""
            return read_table(spark, data_dir, name) if path_exists(spark, table_path(data_dir, name)) else None

        return cls(
            spark,
            read_table(spark, data_dir, "galaxy_catalog"),
            read_table(spark, data_dir, "curve_files"),
            read_table(spark, data_dir, "band_config"),
            read_table(spark, data_dir, "grid_axes"),
            opt("igm_transmission"),
            opt("emission_lines"),
            signature(spark, data_dir),
        )

    _curves: DataFrame | None = None

    def curves(self) -> DataFrame:
        """The validated curve table (small; cached for reuse within a run)."""
        if self._curves is None:
            self._curves = load_curve_libraries(self.curve_lines).cache()
        return self._curves


def prepare_flux_setup(inputs: Inputs, store: GridStore | None = None, with_igm: bool = True) -> FluxSetup:
    """Check the configuration, build or reuse the grids, and pack the IGM table."""
    curves = inputs.curves()
    check_required_curves(curves)
    sel = select_bands(inputs.band_config, inputs.curve_lines).cache()
    store, fps, grid_config, axes = ensure_grids(inputs.spark, curves, sel, inputs.grid_axes, store)
    rows = sel.select("band", "frame").collect()
    app = sorted({r["band"] for r in rows if r["frame"] == "apparent"})
    absl = sorted({r["band"] for r in rows if r["frame"] == "absolute"})
    paths = {b: store.grid(b, fps[b]) for b in grid_config}
    igm = None
    if with_igm and inputs.igm is not None and app:
        igm = igm_table(igm_band_table(inputs.igm, curves, app).cache(), app)
    return FluxSetup(app, absl, grid_config, axes, paths, igm)
