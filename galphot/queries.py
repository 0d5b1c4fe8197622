"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`. Work that several
queries share within one application (the validated curve table, the stored
flux grids, the broadcast curve libraries) is prepared once per application
and data folder. Stored grids and job outputs go below the folder named in
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galphot.constants import C_KM_S, COMMON_GRID, GRID_START, GRID_STEP, LIB_FILTERS, LIB_TEMPLATES, REF_BAND, WavelengthGrid
from galphot.operators import axes as AX
from galphot.operators import bands as BD
from galphot.operators import catalog as CT
from galphot.operators import cosmology as CO
from galphot.operators import exact as EX
from galphot.operators import fluxes as FX
from galphot.operators import lines as LN
from galphot.operators import photoz as PZ
from galphot.operators import resample as RS
from galphot.operators.grid import broadcast_library
from galphot.plans.grid_store import GridStore, grid_store_report
from galphot.plans.inputs import Inputs, prepare_flux_setup, signature
from galphot.session import table_path, work_dir
from galphot.sources import curves as CV


@dataclass
class Context:
    inputs: Inputs
    cache: dict = field(default_factory=dict)

    def setup(self) -> FX.FluxSetup:
        """The flux step's setup; its grids are built again if another folder's have replaced them."""
        stored = GridStore.default(self.inputs.spark).committed()
        if "setup" not in self.cache or any(stored.get(b) != g.fingerprint for b, g in self.cache["setup"].paths.items()):
            self.cache["setup"] = prepare_flux_setup(self.inputs)
        return self.cache["setup"]

    def library(self, grid: WavelengthGrid = COMMON_GRID):
        if grid not in self.cache:
            self.cache[grid] = broadcast_library(self.inputs.spark, self.inputs.curves(), grid)
        return self.cache[grid]

    def selected(self) -> DataFrame:
        if "sel" not in self.cache:
            self.cache["sel"] = BD.select_bands(self.inputs.band_config, self.inputs.curve_lines).cache()
        return self.cache["sel"]

    def bands(self, frame: str | None = None) -> list[str]:
        key = f"bands_{frame}"
        if key not in self.cache:
            sel = self.selected()
            if frame:
                sel = sel.filter(F.col("frame") == frame)
            self.cache[key] = sorted({r["band"] for r in sel.select("band").collect()})
        return self.cache[key]

    def partitions(self, tasks_per_core: int) -> int:
        """Tasks for a CPU-heavy step: a few per core, whatever the number of rows."""
        return self.inputs.spark.sparkContext.defaultParallelism * tasks_per_core

    def current(self, tasks_per_core: int | None = None) -> DataFrame:
        n = self.partitions(tasks_per_core) if tasks_per_core else None
        return CT.merge_catalog_deliveries(self.inputs.deliveries, n)

    def validated(self, tasks_per_core: int | None = None) -> DataFrame:
        return CT.validate_catalog(self.current(tasks_per_core))

    def clean(self, tasks_per_core: int | None = None) -> DataFrame:
        return CT.clean_catalog(self.validated(tasks_per_core))

    def enriched(self, *columns: str) -> DataFrame:
        """Clean catalogue with the flux step (lazy, not written), for all flux columns or those named."""
        setup = self.setup()
        return FX.add_fluxes(self.clean(LOOKUP_TASKS_PER_CORE), setup.only(*columns) if columns else setup)

    def flux_columns(self) -> list[str]:
        s = self.setup()
        return s.app_bands + [f"{b}_abs" for b in s.abs_bands]

    def exact_terms(self) -> DataFrame:
        return EX.with_exact_terms(self.clean(EXACT_TASKS_PER_CORE), self.inputs.emission_lines,
                                   self.library(), self.bands())

    def exact_reference_terms(self) -> DataFrame:
        """Exact-route terms without bands (reference-band integrals only)."""
        return EX.with_exact_terms(self.clean(EXACT_TASKS_PER_CORE), None, self.library(), [])

    def out_dir(self, name: str) -> str:
        key = hashlib.sha256(self.cache["data_dir"].encode()).hexdigest()[:16]
        return f"{work_dir(self.inputs.spark)}/jobs/{name}/{key}"


_CONTEXTS: dict[tuple[str, str], Context] = {}
# The exact route spends milliseconds per galaxy, so its tasks are more and shorter.
EXACT_TASKS_PER_CORE = 6
LOOKUP_TASKS_PER_CORE = 2
CAMERA = ("cam_u", "cam_g", "cam_r", "cam_i", "cam_z", "cam_y")
# To 31,999 Angstrom, past the ends of the near-infrared filters.
LONG_GRID = WavelengthGrid(GRID_START, GRID_STEP, 31_400)


def context(spark: SparkSession, data_dir: str) -> Context:
    """The prepared inputs of a folder, anew once any of its tables has changed."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _CONTEXTS or _CONTEXTS[key].inputs.signature != signature(spark, data_dir):
        ctx = Context(Inputs.from_dir(spark, data_dir))
        ctx.cache["data_dir"] = data_dir
        _CONTEXTS[key] = ctx
    return _CONTEXTS[key]


# ------------------------------------------------------------ catalogue


def catalog_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.catalog_duplicate_report(context(spark, data_dir).inputs.deliveries)


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.late_delivery_report(context(spark, data_dir).inputs.deliveries)


def pixel_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.pixel_catalog_summary(context(spark, data_dir).current())


def approx_distinct_per_pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    return CT.approx_distinct_per_pixel(context(spark, data_dir).inputs.deliveries)


def flux_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.flux_scale(context(spark, data_dir).current())


def luminosity_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.luminosity_distance(context(spark, data_dir).current())


def catalog_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.catalog_distance_check(context(spark, data_dir).current())


def redshift_at_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.redshift_at_distance(context(spark, data_dir).current())


# ---------------------------------------------------------------- curves

def read_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference filter's samples."""
    return CV.read_curve(context(spark, data_dir).inputs.curve_lines, LIB_FILTERS, f"{REF_BAND}.csv")


def read_numbered_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.read_numbered_library(context(spark, data_dir).inputs.curve_lines, LIB_TEMPLATES)


def read_named_library(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.read_named_library(context(spark, data_dir).inputs.curve_lines, LIB_FILTERS)


def curve_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.curve_quarantine(context(spark, data_dir).inputs.curve_lines)


def curve_library_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CV.curve_library_summary(context(spark, data_dir).inputs.curve_lines)


def validate_band_config(spark: SparkSession, data_dir: str) -> DataFrame:
    i = context(spark, data_dir).inputs
    return BD.validate_band_config(i.band_config, i.curve_lines)


def select_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    i = context(spark, data_dir).inputs
    return BD.select_bands(i.band_config, i.curve_lines)


def grid_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return AX.grid_nodes(spark, context(spark, data_dir).inputs.grid_axes)


def grid_axis_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return AX.grid_axis_centres(context(spark, data_dir).inputs.grid_axes)


def resample_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.resample_curves(context(spark, data_dir).inputs.curves())


def integrate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.integrate_curves(context(spark, data_dir).inputs.curves())


def band_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.band_norms(context(spark, data_dir).inputs.curves())


def band_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.band_flux(context(spark, data_dir).inputs.curves())


def line_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return LN.line_widths(ctx.current(), ctx.inputs.emission_lines)


def add_emission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return LN.add_emission_lines(LN.line_widths(ctx.current(), ctx.inputs.emission_lines))


# ----------------------------------------------------------------- grids

def build_flux_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every needed band's grid (built once into the grid store, then read)."""
    return build_flux_grids(spark, data_dir).drop("fingerprint")


def build_flux_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    setup = ctx.setup()
    store = GridStore.default(spark)
    fps = {b: g.fingerprint for b, g in setup.paths.items()}
    return store.read(fps)


def grid_store(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    i = ctx.inputs
    return grid_store_report(spark, i.curves(), ctx.selected(), i.grid_axes)


def igm_band_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return FX.igm_band_table(ctx.inputs.igm, ctx.inputs.curves(), ctx.bands("apparent"))


def igm_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    bands = ctx.bands("apparent")
    table = FX.igm_table(FX.igm_band_table(ctx.inputs.igm, ctx.inputs.curves(), bands).cache(), bands)
    return FX.igm_lookup(ctx.current(), table)


# ------------------------------------------------------------- flux step

def add_fluxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flux step on the current catalogue as delivered."""
    ctx = context(spark, data_dir)
    return FX.add_fluxes(ctx.current(LOOKUP_TASKS_PER_CORE), ctx.setup())


def apparent_fluxes(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return FX.apparent_fluxes(add_fluxes(spark, data_dir), ctx.setup())


def absolute_fluxes(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return FX.absolute_fluxes(add_fluxes(spark, data_dir), ctx.setup())


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first rows of the flux step by gal_id (a top-n, not a full sort)."""
    return add_fluxes(spark, data_dir).orderBy("gal_id").limit(n)


# ----------------------------------------------------------- exact route

def k_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.k_correction(ctx.exact_reference_terms())


def k_correction_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.k_correction_uv(ctx.exact_reference_terms())


def apparent_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.apparent_magnitude(ctx.exact_reference_terms())


def normalize_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.normalize_spectra(ctx.exact_reference_terms())


def exact_fluxes(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.exact_fluxes(ctx.exact_terms(), ctx.bands())


def apply_mw_extinction(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.apply_mw_extinction(ctx.exact_terms(), ctx.bands())


def emission_line_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return EX.emission_line_contribution(ctx.exact_terms(), ctx.bands())


def long_wavelength_fluxes(spark: SparkSession, data_dir: str, grid: WavelengthGrid = LONG_GRID) -> DataFrame:
    """Exact fluxes in the bands that reach past the common wavelength grid, on a longer one."""
    ctx = context(spark, data_dir)
    end = ctx.library().value.grid.wavelengths[-1]
    reach = RS.filter_table(ctx.inputs.curves()).filter((F.col("value") > 0) & (F.col("wavelength") > float(end)))
    cut = {r["band"] for r in reach.select("band").distinct().collect()}
    bands = [b for b in ctx.bands() if b in cut]
    terms = EX.with_exact_terms(ctx.clean(EXACT_TASKS_PER_CORE), ctx.inputs.emission_lines, ctx.library(grid), bands)
    return EX.exact_fluxes(terms, bands)


# ------------------------------------------------------------- streaming
