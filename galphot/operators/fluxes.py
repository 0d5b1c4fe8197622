"""Interpolated photometry of a catalogue: the flux step.

Each galaxy gets, for every apparent band, the two-component mix of grid
lookups scaled to its magnitude and distance and dimmed by intergalactic
absorption, and for every absolute band the same mix at 10 parsec. The step is
narrow: a broadcast join to the (tiny) IGM redshift table and one vectorised
lookup per configuration set, so the catalogue is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galphot.constants import ANCHOR_MAG, Z_10PC
from galphot.functions.columns import nan_to_null, pow10
from galphot.operators.axes import GridAxes
from galphot.operators.grid import StoredGrid, looked_up, lookup_udf
from galphot.operators.resample import expand_list, filter_weights, resample

# Most redshift nodes of the IGM table that are packed and broadcast to the
# flux step (one row per node holds every band's factor).
MAX_IGM_Z_NODES = 100_000

COORDS = ("sed_1", "ext_1", "ebv_1", "sed_2", "ext_2", "ebv_2", "frac_1")


def scale_column(abs_mag: Column, r_mpc: Column, z_true: Column) -> Column:
    """Factor taking a grid flux to the galaxy's magnitude and distance:
    10**(-0.4 (20.44 + M + 5 (log10(r (1+z) 1e6) - 1))); NULL when r (1+z) <= 0."""
    d = r_mpc * (1.0 + z_true)
    dm = 5.0 * (F.log10(d * 1e6) - 1.0)
    return F.when(d > 0, pow10(-0.4 * (F.lit(-ANCHOR_MAG) + abs_mag + dm)))


def scale_abs_column(abs_mag: Column) -> Column:
    """Factor taking a grid flux to the galaxy's magnitude at 10 parsec."""
    return pow10(-0.4 * (F.lit(-ANCHOR_MAG) + abs_mag))


def flux_scale(current: DataFrame) -> DataFrame:
    """(gal_id, scale, scale_abs) for every galaxy; NaN read as NULL."""
    m, r, z = (nan_to_null(c) for c in ("abs_mag", "r_mpc", "z_true"))
    return current.select("gal_id", scale_column(m, r, z).alias("scale"), scale_abs_column(m).alias("scale_abs"))


# ------------------------------------------------------------------ IGM

def igm_band_table(igm: DataFrame, curves: DataFrame, bands: list[str]) -> DataFrame:
    """Band-averaged IGM transmission (band, z, factor) for every tabulated z.

    1 - t is resampled onto the common grid per z (zero outside the table, so
    transmission is 1 there) and averaged with weights T/lambda; the weights
    are a bounded (bands x grid) table, broadcast to the join.
    """
    tab = igm.select("z", "wavelength", "transmission").distinct()
    absorb = resample(
        tab.select("z", "wavelength", (1.0 - F.col("transmission")).alias("value")), ["z"]
    )
    w = filter_weights(curves).filter(F.col("band").isin(*bands)).select("band", "i", "weight_inv")
    loss = absorb.join(F.broadcast(w), "i").groupBy("band", "z").agg(
        F.sum(F.col("value") * F.col("weight_inv")).alias("loss")
    )
    on_grid = w.select("band").distinct().withColumn("_on", F.lit(True))
    zs = tab.select("z").distinct()
    pairs = expand_list(zs, "band", sorted(bands))
    return (
        pairs.join(loss, ["band", "z"], "left")
        .join(F.broadcast(on_grid), "band", "left")
        .select(
            "band", "z",
            F.when(F.col("_on"), 1.0 - F.coalesce("loss", F.lit(0.0))).alias("factor"),
        )
    )


@dataclass
class IgmTable:
    """IGM factors by z-node: `pairs` has one row per cell k with the factor
    arrays at both ends (bands in `bands` order); `z_nodes` is the z axis."""

    pairs: DataFrame
    z_nodes: tuple[float, ...]
    bands: list[str]


def igm_table(band_table: DataFrame, bands: list[str]) -> IgmTable:
    """Pack the IGM band table by z node (a table of a few hundred rows)."""
    bands = sorted(bands)
    n_z = band_table.select("z").distinct().count()
    if n_z > MAX_IGM_Z_NODES:
        raise ValueError(f"IGM table has {n_z} redshifts; at most {MAX_IGM_Z_NODES} are broadcast")
    if not n_z:
        raise ValueError("the table of intergalactic transmission is empty")
    z_nodes = tuple(sorted(r["z"] for r in band_table.select("z").distinct().collect()))
    w = Window.orderBy("z")
    packed = band_table.groupBy("z").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "factor"))).alias("m")
    )
    arr = F.array(*[F.col("m")[F.lit(b)] for b in bands])
    by_k = packed.select(
        (F.row_number().over(w) - 1).alias("k"), arr.alias("f")
    )
    nxt = by_k.select((F.col("k") - 1).alias("k"), F.col("f").alias("f_hi"))
    pairs = by_k.join(nxt, "k").select("k", F.col("f").alias("f_lo"), "f_hi")
    if n_z == 1:  # one factor for every redshift
        pairs = by_k.select("k", F.col("f").alias("f_lo"), F.col("f").alias("f_hi"))
    return IgmTable(pairs, z_nodes, bands)


def axis_cell(x: Column, nodes: tuple[float, ...]) -> tuple[Column, Column]:
    """(k, t) of x on a sorted axis: k = largest index with v_k <= x clamped to
    [0, n-2], t = (x - v_k)/(v_{k+1} - v_k). Uniform axes use arithmetic, other
    axes count the nodes at or below x. An axis of one node has one cell."""
    n = len(nodes)
    if n == 1:
        return F.when(x.isNotNull(), F.lit(0)), x * 0.0
    v = F.array(*[F.lit(float(a)) for a in nodes])
    step = (nodes[-1] - nodes[0]) / (n - 1)
    uniform = all(abs(nodes[i] - (nodes[0] + i * step)) <= 1e-9 * max(1.0, abs(nodes[-1])) for i in range(n))
    if uniform:
        k = F.floor((x - F.lit(nodes[0])) / F.lit(step))
    else:
        k = sum((x >= F.lit(float(a))).cast("int") for a in nodes) - 1
    k = F.least(F.greatest(k, F.lit(0)), F.lit(n - 2)).cast("int")
    lo = F.element_at(v, k + 1)
    hi = F.element_at(v, k + 2)
    return k, (x - lo) / (hi - lo)


def with_igm(df: DataFrame, z_true: Column, table: IgmTable) -> DataFrame:
    """Add `_igm`, the IGM factors at z_true in the order of the table's bands, linear in z and
    constant beyond the ends of the table (broadcast join on the z cell)."""
    k, t = axis_cell(z_true, table.z_nodes)
    t = F.when(z_true.isNotNull(), F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0)))
    j = df.withColumn("_igm_k", k).withColumn("_igm_t", t).join(
        F.broadcast(table.pairs.withColumnRenamed("k", "_igm_k")), "_igm_k", "left"
    )
    # One function over both arrays, not a term for each band: Java leaves methods of that length uncompiled.
    factors = F.zip_with("f_lo", "f_hi", lambda lo, hi: (1.0 - F.col("_igm_t")) * lo + F.col("_igm_t") * hi)
    return j.select(*df.columns, factors.alias("_igm"))


def igm_lookup(current: DataFrame, table: IgmTable) -> DataFrame:
    """(gal_id, band, igm) for every galaxy and apparent band."""
    z = nan_to_null("z_true")
    wide = with_igm(current.select("gal_id", "z_true"), z, table)
    rows = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col("_igm")[i].alias("igm")) for i, b in enumerate(table.bands)]))
    return wide.select("gal_id", rows.alias("_s")).select("gal_id", "_s.band", "_s.igm")


def stack(df: DataFrame, keys: list[str], cols: dict[str, str], value: str, name: str = "band") -> DataFrame:
    """Wide band columns to long (keys, band, value) rows."""
    return df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(b).alias(name), F.col(c).alias(value)) for b, c in cols.items()])).alias("_s"),
    ).select(*keys, f"_s.{name}", f"_s.{value}")


# ------------------------------------------------------------ flux step

@dataclass
class FluxSetup:
    """Everything the flux step needs, prepared once per run."""

    app_bands: list[str]  # sorted
    abs_bands: list[str]  # sorted
    grid_config: dict[str, str]
    axes: dict[str, GridAxes]
    paths: dict[str, StoredGrid]
    igm: IgmTable | None

    def only(self, *columns: str) -> FluxSetup:
        """The setup for these flux columns alone."""
        return replace(self, app_bands=[b for b in self.app_bands if b in columns], abs_bands=[b for b in self.abs_bands if f"{b}_abs" in columns])


def _lookup_arrays(df: DataFrame, setup: FluxSetup, bands: list[str], z: Column, tag: str):
    """Add one column per configuration set with the mixed lookups of `bands`;
    returns (df, band -> its value)."""
    by_cfg: dict[str, list[str]] = {}
    for b in bands:
        by_cfg.setdefault(setup.grid_config[b], []).append(b)
    exprs = {}
    for cfg, bs in sorted(by_cfg.items()):
        col = f"_g_{tag}_{cfg}"
        udf = lookup_udf([setup.paths[b] for b in bs], setup.axes[cfg], mixed=True)
        df = df.withColumn(col, udf(*[F.col(f"_c_{c}") for c in COORDS], z))
        for i, b in enumerate(bs):
            exprs[b] = looked_up(col, i)
    return df, exprs


def add_fluxes(cat: DataFrame, setup: FluxSetup | None, enabled: bool = True, z_10pc: float = Z_10PC) -> DataFrame:
    """The flux step: input columns unchanged, then one float column per
    apparent band (ascending), then one per absolute band with suffix `_abs`.

    `z_10pc` is the redshift at 10 parsec. An input column named like an output is replaced. With no bands, or with
    the step switched off, the input comes back unchanged.
    """
    if not enabled or setup is None or not (setup.app_bands or setup.abs_bands):
        return cat
    out_names = setup.app_bands + [f"{b}_abs" for b in setup.abs_bands]
    keep = [c for c in cat.columns if c not in out_names]
    df = cat.select(
        *keep,
        *[nan_to_null(c).alias(f"_c_{c}") for c in COORDS],
        nan_to_null("z_obs").alias("_c_z_obs"),
        nan_to_null("z_true").alias("_c_z_true"),
        scale_column(nan_to_null("abs_mag"), nan_to_null("r_mpc"), nan_to_null("z_true")).alias("_scale"),
        scale_abs_column(nan_to_null("abs_mag")).alias("_scale_abs"),
    )
    if setup.app_bands and setup.igm is not None:
        df = with_igm(df, F.col("_c_z_true"), setup.igm)
    df, app = _lookup_arrays(df, setup, setup.app_bands, F.col("_c_z_obs"), "app")
    df, absl = _lookup_arrays(df, setup, setup.abs_bands, F.lit(z_10pc), "abs")
    cols = []
    for b in setup.app_bands:
        igm = F.col("_igm")[setup.igm.bands.index(b)] if setup.igm is not None else F.lit(1.0)
        cols.append((app[b] * F.col("_scale") * igm).cast("float").alias(b))
    for b in setup.abs_bands:
        cols.append((absl[b] * F.col("_scale_abs")).cast("float").alias(f"{b}_abs"))
    return df.select(*keep, *cols)


def apparent_fluxes(enriched: DataFrame, setup: FluxSetup) -> DataFrame:
    """(gal_id, band, flux) for every apparent band, from the flux step."""
    return stack(enriched, ["gal_id"], {b: b for b in setup.app_bands}, "flux")


def absolute_fluxes(enriched: DataFrame, setup: FluxSetup) -> DataFrame:
    """(gal_id, band, flux) for every absolute band, from the flux step."""
    return stack(enriched, ["gal_id"], {b: f"{b}_abs" for b in setup.abs_bands}, "flux")


# ----------------------------------------------------------------- oracles
# DuckDB SQL over galaxy_catalog.

FLUX_SCALE_SQL = """
WITH cur AS (
  SELECT gal_id,
         CASE WHEN isnan(abs_mag) THEN NULL ELSE abs_mag END AS m,
         CASE WHEN isnan(r_mpc) THEN NULL ELSE r_mpc END AS r,
         CASE WHEN isnan(z_true) THEN NULL ELSE z_true END AS z
  FROM (SELECT DISTINCT * FROM galaxy_catalog)
  QUALIFY row_number() OVER (PARTITION BY gal_id ORDER BY delivered_at DESC) = 1
)
SELECT gal_id,
       CASE WHEN r * (1 + z) > 0
            THEN pow(10, -0.4 * (20.44e0 + m + 5 * (log10(greatest(r * (1 + z), 1e-300) * 1e6) - 1))) END AS scale,
       pow(10, -0.4 * (20.44e0 + m)) AS scale_abs
FROM cur
"""
