"""Flux grids: exact reference-galaxy fluxes on a 4-D node grid, and lookups.

A band's grid holds, at every node (sed, ext, ebv, z_obs) of its configuration
set's axes, the flux of a CENTRAL galaxy with absolute magnitude plus distance
modulus -20.44 (F13). A galaxy's own flux is then a multilinear lookup scaled
by its magnitude and distance.

Build: the (sed, ext, ebv) combinations are spread over tasks; each task builds
its dusty spectra once and multiplies them by one shift-and-integrate matrix per
band, giving every z of the axis (see `spectral.grid_node_fluxes`).

Lookup: the catalogue is never shuffled. A vectorised UDF gathers the 16 cell
corners of every galaxy from dense grid files that the workers of an executor
map into memory, so a machine holds one copy and only the parts in use.
"""

from __future__ import annotations

import fcntl
import hashlib
import itertools
import math
import os
import uuid
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyarrow.parquet import ParquetFile
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galphot.constants import ANCHOR_FLUX, COMMON_GRID, LIB_DUST, LIB_FILTERS, LIB_TEMPLATES, REF_BAND, WavelengthGrid
from galphot.functions.columns import nan_to_null
from galphot.operators.axes import GridAxes
from galphot.operators.resample import resample_curves
from galphot.operators.spectral import MAX_LIBRARY_BYTES, CurveArrays, grid_node_fluxes
from galphot.session import list_dir, ship_package


class StoredGrid(NamedTuple):
    """A grid's folder, and the fingerprint of what it was built from."""

    path: str
    fingerprint: str


GRID_SCHEMA = T.StructType([
    T.StructField("band", T.StringType()),
    T.StructField("i_sed", T.IntegerType()),
    T.StructField("i_ext", T.IntegerType()),
    T.StructField("i_ebv", T.IntegerType()),
    T.StructField("i_z", T.IntegerType()),
    T.StructField("flux", T.DoubleType()),
])


def curve_arrays(curves: DataFrame, grid: WavelengthGrid = COMMON_GRID) -> CurveArrays:
    """Dense copies of the curve libraries on a wavelength grid.

    The libraries are bounded (curves x grid samples); their size is checked
    before they are read to the driver for broadcasting.
    """
    counts = curves.groupBy("library").agg(F.count_distinct("curve_key").alias("n")).collect()
    n_curves = sum(r["n"] for r in counts)
    if n_curves * grid.n * 8 > MAX_LIBRARY_BYTES:
        raise ValueError(f"curve libraries too large to ship: {n_curves} curves")
    pdf = resample_curves(curves, grid).select("library", "curve_key", "i", "value").toPandas()
    ids = curves.filter(F.col("library") != LIB_FILTERS).select("library", "curve_id").distinct().toPandas()

    def numbered(lib: str) -> np.ndarray:
        lib_ids = ids[ids.library == lib].curve_id
        n = int(lib_ids.max()) + 1 if len(lib_ids) else 0
        arr = np.zeros((n, grid.n))
        part = pdf[pdf.library == lib]
        arr[part.curve_key.astype(int).to_numpy(), part.i.to_numpy()] = part.value.to_numpy()
        return arr

    filters = {}
    band_names = curves.filter(F.col("library") == LIB_FILTERS).select("curve_key").distinct().toPandas().curve_key
    for b in band_names:
        arr = np.zeros(grid.n)
        part = pdf[(pdf.library == LIB_FILTERS) & (pdf.curve_key == b)]
        arr[part.i.to_numpy()] = part.value.to_numpy()
        filters[b] = arr
    return CurveArrays(numbered(LIB_TEMPLATES), numbered(LIB_DUST), filters, grid)


def combo_table(spark: SparkSession, ax: GridAxes, per_task: int = 24) -> DataFrame:
    """(i_sed, i_ext, i_ebv, sed, ext, ebv): the grid's rows without z, spread
    evenly over tasks."""
    n_sed, n_ext, n_ebv, _ = ax.shape
    n = n_sed * n_ext * n_ebv
    parts = max(1, (n + per_task - 1) // per_task)
    idx = F.col("id")

    def val(values, i):
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), i + 1)

    i_ebv = (idx % n_ebv).cast("int")
    i_ext = (F.floor(idx / F.lit(n_ebv)) % n_ext).cast("int")
    i_sed = F.floor(idx / F.lit(n_ebv * n_ext)).cast("int")
    return spark.range(0, n, numPartitions=parts).select(
        i_sed.alias("i_sed"), i_ext.alias("i_ext"), i_ebv.alias("i_ebv")
    ).select(
        "i_sed", "i_ext", "i_ebv",
        val(ax.sed, F.col("i_sed")).alias("sed"),
        val(ax.ext, F.col("i_ext")).alias("ext"),
        val(ax.ebv, F.col("i_ebv")).alias("ebv"),
    )


def build_grid(spark: SparkSession, lib_bc, ax: GridAxes, bands: list[str],
               ref: str = REF_BAND, anchor: float = ANCHOR_FLUX, per_task: int = 24) -> DataFrame:
    """Flux grid of `bands` on one configuration set's axes (lazy DataFrame).

    `lib_bc` is a broadcast `CurveArrays`. One row per band and node; NULL where
    the flux is undefined.
    """
    ship_package(spark)
    zs = np.asarray(ax.z_obs, dtype=np.float64)
    bands = list(bands)

    def run(batches):
        lib = lib_bc.value
        n_z = len(zs)
        for pdf in batches:
            if pdf.empty:
                continue
            fl = grid_node_fluxes(
                lib, ref, bands, pdf.sed.to_numpy(), pdf.ext.to_numpy(), pdf.ebv.to_numpy(), zs, anchor
            )
            m = len(pdf)
            for bi, b in enumerate(bands):
                yield pd.DataFrame({
                    "band": b,
                    "i_sed": np.repeat(pdf.i_sed.to_numpy(), n_z).astype(np.int32),
                    "i_ext": np.repeat(pdf.i_ext.to_numpy(), n_z).astype(np.int32),
                    "i_ebv": np.repeat(pdf.i_ebv.to_numpy(), n_z).astype(np.int32),
                    "i_z": np.tile(np.arange(n_z, dtype=np.int32), m),
                    "flux": fl[bi].reshape(-1),
                })

    return combo_table(spark, ax, per_task).mapInPandas(run, GRID_SCHEMA)


def broadcast_library(spark: SparkSession, curves: DataFrame, grid: WavelengthGrid = COMMON_GRID):
    lib = curve_arrays(curves, grid)
    if REF_BAND not in lib.filters:
        raise ValueError(f"reference filter {REF_BAND} is missing")
    return spark.sparkContext.broadcast(lib)


# ---------------------------------------------------------------- lookups

_SHARED: set[tuple[str, str]] = set()
_OPEN: dict[tuple[tuple[str, ...], ...], np.ndarray] = {}


def share_grid(spark: SparkSession, grid: StoredGrid) -> tuple[str, ...]:
    """Have the executors fetch a stored band grid's files; returns the files' names, which no other grid has."""
    app = spark.sparkContext.applicationId
    names = tuple(sorted(n for n in list_dir(spark, grid.path) if n.endswith(".parquet")))
    for name in names:
        if (app, name) not in _SHARED:
            spark.sparkContext.addFile(f"{grid.path}/{name}")
            _SHARED.add((app, name))
    return names


def open_grids(shared: tuple[tuple[str, ...], ...], shape: tuple[int, int, int, int]) -> np.ndarray:
    """Shared grids of one shape as a matrix [node, grid] (NaN: undefined), mapped once per Python worker.

    A node's values lie side by side, so a lookup reaches into memory once for all grids. The first worker of
    an executor to need these grids writes them as one dense file while the others wait; all of them map it
    into memory and so share it.
    """
    if shared not in _OPEN:
        path = SparkFiles.get(f"{hashlib.sha256(repr(shared).encode()).hexdigest()}.npy")
        with open(f"{path}.lock", "w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            if not os.path.exists(path):
                part = f"{path}.{uuid.uuid4().hex}"
                dense = np.lib.format.open_memmap(part, "w+", np.float64, (math.prod(shape), len(shared)))
                for i, names in enumerate(shared):
                    values = np.full(shape, np.nan)
                    for name in names:
                        nodes = ParquetFile(SparkFiles.get(name)).read(["i_sed", "i_ext", "i_ebv", "i_z", "flux"])
                        values[tuple(nodes[c].to_numpy() for c in nodes.column_names[:4])] = nodes["flux"].to_numpy()
                    dense[:, i] = values.reshape(-1)
                dense.flush()
                os.replace(part, path)
        _OPEN[shared] = np.asarray(np.load(path, mmap_mode="r"))
    return _OPEN[shared]


def cell(axis: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell index and weight on one axis: k = largest index with v_k <= x,
    clamped to [0, n-2]; t = (x - v_k)/(v_{k+1} - v_k), not clamped."""
    n = len(axis)
    if n == 1:
        return np.zeros(len(x), dtype=np.int64), np.zeros(len(x))
    xs = np.nan_to_num(x, nan=axis[0])
    k = np.clip(np.searchsorted(axis, xs, side="right") - 1, 0, n - 2)
    t = (x - axis[k]) / (axis[k + 1] - axis[k])
    return k, t


# Rows interpolated at a time, so that their values stay in the processor's cache.
LOOKUP_ROWS = 1024


def multilinear(grids: np.ndarray, axes: list[np.ndarray], coords: list[np.ndarray]) -> np.ndarray:
    """Multilinear interpolation (extrapolating outside) of grids [node, grid], last axis
    fastest, at rows of 4 coordinates; NaN coordinates give NaN. Returns [grid, row]."""
    cells, n = [cell(a, c) for a, c in zip(axes, coords)], len(coords[0])
    corners = []
    for corner in itertools.product((0, 1), repeat=len(axes)):
        weight, at = np.ones(n), np.zeros(n, np.int64)
        for axis, bit, (k, t) in zip(axes, corner, cells):
            weight = weight * (t if bit else 1.0 - t)
            at = at * len(axis) + np.minimum(k + bit, len(axis) - 1)
        corners.append((weight[:, None], at))
    out = np.zeros((n, grids.shape[1]))
    memory = np.empty((LOOKUP_ROWS, grids.shape[1]))
    for first in range(0, n, LOOKUP_ROWS):
        rows = slice(first, min(first + LOOKUP_ROWS, n))
        values = memory[:rows.stop - first]
        for weight, at in corners:
            grids.take(at[rows], axis=0, mode="clip", out=values)
            values *= weight[rows]
            out[rows] += values
    return np.ascontiguousarray(out.T)


def lookup_udf(grids: list[StoredGrid], ax: GridAxes, mixed: bool = False):
    """Pandas UDF: the value of every stored grid, in the order given, as the
    fields of a struct (see `looked_up`).

    Arguments: sed, ext, ebv, z. If `mixed`: sed_1, ext_1, ebv_1, sed_2, ext_2, ebv_2,
    frac_1, z, for frac_1 * G(component 1) + (1 - frac_1) * G(component 2); a NULL
    term gives NULL for every band, even a component of weight 0.
    """
    spark = SparkSession.getActiveSession()
    ship_package(spark)
    shared, shape = tuple(share_grid(spark, g) for g in grids), ax.shape
    axes = [np.asarray(ax.axis(a), dtype=np.float64) for a in ("sed", "ext", "ebv", "z_obs")]
    fields = [f"g{i}" for i in range(len(shared))]

    def lookup(*columns: pd.Series) -> pd.DataFrame:
        dense = open_grids(shared, shape)
        *own, z = (c.to_numpy(dtype=np.float64, na_value=np.nan) for c in columns)
        values = multilinear(dense, axes, [*own[:3], z])
        if mixed:
            values = own[6] * values + (1.0 - own[6]) * multilinear(dense, axes, [*own[3:6], z])
        return pd.DataFrame(dict(zip(fields, values)))

    return F.pandas_udf(lookup, T.StructType([T.StructField(f, T.DoubleType()) for f in fields]))


def looked_up(column: str, i: int) -> Column:
    """The value of the i-th grid in a column of `lookup_udf`; NULL where undefined."""
    return nan_to_null(F.col(column)[f"g{i}"])
