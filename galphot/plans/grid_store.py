"""Stored flux grids: build each needed band's grid once and reuse it.

The store is one Parquet table partitioned by band, with a fingerprint in every row. The
fingerprint changes whenever anything the grid depends on changes: the band's
filter, the reference filter, the template and dust libraries, the band's axes,
the wavelength grid and the anchor. Bands are built in groups, one Spark job
per group. A band's partition is replaced whole, so only its current grid is stored. A small
file lists the bands whose grids are complete: they are struck off before their group is
written and entered after it, so a band is never taken for whole while it is half
written, and a stopped build resumes with the bands not on the list. One application
builds at a time.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galphot.constants import ANCHOR_FLUX, GRID_N, GRID_START, GRID_STEP, LIB_DUST, LIB_FILTERS, LIB_TEMPLATES, REF_BAND
from galphot.operators.axes import GridAxes, collect_axes
from galphot.operators.grid import StoredGrid, broadcast_library, build_grid
from galphot.session import list_dir, read_marker, rename, work_dir, write_marker


def curve_hashes(curves: DataFrame) -> dict[tuple[str, str], str]:
    """SHA-256 of every curve's sorted samples (one small row per curve)."""
    rows = (
        curves.groupBy("library", "curve_key")
        .agg(
            F.sha2(
                F.concat_ws(
                    ";",
                    F.array_sort(F.collect_list(F.format_string("%.17g:%.17g", "wavelength", "value"))),
                ),
                256,
            ).alias("h")
        )
        .collect()
    )
    return {(r["library"], r["curve_key"]): r["h"] for r in rows}


def band_fingerprints(curves: DataFrame, grid_config: dict[str, str], axes: dict[str, GridAxes]) -> dict[str, str]:
    """Fingerprint of every band's grid."""
    h = curve_hashes(curves)

    def lib_hash(lib: str) -> str:
        items = sorted((k, v) for (lb, k), v in h.items() if lb == lib)
        return hashlib.sha256(repr(items).encode()).hexdigest()

    common = "|".join([
        lib_hash(LIB_TEMPLATES), lib_hash(LIB_DUST), h.get((LIB_FILTERS, REF_BAND), ""),
        f"grid={GRID_START},{GRID_STEP},{GRID_N}", f"anchor={ANCHOR_FLUX!r}",
    ])
    out = {}
    for band, cfg in grid_config.items():
        text = "|".join([common, h.get((LIB_FILTERS, band), ""), axes[cfg].signature()])
        out[band] = hashlib.sha256(text.encode()).hexdigest()[:20]
    return out


@dataclass
class GridStore:
    """A stored grid table below `root`."""

    spark: SparkSession
    root: str

    @classmethod
    def default(cls, spark: SparkSession) -> "GridStore":
        return cls(spark, f"{work_dir(spark)}/flux_grids")

    def grid(self, band: str, fp: str) -> StoredGrid:
        return StoredGrid(f"{self.root}/band={band}", fp)

    def committed(self) -> dict[str, str]:
        """band -> fingerprint of its complete grid."""
        return json.loads(read_marker(self.spark, f"{self.root}/_stored") or "{}")

    def commit(self, grids: dict[str, str | None]) -> None:
        """Enter these bands as complete, or strike off those with None."""
        now = {b: fp for b, fp in (self.committed() | grids).items() if fp}
        write_marker(self.spark, f"{self.root}/_stored", json.dumps(now))

    def _name_files(self, band: str) -> None:
        """Put the band's folder before its files' names: a task calls its files in all folders the same,
        and executors fetch those of many bands into one."""
        folder = self.grid(band, "").path
        for name in list_dir(self.spark, folder):
            if name.startswith("part-"):
                rename(self.spark, f"{folder}/{name}", f"{folder}/{folder.rsplit('/', 1)[1].replace('=', '-')}-{name}")

    def status(self, wanted: dict[str, str]) -> list[tuple[str, str, str]]:
        """(band, fingerprint, status) with status 'reuse', 'stale' (stored only
        under another fingerprint) or 'build'."""
        have = self.committed()
        out = []
        for band in sorted(wanted):
            fp = wanted[band]
            if have.get(band) == fp:
                st = "reuse"
            elif band in have:
                st = "stale"
            else:
                st = "build"
            out.append((band, fp, st))
        return out

    def build(self, curves: DataFrame, grid_config: dict[str, str], axes: dict[str, GridAxes],
              group_size: int = 32) -> dict[str, str]:
        """Build every band not stored under its current fingerprint.

        Returns band -> fingerprint for all bands of `grid_config`.
        """
        fps = band_fingerprints(curves, grid_config, axes)
        todo = [b for b, fp, st in self.status(fps) if st != "reuse"]
        if todo:
            lib_bc = broadcast_library(self.spark, curves)
            by_cfg: dict[str, list[str]] = {}
            for b in todo:
                by_cfg.setdefault(grid_config[b], []).append(b)
            for cfg, bands in sorted(by_cfg.items()):
                for g in range(0, len(bands), group_size):
                    group = bands[g:g + group_size]
                    df = build_grid(self.spark, lib_bc, axes[cfg], group)
                    self.commit(dict.fromkeys(group))
                    fp_col = F.create_map(*[x for b in group for x in (F.lit(b), F.lit(fps[b]))])
                    (
                        df.withColumn("fingerprint", fp_col[F.col("band")])
                        .repartition("band", F.floor(F.col("i_sed") / 4))
                        .write.mode("overwrite")
                        .option("partitionOverwriteMode", "dynamic")
                        .partitionBy("band")
                        .parquet(self.root)
                    )
                    for b in group:
                        self._name_files(b)
                    self.commit({b: fps[b] for b in group})
        return fps

    def read(self, fps: dict[str, str]) -> DataFrame:
        """The stored grids of the given bands under their fingerprints."""
        df = self.spark.read.parquet(self.root)
        keep = None
        for b, fp in fps.items():
            c = (F.col("band") == b) & (F.col("fingerprint") == fp)
            keep = c if keep is None else keep | c
        return df.filter(keep).select("band", "i_sed", "i_ext", "i_ebv", "i_z", "flux", "fingerprint")


def grid_plan(spark: SparkSession, curves: DataFrame, selected: DataFrame, axes_df: DataFrame):
    """(grid_config per band, axes per config) from select_bands and grid_axes."""
    grid_config = {r["band"]: r["grid_config"] for r in selected.select("band", "grid_config").distinct().collect()}
    axes = collect_axes(axes_df)
    missing = {c for c in grid_config.values() if c not in axes}
    if missing:
        raise ValueError(f"configuration sets without grid axes: {sorted(missing)}")
    return grid_config, axes


def ensure_grids(spark: SparkSession, curves: DataFrame, selected: DataFrame, axes_df: DataFrame,
                 store: GridStore | None = None):
    """Build or reuse every needed band's grid. Returns (store, fingerprints,
    grid_config, axes)."""
    store = store or GridStore.default(spark)
    grid_config, axes = grid_plan(spark, curves, selected, axes_df)
    fps = store.build(curves, grid_config, axes)
    return store, fps, grid_config, axes


def grid_store_report(spark: SparkSession, curves: DataFrame, selected: DataFrame, axes_df: DataFrame,
                      store: GridStore | None = None) -> DataFrame:
    """Which stored grids can be reused and which bands must still be built."""
    store = store or GridStore.default(spark)
    grid_config, axes = grid_plan(spark, curves, selected, axes_df)
    fps = band_fingerprints(curves, grid_config, axes)
    rows = [
        (b, grid_config[b], fp, st, axes[grid_config[b]].n_nodes)
        for b, fp, st in store.status(fps)
    ]
    return spark.createDataFrame(
        rows, "band string, grid_config string, fingerprint string, status string, n_nodes bigint"
    )
