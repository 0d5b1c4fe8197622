"""The grid store: bands are built once, reused under the same fingerprint,
and only a band whose inputs changed is rebuilt, whole."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from galphot import queries
from galphot.operators.axes import GridAxes
from galphot.operators.grid import lookup_udf
from galphot.plans import grid_store
from galphot.plans.grid_store import GridStore, band_fingerprints


def test_store_reuses_and_rebuilds_only_changed_bands(spark, sf0001):
    curves = queries.context(spark, sf0001).inputs.curves()
    axes = {"tiny": GridAxes("tiny", (0.0, 1.0, 2.0), (0.0, 1.0), (0.0, 0.25), (0.0, 0.5, 1.0))}
    bands = ["cam_g", "cam_r", "ref_r01"]
    grid_config = {b: "tiny" for b in bands}
    store = GridStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/grids")

    fps = band_fingerprints(curves, grid_config, axes)
    assert {st for _, _, st in store.status(fps)} == {"build"}
    store.build(curves, grid_config, axes)
    assert {st for _, _, st in store.status(fps)} == {"reuse"}
    first = store.read(fps).toPandas()
    assert len(first) == len(bands) * 3 * 2 * 2 * 3
    assert not first.duplicated(["band", "i_sed", "i_ext", "i_ebv", "i_z"]).any()

    # A changed filter curve changes only its own band's fingerprint.
    changed = curves.withColumn(
        "value",
        F.when((F.col("library") == "filters") & (F.col("curve_key") == "cam_g"), F.col("value") * 0.5).otherwise(
            F.col("value")
        ),
    )
    fps2 = band_fingerprints(changed, grid_config, axes)
    status = {b: st for b, _, st in store.status(fps2)}
    assert status == {"cam_g": "stale", "cam_r": "reuse", "ref_r01": "reuse"}
    store.build(changed, grid_config, axes)
    second = store.read(fps2).toPandas()
    assert len(second) == len(first)
    # Fluxes are relative to the band's own mean, so halving the filter leaves
    # them unchanged; the band is still rebuilt under its new fingerprint.
    assert set(second[second.band == "cam_g"].fingerprint) == {fps2["cam_g"]}
    assert fps2["cam_g"] != fps["cam_g"] and fps2["cam_r"] == fps["cam_r"]

    # Only the current grids are stored.
    stored = store.spark.read.parquet(store.root).select("band", "fingerprint").distinct().collect()
    assert {tuple(r) for r in stored} == set(fps2.items()) and store.committed() == fps2


def test_a_stopped_build_goes_on_with_the_bands_not_complete(spark, sf0001, monkeypatch):
    curves = queries.context(spark, sf0001).inputs.curves()
    axes = {"tiny": GridAxes("tiny", (0.0, 1.0), (0.0, 1.0), (0.0, 0.25), (0.0, 0.5))}
    grid_config = {b: "tiny" for b in ("cam_g", "cam_r", "ref_r01")}
    store = GridStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/grids")
    build, groups = grid_store.build_grid, []

    def stops_at_the_second(spark, lib, ax, group):
        groups.append(group)
        if len(groups) == 2:
            raise RuntimeError("stopped")
        return build(spark, lib, ax, group)

    monkeypatch.setattr(grid_store, "build_grid", stops_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        store.build(curves, grid_config, axes, group_size=1)
    assert set(store.committed()) == {"cam_g"}
    fps = store.build(curves, grid_config, axes, group_size=1)
    assert store.committed() == fps and groups == [["cam_g"], ["cam_r"], ["cam_r"], ["ref_r01"]]


def test_lookups_read_grids_that_the_driver_never_holds(spark, sf0001, monkeypatch):
    curves = queries.context(spark, sf0001).inputs.curves()
    ax = GridAxes("tiny", (0.0, 1.0, 2.0), (0.0, 1.0), (0.0, 0.25), (0.0, 0.5, 1.0))
    bands = ["cam_g", "cam_r"]
    store = GridStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/grids")
    fps = store.build(curves, dict.fromkeys(bands, "tiny"), {"tiny": ax})
    nodes = store.read(fps)
    monkeypatch.setattr(type(nodes), "toArrow", None)
    found = lookup_udf([store.grid(b, fps[b]) for b in bands], ax)
    sed, ext, ebv, z = (F.element_at(F.array(*map(F.lit, ax.axis(a))), F.col(i) + 1) for a, i in (("sed", "i_sed"), ("ext", "i_ext"), ("ebv", "i_ebv"), ("z_obs", "i_z")))
    rows = nodes.select("band", "flux", found(sed, ext, ebv, z).alias("g")).collect()
    assert len(rows) == 2 * 36
    for r in rows:
        assert r.g[bands.index(r.band)] == pytest.approx(r.flux, rel=1e-12)
