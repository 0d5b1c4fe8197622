"""Stored work outlives the application, and changed inputs are noticed."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

from galphot.session import table_state, work_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
BUILD = """
import sys
from pyspark.sql import SparkSession
from galphot.operators.axes import GridAxes
from galphot.plans.grid_store import GridStore, band_fingerprints
from galphot import queries
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
curves = queries.context(spark, sys.argv[2]).inputs.curves()
axes = {"tiny": GridAxes("tiny", (0.0, 1.0), (0.0,), (0.0, 0.25), (0.0, 0.5))}
store = GridStore.default(spark)
wanted = {"cam_g": "tiny", "cam_r": "tiny"}
print("STATUS", *[s for _, _, s in store.status(band_fingerprints(curves, wanted, axes))])
store.build(curves, wanted, axes)
"""


def test_second_application_reuses_the_grids_of_the_first(tmp_path, sf0001):
    def run() -> list[str]:
        env = os.environ | {"PYTHONPATH": ROOT}
        done = subprocess.run([sys.executable, "-c", BUILD, str(tmp_path / "work"), sf0001], env=env, capture_output=True, text=True, timeout=300)
        return next(x for x in done.stdout.splitlines() if x.startswith("STATUS")).split()[1:]

    assert run() == ["build", "build"]
    assert run() == ["reuse", "reuse"]


def test_replaced_table_changes_the_signature(spark, sf0001, tmp_path):
    path = f"{tmp_path}/t.parquet"
    shutil.copyfile(f"{sf0001}/galaxy_catalog.parquet", path)
    before = table_state(spark, path)
    assert before == table_state(spark, path) != ""
    os.utime(path, (1, 1))
    assert table_state(spark, path) != before
    assert table_state(spark, f"{tmp_path}/none.parquet") == ""


def test_work_folder_is_the_configured_one(spark):
    assert work_dir(spark).removeprefix("file://") == spark.conf.get("spark.checkpoint.dir").rstrip("/")
