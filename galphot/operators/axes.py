"""Grid axes: node tables and cell-centre axes of each configuration set.

Axis tables are configuration, not data: a few thousand points at most. They
are read once into `GridAxes` values on the driver, which drive node
generation and the arithmetic that finds a galaxy's grid cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galphot.constants import GRID_AXES

# Axes listed in the configuration but not used by any flux grid.
UNUSED_AXES = ("abs_mag", "el_z_obs", "el_abs_mag")
# Hard limit on the points of one axis read to the driver.
MAX_AXIS_POINTS = 100_000


@dataclass(frozen=True)
class GridAxes:
    """Node values of the four grid axes of one configuration set."""

    config: str
    sed: tuple[float, ...]
    ext: tuple[float, ...]
    ebv: tuple[float, ...]
    z_obs: tuple[float, ...]

    def axis(self, name: str) -> tuple[float, ...]:
        return getattr(self, name)

    @property
    def shape(self) -> tuple[int, int, int, int]:
        return (len(self.sed), len(self.ext), len(self.ebv), len(self.z_obs))

    @property
    def n_nodes(self) -> int:
        a, b, c, d = self.shape
        return a * b * c * d

    def replace_axis(self, name: str, values) -> "GridAxes":
        d = {k: self.axis(k) for k in GRID_AXES}
        d[name] = tuple(float(v) for v in values)
        return GridAxes(self.config, **d)

    def signature(self) -> str:
        return ";".join(
            f"{k}=" + ",".join(repr(float(v)) for v in self.axis(k)) for k in GRID_AXES
        )


def clean_axes(axes: DataFrame) -> DataFrame:
    """Distinct axis points (the table may repeat a row)."""
    return axes.select("config", "axis", "position", "value").distinct()


def collect_axes(axes: DataFrame) -> dict[str, GridAxes]:
    """Read the grid axes of every configuration set (a bounded table)."""
    rows = (
        clean_axes(axes)
        .filter(F.col("axis").isin(*GRID_AXES))
        .groupBy("config", "axis")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("value")).alias("values"))
        .collect()
    )
    by_cfg: dict[str, dict[str, tuple[float, ...]]] = {}
    for r in rows:
        if r["n"] > MAX_AXIS_POINTS:
            raise ValueError(f"axis {r['config']}/{r['axis']} has {r['n']} points")
        by_cfg.setdefault(r["config"], {})[r["axis"]] = tuple(float(v) for v in r["values"])
    out = {}
    for cfg, d in by_cfg.items():
        if all(a in d for a in GRID_AXES):
            out[cfg] = GridAxes(cfg, *(d[a] for a in GRID_AXES))
    return out


def node_table(spark: SparkSession, ax: GridAxes, partitions: int | None = None) -> DataFrame:
    """All nodes of one grid: (config, i_sed, i_ext, i_ebv, i_z, sed, ext, ebv, z_obs).

    Rows are generated from a range of flat node numbers (last axis fastest) and
    decoded by arithmetic, so no join multiplies rows; axis values come from
    literal arrays.
    """
    n_sed, n_ext, n_ebv, n_z = ax.shape
    if partitions is None:
        partitions = ax.n_nodes // 200_000 + 1
    idx = F.col("id")
    i_z = (idx % n_z).cast("int")
    i_ebv = (F.floor(idx / F.lit(n_z)) % n_ebv).cast("int")
    i_ext = (F.floor(idx / F.lit(n_z * n_ebv)) % n_ext).cast("int")
    i_sed = F.floor(idx / F.lit(n_z * n_ebv * n_ext)).cast("int")

    def val(values, i):
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), i + 1)

    return (
        spark.range(0, ax.n_nodes, numPartitions=partitions)
        .select(i_sed.alias("i_sed"), i_ext.alias("i_ext"), i_ebv.alias("i_ebv"), i_z.alias("i_z"))
        .select(
            F.lit(ax.config).alias("config"),
            "i_sed", "i_ext", "i_ebv", "i_z",
            val(ax.sed, F.col("i_sed")).alias("sed"),
            val(ax.ext, F.col("i_ext")).alias("ext"),
            val(ax.ebv, F.col("i_ebv")).alias("ebv"),
            val(ax.z_obs, F.col("i_z")).alias("z_obs"),
        )
    )


def grid_nodes(spark: SparkSession, axes: DataFrame) -> DataFrame:
    """Node tables of every configuration set, unioned."""
    all_axes = collect_axes(axes)
    out = None
    for cfg in sorted(all_axes):
        t = node_table(spark, all_axes[cfg])
        out = t if out is None else out.unionByName(t)
    return out


def grid_axis_centres(axes: DataFrame) -> DataFrame:
    """'edge', 'centre' and 'all' point lists of every config and axis.

    Centres are midpoints of consecutive edges, except on ext, which keeps its
    edges (a dust-curve id has no midpoint); 'all' merges edges and centres.
    """
    pts = clean_axes(axes).select("config", "axis", "value").distinct()
    w = Window.partitionBy("config", "axis").orderBy("value")
    nxt = F.lead("value").over(w)
    mids = pts.select(
        "config", "axis",
        F.when(F.col("axis") == "ext", F.col("value")).otherwise((F.col("value") + nxt) / 2).alias("value"),
        F.when(F.col("axis") == "ext", F.lit(True)).otherwise(nxt.isNotNull()).alias("_keep"),
    ).filter("_keep").drop("_keep")
    edge = pts.withColumn("kind", F.lit("edge"))
    centre = mids.withColumn("kind", F.lit("centre"))
    all_pts = pts.unionByName(mids.filter(F.col("axis") != "ext")).distinct().withColumn(
        "kind", F.lit("all")
    )
    lists = edge.unionByName(centre).unionByName(all_pts)
    wk = Window.partitionBy("config", "axis", "kind").orderBy("value")
    return lists.select(
        "config", "axis", "kind",
        (F.row_number().over(wk) - 1).cast("int").alias("position"),
        "value",
    )


# ----------------------------------------------------------------- oracles
# DuckDB SQL over grid_axes, stating what the queries return.

GRID_AXIS_CENTRES_SQL = """
WITH p AS (SELECT DISTINCT config, axis, value FROM grid_axes),
m AS (
  SELECT config, axis,
         CASE WHEN axis = 'ext' THEN value
              ELSE (value + lead(value) OVER (PARTITION BY config, axis ORDER BY value)) / 2 END AS value,
         axis = 'ext' OR lead(value) OVER (PARTITION BY config, axis ORDER BY value) IS NOT NULL AS keep
  FROM p
),
lists AS (
  SELECT config, axis, 'edge' AS kind, value FROM p
  UNION ALL SELECT config, axis, 'centre', value FROM m WHERE keep
  UNION ALL SELECT DISTINCT config, axis, 'all', value
            FROM (SELECT config, axis, value FROM p UNION ALL SELECT config, axis, value FROM m WHERE keep AND axis <> 'ext')
)
SELECT config, axis, kind,
       CAST(row_number() OVER (PARTITION BY config, axis, kind ORDER BY value) - 1 AS INT) AS position, value
FROM lists
"""

GRID_NODES_SQL = """
WITH a AS (SELECT DISTINCT config, axis, position, value FROM grid_axes),
r AS (SELECT config, axis, value,
             CAST(row_number() OVER (PARTITION BY config, axis ORDER BY value) - 1 AS INT) AS i FROM a)
SELECT s.config, s.i AS i_sed, e.i AS i_ext, b.i AS i_ebv, z.i AS i_z,
       s.value AS sed, e.value AS ext, b.value AS ebv, z.value AS z_obs
FROM r s JOIN r e ON e.config = s.config AND e.axis = 'ext'
         JOIN r b ON b.config = s.config AND b.axis = 'ebv'
         JOIN r z ON z.config = s.config AND z.axis = 'z_obs'
WHERE s.axis = 'sed'
"""
