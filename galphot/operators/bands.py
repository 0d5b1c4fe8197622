"""Band configuration: which filters need apparent and absolute fluxes, and
which configuration set's axes build each band's grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galphot.constants import LIB_FILTERS
from galphot.functions.columns import clean_text
from galphot.sources.curves import band_of

FRAMES = ("apparent", "absolute")
MEDIA = ("air", "vacuum")


def normalize_band_config(config: DataFrame) -> DataFrame:
    """Trim config and band; trim and lower-case frame and medium."""
    return config.select(
        clean_text("config").alias("config"),
        F.col("config_order"),
        clean_text("band").alias("band"),
        F.lower(clean_text("frame")).alias("frame"),
        F.lower(clean_text("medium")).alias("medium"),
    )


def filter_bands(lines: DataFrame) -> DataFrame:
    """Bands that have a file in the filters library (valid or not)."""
    return (
        lines.filter(F.col("library") == LIB_FILTERS)
        .select(band_of(F.col("file_name")).alias("band"))
        .distinct()
    )


def validate_band_config(config: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct (config, band, frame, problem)."""
    norm = normalize_band_config(config)
    known = filter_bands(lines).withColumn("_known", F.lit(True))
    by_set = Window.partitionBy("config", "band", "frame")
    by_row = Window.partitionBy("config", "config_order", "band", "frame", "medium")
    rows = (
        norm.join(known, "band", "left")
        .withColumn("_n_air", F.sum((F.col("medium") == "air").cast("int")).over(by_set))
        .withColumn("_n_vac", F.sum((F.col("medium") == "vacuum").cast("int")).over(by_set))
        .withColumn("_n_same", F.count(F.lit(1)).over(by_row))
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_known").isNull(), F.lit("unknown_band")),
            F.when((F.col("_n_air") > 0) & (F.col("_n_vac") > 0), F.lit("air_and_vacuum")),
            F.when(~F.col("frame").isin(*FRAMES), F.lit("bad_frame")),
            F.when(~F.col("medium").isin(*MEDIA), F.lit("bad_medium")),
            F.when(F.col("_n_same") > 1, F.lit("repeated")),
        )
    )
    return (
        rows.select("config", "band", "frame", F.explode(problems).alias("problem"))
        .distinct()
    )


def check_band_config(config: DataFrame, lines: DataFrame) -> None:
    """Fail when a set lists a band in one frame as both air and vacuum."""
    bad = (
        validate_band_config(config, lines)
        .filter(F.col("problem") == "air_and_vacuum")
        .orderBy("config", "band", "frame")
        .collect()
    )
    if bad:
        items = ", ".join(f"{r['config']}/{r['band']}/{r['frame']}" for r in bad)
        raise ValueError(f"bands listed as both air and vacuum: {items}")


def select_bands(config: DataFrame, lines: DataFrame, check: bool = True) -> DataFrame:
    """(band, frame, grid_config): one row per band and frame listed by any set,
    for bands with a filter file; grid_config is the set with the greatest
    config_order among those listing the band in either frame."""
    if check:
        check_band_config(config, lines)
    norm = normalize_band_config(config).filter(F.col("frame").isin(*FRAMES))
    known = filter_bands(lines)
    listed = norm.join(known, "band", "left_semi")
    grid_cfg = listed.groupBy("band").agg(
        F.max_by("config", F.struct("config_order", "config")).alias("grid_config")
    )
    return listed.select("band", "frame").distinct().join(grid_cfg, "band")


# ----------------------------------------------------------------- oracles
# DuckDB SQL over band_config and curve_files, stating what the queries return.

_NORM_CONFIG_SQL = (
    "SELECT regexp_replace(config, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS config, config_order, "
    "regexp_replace(band, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS band, "
    "lower(regexp_replace(frame, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS frame, "
    "lower(regexp_replace(medium, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS medium FROM band_config"
)
_KNOWN_BANDS_SQL = (
    "SELECT DISTINCT regexp_replace(file_name, '\\.[^.]*$', '') AS band FROM curve_files WHERE library = 'filters'"
)

VALIDATE_BAND_CONFIG_SQL = (
    "WITH n AS (" + _NORM_CONFIG_SQL + "), k AS (" + _KNOWN_BANDS_SQL + "), "
    "r AS (SELECT n.*, "
    "count(*) FILTER (WHERE medium = 'air') OVER (PARTITION BY config, band, frame) AS n_air, "
    "count(*) FILTER (WHERE medium = 'vacuum') OVER (PARTITION BY config, band, frame) AS n_vac, "
    "count(*) OVER (PARTITION BY config, config_order, band, frame, medium) AS n_same, "
    "band IN (SELECT band FROM k) AS known FROM n) "
    "SELECT DISTINCT config, band, frame, problem FROM ("
    "SELECT config, band, frame, 'unknown_band' AS problem FROM r WHERE NOT known UNION ALL "
    "SELECT config, band, frame, 'air_and_vacuum' FROM r WHERE n_air > 0 AND n_vac > 0 UNION ALL "
    "SELECT config, band, frame, 'bad_frame' FROM r WHERE frame NOT IN ('apparent', 'absolute') UNION ALL "
    "SELECT config, band, frame, 'bad_medium' FROM r WHERE medium NOT IN ('air', 'vacuum') UNION ALL "
    "SELECT config, band, frame, 'repeated' FROM r WHERE n_same > 1)"
)

SELECT_BANDS_SQL = (
    "WITH n AS (" + _NORM_CONFIG_SQL + "), k AS (" + _KNOWN_BANDS_SQL + "), "
    "l AS (SELECT * FROM n WHERE frame IN ('apparent', 'absolute') AND band IN (SELECT band FROM k)), "
    "g AS (SELECT band, arg_max(config, (config_order, config)) AS grid_config FROM l GROUP BY band) "
    "SELECT DISTINCT l.band, l.frame, g.grid_config FROM l JOIN g USING (band)"
)
