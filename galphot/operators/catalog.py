"""Catalogue deliveries: merging, validation and delivery reports.

The catalogue arrives as deliveries: a galaxy may come more than once (whole
repeats, or corrected versions with a later `delivered_at`). The flux jobs work
on the current catalogue, one row per galaxy, cleaned by `validate_catalog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.constants import KINDS
from galphot.functions.columns import clean_text, nan_to_null

CATALOG_COLUMNS = (
    "gal_id", "halo_id", "healpix_id", "kind", "sed_1", "sed_2", "ext_1", "ext_2",
    "ebv_1", "ebv_2", "frac_1", "z_obs", "z_true", "r_mpc", "abs_mag", "mw_ebv",
    "batch_id", "delivered_at",
)
DOUBLE_COLUMNS = (
    "sed_1", "sed_2", "ext_1", "ext_2", "ebv_1", "ebv_2", "frac_1", "z_obs",
    "z_true", "r_mpc", "abs_mag", "mw_ebv",
)
# Columns a clean row must have for the flux jobs.
REQUIRED_COLUMNS = (
    "sed_1", "sed_2", "ext_1", "ext_2", "ebv_1", "ebv_2", "frac_1", "z_obs",
    "z_true", "r_mpc", "abs_mag",
)


def merge_catalog_deliveries(deliveries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Upsert deliveries: one row per gal_id, its latest delivered version.

    The latest version is the greatest struct (delivered_at, other columns), so
    the choice among different rows sharing the greatest delivered_at is
    deterministic, and the result does not depend on the order or repetition of
    deliveries. One shuffle on gal_id; ids are unique after the merge, so the
    shuffle has no hot key.

    `partitions` fixes the number of shuffle partitions (hash of gal_id),
    which adaptive execution leaves as they are: CPU-heavy steps downstream
    need partitions sized by rows, not by bytes.
    """
    others = [c for c in deliveries.columns if c not in ("gal_id", "delivered_at")]
    latest = F.max(F.struct("delivered_at", *others)).alias("v")
    if partitions:
        deliveries = deliveries.repartition(partitions, "gal_id")
    merged = deliveries.groupBy("gal_id").agg(latest)
    return merged.select("gal_id", *[F.col(f"v.{c}").alias(c) for c in others + ["delivered_at"]]).select(
        *deliveries.columns
    )


def normalize_catalog(cat: DataFrame) -> DataFrame:
    """Normalise kind (trimmed, upper case) and turn every NaN into NULL."""
    cols = []
    for c in cat.columns:
        if c == "kind":
            cols.append(F.upper(clean_text("kind")).alias("kind"))
        elif c in DOUBLE_COLUMNS:
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return cat.select(*cols)


def reject_reason() -> F.Column:
    """Why a normalised row cannot be used by the flux jobs; NULL if it can."""
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (
        F.when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), F.lit("bad_kind"))
        .when(missing, F.lit("missing_value"))
    )


def validate_catalog(current: DataFrame) -> DataFrame:
    """Normalised current catalogue with a `reason` column (NULL for clean rows)."""
    return normalize_catalog(current).withColumn("reason", reject_reason())


def clean_catalog(validated: DataFrame) -> DataFrame:
    """Rows of `validate_catalog` without a reason, without the reason column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def quarantined_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def changed_galaxies(deliveries: DataFrame, since: str) -> DataFrame:
    """What deliveries from `since` (a UTC time) on changed among the clean galaxies: the
    catalogue's columns and `change`, 'added', 'changed' or 'withdrawn' (its latest version
    is invalid; the row is the one before). One shuffle on gal_id; galaxies without a new
    version leave right after it."""
    others = [c for c in deliveries.columns if c not in ("gal_id", "delivered_at")]
    version = F.struct("delivered_at", *others)
    old = F.unix_micros("delivered_at") < F.unix_micros(F.to_timestamp(F.lit(f"{since}+00:00")))
    pairs = deliveries.groupBy("gal_id").agg(F.max(version).alias("new"), F.max(F.when(old, version)).alias("old")).filter(
        "old IS NULL OR old.delivered_at != new.delivered_at")
    both = F.explode(F.array(F.struct(F.lit(False).alias("is_new"), F.col("old").alias("v")), F.struct(F.lit(True).alias("is_new"), F.col("new").alias("v"))))
    rows = pairs.select("gal_id", both.alias("r")).filter("r.v IS NOT NULL").select("gal_id", "r.is_new", "r.v.*")
    valid = normalize_catalog(rows).filter(reject_reason().isNull())
    last = valid.groupBy("gal_id").agg(F.max(F.struct("is_new", "delivered_at", *others)).alias("v"), F.count("*").alias("n"))
    change = F.when(F.col("n") == 2, "changed").when(F.col("v.is_new"), "added").otherwise("withdrawn")
    return last.select("gal_id", change.alias("change"), "v.*").select(*deliveries.columns, "change")


def catalog_duplicate_report(deliveries: DataFrame) -> DataFrame:
    """Galaxies delivered more than once, and whether their values changed.

    Equal rows are counted first, so what is then grouped by galaxy are its versions. NULL
    and NaN count as values (NaN is the greatest number, and equals itself).
    """
    def changed(c: str) -> F.Column:
        missing = F.count_if(F.col(c).isNull())
        return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((missing > 0) & (missing < F.count(F.lit(1))))

    versions = deliveries.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("_n"))
    rep = versions.groupBy("gal_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        changed("abs_mag").alias("abs_mag_changed"),
        changed("z_obs").alias("z_obs_changed"),
    )
    return rep.filter(F.col("n_rows") > 1)


# Generation batch b starts at 2026-02-02 00:00 UTC plus (b - 1) days; the
# instant is given in Unix seconds so it does not depend on the session zone.
BATCH_EPOCH_S = 1769990400


def late_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Per generation batch: rows, late rows (a day or more after the batch
    start), the greatest delay in hours, and distinct galaxies."""
    start_s = F.lit(BATCH_EPOCH_S) + (F.col("batch_id") - 1).cast("long") * 86400
    delay_s = F.unix_micros("delivered_at") / 1e6 - start_s
    return deliveries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((delay_s >= 86400.0).cast("long")).alias("n_late"),
        (F.max(delay_s) / 3600.0).alias("max_delay_hours"),
        F.count_distinct("gal_id").alias("n_galaxies"),
    )


def pixel_catalog_summary(current: DataFrame) -> DataFrame:
    """Per sky pixel: galaxies, distinct halos, centrals, share of all galaxies,
    mean true redshift and the brightest absolute magnitude.

    Partial (map-side) aggregation keeps the dense cluster pixel cheap. The
    total behind `share` is a window over the per-pixel rows, whose number is
    bounded by the pixelisation (49,152 pixels), not by the catalogue.
    """
    from pyspark.sql import Window

    cat = normalize_catalog(current)
    per = cat.groupBy("healpix_id").agg(
        F.count(F.lit(1)).alias("n_galaxies"),
        F.count_distinct("halo_id").alias("n_halos"),
        F.count_if(F.col("kind") == "CENTRAL").alias("n_centrals"),
        F.avg("z_true").alias("mean_z_true"),
        F.min("abs_mag").alias("brightest_abs_mag"),
    )
    total = F.sum("n_galaxies").over(Window.partitionBy())
    return per.select(
        "healpix_id", "n_galaxies", "n_halos", "n_centrals",
        (F.col("n_galaxies") / total).alias("share"),
        "mean_z_true", "brightest_abs_mag",
    )


def approx_distinct_per_pixel(deliveries: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per sky pixel over all deliveries: exact rows and distinct halos and
    galaxies, each within a few percent. The sketches merge, so a dense pixel
    is combined within tasks first; small counts are exact in them."""
    def distinct(c: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_buckets)), F.lit(0)).cast("bigint")

    return deliveries.groupBy("healpix_id").agg(
        F.count(F.lit(1)).alias("n_rows"), distinct("halo_id").alias("approx_halos"), distinct("gal_id").alias("approx_galaxies"))


# ----------------------------------------------------------------- oracles
# DuckDB SQL over the input tables, stating what the queries above return.

_TRIM = r"regexp_replace(kind, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')"

MERGE_CATALOG_DELIVERIES_SQL = """
SELECT gal_id, halo_id, healpix_id, kind, sed_1, sed_2, ext_1, ext_2, ebv_1, ebv_2, frac_1,
       z_obs, z_true, r_mpc, abs_mag, mw_ebv, batch_id, delivered_at
FROM (SELECT DISTINCT * FROM galaxy_catalog)
QUALIFY row_number() OVER (PARTITION BY gal_id ORDER BY delivered_at DESC) = 1
"""

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
_NORMALISED = (
    "SELECT gal_id, halo_id, healpix_id, upper(" + _TRIM + ") AS kind, "
    + ", ".join(_NAN.format(c=c) for c in DOUBLE_COLUMNS)
    + ", batch_id, delivered_at FROM (" + MERGE_CATALOG_DELIVERIES_SQL + ")"
)

VALIDATE_CATALOG_SQL = (
    "SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('CENTRAL', 'SATELLITE', 'QSO', 'HIGH_Z') "
    "THEN 'bad_kind' WHEN "
    + " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS)
    + " THEN 'missing_value' END AS reason FROM (" + _NORMALISED + ")"
)

CATALOG_DUPLICATE_REPORT_SQL = """
WITH versions AS (
  SELECT gal_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM galaxy_catalog) GROUP BY gal_id
)
SELECT g.gal_id, count(*) AS n_rows, any_value(v.n_versions) AS n_versions,
       min(g.delivered_at) AS first_delivered_at, max(g.delivered_at) AS last_delivered_at,
       count(DISTINCT g.abs_mag) + max(CASE WHEN g.abs_mag IS NULL THEN 1 ELSE 0 END) > 1 AS abs_mag_changed,
       count(DISTINCT g.z_obs) + max(CASE WHEN g.z_obs IS NULL THEN 1 ELSE 0 END) > 1 AS z_obs_changed
FROM galaxy_catalog g JOIN versions v USING (gal_id)
GROUP BY g.gal_id
HAVING count(*) > 1
"""

LATE_DELIVERY_REPORT_SQL = """
SELECT batch_id, count(*) AS n_rows,
       sum(CASE WHEN epoch(delivered_at) - (1769990400 + (batch_id - 1) * 86400) >= 86400 THEN 1 ELSE 0 END) AS n_late,
       max(epoch(delivered_at) - (1769990400 + (batch_id - 1) * 86400)) / 3600.0 AS max_delay_hours,
       count(DISTINCT gal_id) AS n_galaxies
FROM galaxy_catalog
GROUP BY batch_id
"""

PIXEL_CATALOG_SUMMARY_SQL = (
    "WITH cur AS (" + _NORMALISED + ") "
    "SELECT healpix_id, count(*) AS n_galaxies, count(DISTINCT halo_id) AS n_halos, "
    "count(*) FILTER (WHERE kind = 'CENTRAL') AS n_centrals, "
    "count(*) / (SELECT count(*) FROM cur) AS share, avg(z_true) AS mean_z_true, "
    "min(abs_mag) AS brightest_abs_mag FROM cur GROUP BY healpix_id"
)
