"""Distances in a flat Lambda-CDM cosmology.

D_C(z) = (c/H0) * integral_0^z dz' / E(z'), E(z) = sqrt(Om (1+z)^3 + 1 - Om).

Distances are one Gauss-Legendre sum per galaxy, exact at any redshift.
Inversion (distance to redshift) starts from a table of D_C at z_k = k * dz (a
few thousand rows whatever the catalogue size) and takes Newton steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galphot.constants import C_KM_S, H0, OMEGA_M
from galphot.functions.columns import nan_to_null

# Knot spacing of the inversion's distance table.
KNOT_DZ = 0.01
# 8-point Gauss-Legendre nodes and weights on [-1, 1].
_GL_X, _GL_W = np.polynomial.legendre.leggauss(8)


def inv_e(z: Column, omega_m: float = OMEGA_M) -> Column:
    """1 / E(z) for a flat cosmology."""
    return 1.0 / F.sqrt(F.lit(omega_m) * F.pow(1.0 + z, 3) + F.lit(1.0 - omega_m))


def gl_integral(a: Column, b: Column, omega_m: float = OMEGA_M) -> Column:
    """integral_a^b dz / E(z) by 8-point Gauss-Legendre (exact to ~1e-15 on a
    step of 0.01)."""
    half = (b - a) / 2.0
    mid = (a + b) / 2.0
    total = None
    for x, w in zip(_GL_X, _GL_W):
        term = F.lit(float(w)) * inv_e(mid + half * float(x), omega_m)
        total = term if total is None else total + term
    return half * total


def knot_table(spark: SparkSession, omega_m: float, dz: float, z_min: float, z_max: float) -> DataFrame:
    """(k, z_k, d_k): D_C / (c/H0) at z_k = k dz, signed (negative below 0).

    A few thousand rows; the running sum is one ordered window over them.
    """
    k_lo = int(np.floor(z_min / dz))
    k_hi = int(np.ceil(z_max / dz))
    steps = spark.range(k_lo, k_hi + 1, numPartitions=1).select(F.col("id").cast("int").alias("k"))
    z = F.col("k") * dz
    steps = steps.select("k", z.alias("z_k"), gl_integral(z, z + dz, omega_m).alias("_s"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    cum = steps.withColumn("_c", F.coalesce(F.sum("_s").over(w), F.lit(0.0)))
    c0 = F.first(F.when(F.col("k") == 0, F.col("_c")), ignorenulls=True).over(Window.partitionBy())
    return cum.select("k", "z_k", (F.col("_c") - c0).alias("d_k"))


# 24-point rule for the whole range of a smooth integrand.
_FULL_X, _FULL_W = np.polynomial.legendre.leggauss(24)


def comoving_distance(z: Column, h0: float = H0, omega_m: float = OMEGA_M) -> Column:
    """D_C(z) in Mpc for any z > -1, NULL elsewhere.

    With u = (1 + z)^(-1/2) the integral from 0 to z is 2 du / sqrt(Om + (1 - Om) u^6)
    from u to 1, smooth for every z >= 0; below 0 it is smooth in 1 + z itself.
    """
    rest = 1.0 - omega_m
    # An array of nodes, not a term for each: Java leaves methods of that length uncompiled.
    nodes = F.array(*[F.struct(F.lit((1.0 - float(x)) / 2.0).alias("at"), F.lit(float(w)).alias("weight")) for x, w in zip(_FULL_X, _FULL_W)])

    def total(integrand: Callable[[Column], Column]) -> Column:
        return F.aggregate(nodes, F.lit(0.0), lambda done, node: done + node["weight"] / F.sqrt(integrand(node["at"])))

    width = 1.0 - F.pow(1.0 + z, -0.5)
    above = width * total(lambda c: omega_m + rest * F.pow(1.0 - width * c, 6))
    below = z / 2.0 * total(lambda c: omega_m * F.pow(1.0 + z * c, 3) + rest)
    return F.when(z >= 0, above).when(z > -1, below) * (C_KM_S / h0)


def with_comoving_distance(df: DataFrame, z: Column, out: str, h0: float = H0, omega_m: float = OMEGA_M) -> DataFrame:
    """Add D_C(z) in Mpc as column `out`."""
    return df.withColumn(out, comoving_distance(z, h0, omega_m))


def luminosity_distance(current: DataFrame, h0: float = H0, omega_m: float = OMEGA_M) -> DataFrame:
    """(gal_id, z_true, d_l_mpc, dm): D_L = (1 + z) D_C(z); DM = 5 (log10(D_L/pc) - 1),
    NULL when D_L <= 0."""
    z = nan_to_null("z_true")
    df = with_comoving_distance(current.select("gal_id", z.alias("z_true")), F.col("z_true"), "_dc", h0, omega_m)
    dl = (1.0 + F.col("z_true")) * F.col("_dc")
    return df.select(
        "gal_id", "z_true", dl.alias("d_l_mpc"),
        F.when(dl > 0, 5.0 * (F.log10(dl * 1e6) - 1.0)).alias("dm"),
    )


def distance_modulus_column(df: DataFrame, z: Column, out: str = "dm", h0: float = H0, omega_m: float = OMEGA_M) -> DataFrame:
    """Add the distance modulus at redshift z."""
    d = with_comoving_distance(df, z, "_dc", h0, omega_m)
    dl = (1.0 + z) * F.col("_dc")
    return d.withColumn(out, F.when(dl > 0, 5.0 * (F.log10(dl * 1e6) - 1.0))).drop("_dc")


def catalog_distance_check(current: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Each galaxy's comoving distance against D_C(z_true)."""
    cat = current.select("gal_id", nan_to_null("z_true").alias("z_true"), nan_to_null("r_mpc").alias("r_mpc"))
    cat = cat.filter(F.col("r_mpc").isNotNull())
    df = with_comoving_distance(cat, F.col("z_true"), "expected_mpc")
    rel = F.when(F.col("expected_mpc") != 0, F.col("r_mpc") / F.col("expected_mpc") - 1.0)
    return df.select(
        "gal_id", "z_true", "r_mpc", "expected_mpc", rel.alias("rel_diff"),
        (F.abs(rel) <= tolerance).alias("consistent"),
    )


def redshift_at_distance(current: DataFrame, z_max: float = 20.0, h0: float = H0, omega_m: float = OMEGA_M,
                         dz: float = KNOT_DZ, newton_steps: int = 6) -> DataFrame:
    """(gal_id, r_mpc, z_true, z_from_r, dz): the z in [0, z_max] with D_C(z) = r_mpc.

    Distances are cut into buckets of width h, smaller than the smallest step
    between knots; every bucket b records the largest knot with d_k <= b h (a
    table of some ten thousand rows, built by exploding each knot's bucket
    range). A galaxy joins its bucket by `floor(r / h)` (broadcast equi-join),
    so its root lies within two knot steps of the start, and Newton steps from
    there converge from below (D_C is concave) to machine precision.
    """
    spark = current.sparkSession
    scale = C_KM_S / h0
    knots = knot_table(spark, omega_m, dz, 0.0, z_max + 2 * dz).filter(F.col("k") >= 0)
    d_step_min = dz / np.sqrt(omega_m * (1 + z_max + 2 * dz) ** 3 + 1 - omega_m)
    h = 0.99 * d_step_min
    nxt = F.lead("d_k").over(Window.orderBy("k"))
    kn = knots.withColumn("_d1", nxt).filter(F.col("_d1").isNotNull())
    lo_b = F.ceil(F.col("d_k") / h).cast("long")
    hi_b = (F.ceil(F.col("_d1") / h) - 1).cast("long")
    buckets = kn.filter(hi_b >= lo_b).select(
        F.col("k").alias("_k"), F.col("z_k").alias("_z0"), F.col("d_k").alias("_d0"),
        F.explode(F.sequence(lo_b, hi_b)).alias("_b"),
    )
    cat = current.select(
        "gal_id", nan_to_null("r_mpc").alias("r_mpc"), nan_to_null("z_true").alias("z_true")
    ).filter(F.col("r_mpc") > 0)
    r = F.col("r_mpc") / scale
    df = cat.withColumn("_b", F.floor(r / h).cast("long")).join(F.broadcast(buckets), "_b", "left")
    df = df.withColumn("_z", F.col("_z0"))
    for _ in range(newton_steps):
        f = F.col("_d0") + gl_integral(F.col("_z0"), F.col("_z"), omega_m) - r
        df = df.withColumn("_z", F.col("_z") - f / inv_e(F.col("_z"), omega_m))
    z_from = F.when((F.col("_z") >= 0) & (F.col("_z") <= z_max), F.col("_z"))
    return df.select(
        "gal_id", "r_mpc", "z_true", z_from.alias("z_from_r"), (z_from - F.col("z_true")).alias("dz")
    )
