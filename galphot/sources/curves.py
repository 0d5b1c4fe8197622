"""Curve files: parsing, numbering and validation.

A curve file is a headerless CSV of `wavelength,value` lines where text from
`#` to the end of a line is a comment. The files arrive as a table of raw lines
(library, file_name, line_no, line), so a whole folder of files is parsed by one
distributed job. `read_curve_folder` turns a folder of real files into the same
line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galphot.constants import LIB_DUST, LIB_FILTERS, LIB_TEMPLATES, REF_BAND

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SAMPLE = rf"^({_NUM})\s*,\s*({_NUM})$"


def read_curve_folder(spark: SparkSession, path: str, library: str) -> DataFrame:
    """Lines of every file in a folder, as (library, file_name, line_no, line).

    Reads the files whole (`wholetext`), so line numbers are exact; curve files
    are small (a few thousand lines each).
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("value"),
    )
    lines = files.select(
        F.lit(library).alias("library"),
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"),
    )
    return lines.select(
        "library", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: `status` is 'skipped' (empty after removing the
    comment and trimming), 'malformed' or 'sample'; samples get wavelength and
    value (finite doubles)."""
    body = F.regexp_replace(F.regexp_replace("line", r"(?s)#.*$", ""), r"^\s+|\s+$", "")
    with_body = lines.withColumn("_body", body)
    wl = F.regexp_extract("_body", _SAMPLE, 1)
    val = F.regexp_extract("_body", _SAMPLE, 2)
    matched = F.col("_body").rlike(_SAMPLE)
    wl_d = F.when(matched, wl.cast("double"))
    val_d = F.when(matched, val.cast("double"))

    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    ok = matched & finite(wl_d) & finite(val_d)
    return with_body.select(
        *lines.columns,
        F.when(F.col("_body") == "", "skipped").when(ok, "sample").otherwise("malformed").alias("status"),
        F.when(ok, wl_d).alias("wavelength"),
        F.when(ok, val_d).alias("value"),
    )


def curve_samples(lines: DataFrame) -> DataFrame:
    """Distinct parsed samples per file with per-curve validity flags.

    Columns: library, file_name, wavelength, value, dup_wavelength (the curve has
    a wavelength with two values), n_samples (distinct samples of the curve),
    has_negative. Windows are per curve, and curves are small.
    """
    samples = (
        parse_lines(lines)
        .filter(F.col("status") == "sample")
        .select("library", "file_name", "wavelength", "value")
        .distinct()
    )
    per_wl = Window.partitionBy("library", "file_name", "wavelength")
    per_curve = Window.partitionBy("library", "file_name")
    return (
        samples.withColumn("_n_at_wl", F.count(F.lit(1)).over(per_wl))
        .withColumn("dup_wavelength", F.max(F.col("_n_at_wl") > 1).over(per_curve))
        .withColumn("n_samples", F.count(F.lit(1)).over(per_curve))
        .withColumn("has_negative", F.max(F.col("value") < 0).over(per_curve))
        .drop("_n_at_wl")
    )


def read_curve(lines: DataFrame, library: str = LIB_FILTERS, file_name: str = f"{REF_BAND}.csv") -> DataFrame:
    """Samples of one curve file; empty when a wavelength carries two values."""
    one = lines.filter((F.col("library") == library) & (F.col("file_name") == file_name))
    return curve_samples(one).filter(~F.col("dup_wavelength")).select("wavelength", "value")


def file_numbers(lines: DataFrame) -> DataFrame:
    """curve_id of every file: its 0-based position among the library's distinct
    file names in byte order (so `10.csv` precedes `2.csv`). Computed on the
    distinct names only, a table as small as the folder listing."""
    names = lines.select("library", "file_name").distinct()
    w = Window.partitionBy("library").orderBy("file_name")
    return names.withColumn("curve_id", (F.row_number().over(w) - 1).cast("int"))


def read_numbered_library(lines: DataFrame, library: str = LIB_TEMPLATES) -> DataFrame:
    """Curves of a numbered library: (curve_id, file_name, wavelength, value)."""
    lib = lines.filter(F.col("library") == library)
    ids = file_numbers(lib)
    samples = curve_samples(lib).filter(~F.col("dup_wavelength"))
    return samples.join(F.broadcast(ids), ["library", "file_name"]).select(
        "curve_id", "file_name", "wavelength", "value"
    )


def band_of(file_name: F.Column) -> F.Column:
    """Band name: the file name without its last extension, case kept."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def read_named_library(lines: DataFrame, library: str = LIB_FILTERS) -> DataFrame:
    """Filter curves keyed by band: (band, wavelength, value)."""
    lib = lines.filter(F.col("library") == library)
    samples = curve_samples(lib).filter(~F.col("dup_wavelength"))
    return samples.select(band_of(F.col("file_name")).alias("band"), "wavelength", "value")


def _curve_faults(lines: DataFrame) -> DataFrame:
    """Per curve (library, file_name): sample-level faults that reject it whole."""
    s = curve_samples(lines)
    return s.groupBy("library", "file_name").agg(
        F.max("dup_wavelength").alias("dup_wavelength"),
        F.max("n_samples").alias("n_samples"),
        F.max("has_negative").alias("has_negative"),
    )


def load_curve_libraries(lines: DataFrame) -> DataFrame:
    """All curves as one validated table: (library, curve_key, curve_id,
    wavelength, value). curve_key is the band for filters and the decimal
    curve_id otherwise. A curve is left out whole if a wavelength carries two
    values, it has fewer than two distinct samples, or a value is negative."""
    s = curve_samples(lines).filter(
        ~F.col("dup_wavelength") & (F.col("n_samples") >= 2) & ~F.col("has_negative")
    )
    ids = file_numbers(lines.filter(F.col("library") != LIB_FILTERS))
    s = s.join(F.broadcast(ids), ["library", "file_name"], "left")
    key = F.when(F.col("library") == LIB_FILTERS, band_of(F.col("file_name"))).otherwise(
        F.col("curve_id").cast("string")
    )
    return s.select(
        "library",
        key.alias("curve_key"),
        F.when(F.col("library") != LIB_FILTERS, F.col("curve_id")).alias("curve_id"),
        "wavelength",
        "value",
    )


def check_required_curves(curves: DataFrame) -> None:
    """Fail when the reference filter or dust curve 0 is missing or rejected."""
    found = (
        curves.filter(
            ((F.col("library") == LIB_FILTERS) & (F.col("curve_key") == REF_BAND))
            | ((F.col("library") == LIB_DUST) & (F.col("curve_key") == "0"))
        )
        .select("library")
        .distinct()
        .collect()
    )
    have = {r["library"] for r in found}
    if LIB_FILTERS not in have:
        raise ValueError(f"reference filter {REF_BAND} is missing or rejected")
    if LIB_DUST not in have:
        raise ValueError("dust curve 0 is missing or rejected")


def curve_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines, plus one row per fault of each curve rejected whole."""
    bad_lines = parse_lines(lines).filter(F.col("status") == "malformed").select(
        "library", "file_name", "line_no", "line", F.lit("malformed").alias("reason")
    )
    faults = _curve_faults(lines)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("dup_wavelength"), F.lit("duplicate_wavelength")),
            F.when(F.col("n_samples") < 2, F.lit("too_few_samples")),
            F.when(F.col("has_negative"), F.lit("negative_value")),
        )
    )
    # Files with no parsed sample at all have too few samples too.
    files = lines.select("library", "file_name").distinct()
    per_file = files.join(faults, ["library", "file_name"], "left").select(
        "library",
        "file_name",
        F.coalesce("dup_wavelength", F.lit(False)).alias("dup_wavelength"),
        F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
        F.coalesce("has_negative", F.lit(False)).alias("has_negative"),
    )
    rejected = per_file.select(
        "library", "file_name", F.explode(reasons).alias("reason")
    ).select(
        "library", "file_name", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("line"), "reason",
    )
    return bad_lines.unionByName(rejected)


def curve_library_summary(lines: DataFrame) -> DataFrame:
    """Per curve file: lines, skipped and malformed lines, distinct samples,
    wavelength range, and whether wavelengths never decrease in line order."""
    parsed = parse_lines(lines)
    w = Window.partitionBy("library", "file_name").orderBy("line_no")
    prev = F.lag("wavelength").over(w)
    samples_only = parsed.filter(F.col("status") == "sample").withColumn(
        "_decrease", (prev.isNotNull() & (F.col("wavelength") < prev)).cast("int")
    )
    order = samples_only.groupBy("library", "file_name").agg(
        F.count_distinct("wavelength", "value").alias("n_samples"),
        F.min("wavelength").alias("min_wavelength"),
        F.max("wavelength").alias("max_wavelength"),
        (F.max("_decrease") == 0).alias("in_order"),
    )
    counts = parsed.groupBy("library", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("status") == "skipped").cast("long")).alias("n_skipped"),
        F.sum((F.col("status") == "malformed").cast("long")).alias("n_malformed"),
    )
    return counts.join(order, ["library", "file_name"], "left").select(
        "library", "file_name", "n_lines", "n_skipped", "n_malformed",
        F.coalesce("n_samples", F.lit(0).cast("long")).alias("n_samples"),
        "min_wavelength", "max_wavelength",
        F.coalesce("in_order", F.lit(True)).alias("in_order"),
    )


# ----------------------------------------------------------------- oracles
# DuckDB SQL over the curve_files table, stating what the parsers return.

_NUM_SQL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PARSED_LINES_SQL = (
    "WITH b AS (SELECT library, file_name, line_no, line, "
    "regexp_replace(regexp_replace(line, '#.*$', '', 's'), '^\\s+|\\s+$', '', 'g') AS body FROM curve_files), "
    "m AS (SELECT *, regexp_matches(body, '^(" + _NUM_SQL + ")\\s*,\\s*(" + _NUM_SQL + ")$') AS ok FROM b), "
    "v AS (SELECT *, CASE WHEN ok THEN TRY_CAST(regexp_extract(body, '^(" + _NUM_SQL + ")', 1) AS DOUBLE) END AS w, "
    "CASE WHEN ok THEN TRY_CAST(regexp_extract(body, '(" + _NUM_SQL + ")$', 1) AS DOUBLE) END AS x FROM m) "
    "SELECT library, file_name, line_no, line, "
    "CASE WHEN body = '' THEN 'skipped' WHEN ok AND isfinite(w) AND isfinite(x) THEN 'sample' ELSE 'malformed' END AS status, "
    "CASE WHEN ok AND isfinite(w) AND isfinite(x) THEN w END AS wavelength, "
    "CASE WHEN ok AND isfinite(w) AND isfinite(x) THEN x END AS value FROM v"
)

CURVE_SAMPLES_SQL = (
    "WITH p AS (" + PARSED_LINES_SQL + "), "
    "s AS (SELECT DISTINCT library, file_name, wavelength, value FROM p WHERE status = 'sample') "
    "SELECT *, count(*) OVER (PARTITION BY library, file_name, wavelength) > 1 AS dup_at_wl FROM s"
)

READ_CURVE_SQL = (
    "WITH s AS (" + CURVE_SAMPLES_SQL + ") SELECT wavelength, value FROM s "
    "WHERE library = 'filters' AND file_name = 'ref_r01.csv' AND NOT (SELECT bool_or(dup_at_wl) FROM s "
    "WHERE library = 'filters' AND file_name = 'ref_r01.csv')"
)

READ_NAMED_LIBRARY_SQL = (
    "WITH s AS (" + CURVE_SAMPLES_SQL + "), bad AS (SELECT library, file_name FROM s GROUP BY ALL "
    "HAVING bool_or(dup_at_wl)) SELECT regexp_replace(file_name, '\\.[^.]*$', '') AS band, wavelength, value "
    "FROM s WHERE library = 'filters' AND (library, file_name) NOT IN (SELECT (library, file_name) FROM bad)"
)

READ_NUMBERED_LIBRARY_SQL = (
    "WITH s AS (" + CURVE_SAMPLES_SQL + "), bad AS (SELECT library, file_name FROM s GROUP BY ALL "
    "HAVING bool_or(dup_at_wl)), ids AS (SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) - 1 AS INT) "
    "AS curve_id FROM (SELECT DISTINCT file_name FROM curve_files WHERE library = 'galaxy_seds')) "
    "SELECT ids.curve_id, s.file_name, s.wavelength, s.value FROM s JOIN ids USING (file_name) "
    "WHERE s.library = 'galaxy_seds' AND (s.library, s.file_name) NOT IN (SELECT (library, file_name) FROM bad)"
)

CURVE_LIBRARY_SUMMARY_SQL = (
    "WITH p AS (" + PARSED_LINES_SQL + "), "
    "o AS (SELECT *, CASE WHEN wavelength < lag(wavelength) OVER (PARTITION BY library, file_name ORDER BY line_no) "
    "THEN 1 ELSE 0 END AS dec FROM p WHERE status = 'sample') "
    "SELECT p.library, p.file_name, count(*) AS n_lines, "
    "count(*) FILTER (WHERE status = 'skipped') AS n_skipped, "
    "count(*) FILTER (WHERE status = 'malformed') AS n_malformed, "
    "(SELECT count(*) FROM (SELECT DISTINCT wavelength, value FROM o WHERE o.library = p.library AND o.file_name = p.file_name)) AS n_samples, "
    "min(wavelength) AS min_wavelength, max(wavelength) AS max_wavelength, "
    "coalesce((SELECT max(dec) = 0 FROM o WHERE o.library = p.library AND o.file_name = p.file_name), true) AS in_order "
    "FROM p GROUP BY p.library, p.file_name"
)
