"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where a table lies: a file, or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Stored grids, checkpoints and job outputs without an explicit path go
    below it. It must be visible to every executor (HDFS, S3, a shared mount).
    Only a local-mode session without the setting gets a fresh temporary
    folder (its executors share the driver's disk).
    """
    sc = spark.sparkContext
    # Spark's own checkpoint folder is a new one in each application; what is
    # stored here must be found again by the next.
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    path = path or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder shared by all executors"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="galphot-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/") if ":/" in path else f"file://{path.rstrip('/')}"


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder below the work folder."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def table_state(spark: SparkSession, path: str) -> str:
    """Length, number of files and time of change of a file or table folder ('' if
    there is none): it differs once a file is added, replaced or removed."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ""
    content, status = fs.getContentSummary(p), fs.getFileStatus(p)
    return f"{path}:{content.getLength()}:{content.getFileCount()}:{status.getModificationTime()}"


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files of a table (a file, or a folder of them), each with its length and time of change."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().toString(): f"{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p)
            if s.isFile() and s.getPath().getName()[0] not in "_."}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file another name."""
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, to))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"{path} can't be renamed to {to}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (used as a commit marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file whole: under another name first, so a stopped write leaves nothing at `path`."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part, True)
    out.write(bytearray(data))
    out.close()
    fs.rename(part, target)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Content of a marker file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers.

    Kernels and UDFs are defined in this package, so workers must import it.
    Unless the package is already installed on the cluster (`GALPHOT_INSTALLED`
    set in the executors' environment), a zip of it is written once per
    application to the work folder and added with `addPyFile`.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or sc.getConf().get("spark.executorEnv.GALPHOT_INSTALLED", None):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    path = f"{work_dir(spark)}/packages/{app}/galphot.zip"
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)
