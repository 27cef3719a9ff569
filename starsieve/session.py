"""Session helpers: a tuned local session for development, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "starsieve") -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster use the cluster's own session; these settings are the ones that matter there
    too: AQE on (coalescing, skew-join splitting), Arrow batches for the pixel kernels, UTC.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables, stream checkpoints and job output.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh private folder, which is then registered as the checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            conf = jdir.get()
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    path = tempfile.mkdtemp(prefix="starsieve-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of a table's versions (folders version=0, version=1, ...) that were written to the end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = system.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found)


def table_path(root: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (once per Spark application).

    The package is zipped on the driver and distributed with ``addPyFile``, the standard way to
    give executors the code that pixel kernels call.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="starsieve-code-")) / "starsieve.zip"
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f.relative_to(pkg.parent).as_posix())
    sc.addPyFile(str(out))
    _SHIPPED.add(app)
