"""Spark session defaults and the shared work folder.

Jobs that write tables, model bundles or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed aggregates are deleted from the shared folder once no
    # DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tifo",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the defaults the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, bundles and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder; a cluster session without it is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tifo-"))
    return sc.getCheckpointDir().rstrip("/")


def dataset_key(tables_root: str) -> str:
    """A short, stable name for an input dataset (its folder)."""
    return hashlib.md5(tables_root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, tables_root: str, *parts: str) -> str:
    """A path under the shared folder, kept apart per input dataset."""
    return "/".join([shared_dir(spark), "tifo", dataset_key(tables_root), *parts])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Jobs that run Python on executors (grouped solvers, Kalman filters, image
    decoding) call this first; it zips the package and adds it with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tifo-pkg-")
    archive = os.path.join(out_dir, "tifo.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def run_path(spark: SparkSession, tables_root: str, *parts: str) -> str:
    """A path for this application's outputs: under the shared folder, per
    input dataset and per application id, so a run only ever replaces files
    it wrote itself."""
    return work_path(spark, tables_root, "runs", spark.sparkContext.applicationId, *parts)


_CLAIMED: set[tuple[str, str]] = set()


def claim_output(spark: SparkSession, path: str) -> str:
    """Allow writing ``path`` with overwrite only if it does not exist yet or
    this application wrote it earlier; an existing folder from elsewhere is
    never replaced. Returns the path."""
    sc = spark.sparkContext
    key = (sc.applicationId, path.rstrip("/"))
    if key not in _CLAIMED:
        jvm = sc._jvm
        hp = jvm.org.apache.hadoop.fs.Path(path)
        fs = hp.getFileSystem(sc._jsc.hadoopConfiguration())
        if fs.exists(hp):
            raise FileExistsError(f"{path} exists and was not written by this run; choose a new path")
        _CLAIMED.add(key)
    return path
