"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "creditlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time; the UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if (master or "").startswith("local"):
        conf["spark.driver.memory"] = "8g"
        conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``), model stores and written tables
    live below it. When the setting is absent and the session runs in local
    mode, a fresh folder is created and registered; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="creditlens-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    path = os.path.join(shared_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def durable_dir(spark: SparkSession) -> str:
    """Folder that later sessions find again, for results that must outlive this one.

    Spark adds a new name to ``spark.checkpoint.dir`` in each session, so this is the folder as it was
    configured; without the setting it lasts as long as the session's own folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return os.path.join(configured, "creditlens") if configured else shared_dir(spark)


def folder_state(spark: SparkSession, folder: str) -> str:
    """Digest of the names, sizes and times of a folder's tables; new data in the same place changes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path))
    return hashlib.sha256(repr((folder.rstrip("/"), found)).encode()).hexdigest()[:16]


_shipped: set[int] = set()
_shipping = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Arrow-batched Python stages (``mapInPandas``, ``applyInPandas``) run in
    worker processes that may not have the package installed; the package
    is zipped on the driver and distributed with ``SparkContext.addPyFile``.
    Fits that start at the same time wait for the first: Spark refuses a second archive of the same name.
    """
    sc = spark.sparkContext
    with _shipping:
        if id(sc) in _shipped:
            return
        import zipfile
        root = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="creditlens-lib-"), "creditlens.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.join("creditlens", os.path.relpath(full, root)))
        sc.addPyFile(archive)
        _shipped.add(id(sc))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
