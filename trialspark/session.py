"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "trialspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time; the UI stays off.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and job outputs live there, so that they survive the loss
    of an executor.  The setting must be present; jobs never fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/trialspark/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it has no folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


_SHIPPED_KEY = "spark.trialspark.pyfiles"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (for pandas UDFs and grouped maps).

    The package is zipped once per session into a fresh folder under the shared folder and
    handed to ``SparkContext.addPyFile``, which copies it to every executor, including executors
    that join later.  When the package was already submitted (``spark.submit.pyFiles``) or the
    shared folder is not a mounted file system, nothing is written: the executors are then
    expected to have the package installed, as on any cluster that runs it.
    """
    import io
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or spark.conf.get(_SHIPPED_KEY, "") == "yes":
        return
    submitted = spark.sparkContext.getConf().get("spark.submit.pyFiles", "") or ""
    if "trialspark" in submitted:
        spark.conf.set(_SHIPPED_KEY, "yes")
        return
    target = new_run_dir(spark, "pyfiles")
    if target.startswith("file:"):
        target = target[len("file:"):]
    if "://" in target:
        spark.conf.set(_SHIPPED_KEY, "yes")
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    os.makedirs(target, exist_ok=True)
    path = os.path.join(target, "trialspark.zip")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    spark.sparkContext.addPyFile(path)
    spark.conf.set(_SHIPPED_KEY, "yes")
