"""Session and working-folder helpers.

Jobs that write tables (warehouse copies, model files, stream checkpoints)
write below the session's shared checkpoint folder, ``spark.checkpoint.dir``,
which a cluster points at storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spendlens") -> SparkSession:
    """A session with the settings the operators assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder; on a cluster
    an unset folder is an error, because a machine-local path would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="spendlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/spendlens/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session), as ``--py-files`` would.

    Pandas UDFs in this package refer to its modules; when the package is not
    installed on the executors, a zip of it is added to the session's Python files.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_spendlens_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="spendlens-pkg-")
    archive = os.path.join(folder, "spendlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("spendlens", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._spendlens_shipped = True


def spread_for_python(df, keys: list[str], per_core: int = 3):
    """Hash-partition ``df`` on ``keys`` into a few partitions per core before a grouped pandas UDF.

    Per-key inputs of model fits are small in bytes but costly in CPU, so
    adaptive execution would otherwise coalesce them into a handful of tasks.
    An explicit partition count keeps every core busy.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism * per_core,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
