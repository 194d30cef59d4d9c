"""Session-level helpers: shared work folders and lineage cuts.

Long iterative jobs (pointer doubling, repeated fits) cut their lineage
with ``DataFrame.checkpoint`` in the folder the cluster names in
``spark.checkpoint.dir``. Jobs that persist tables write below
``tablelens.work.dir`` if set, else below that checkpoint folder, so
every file lands on storage that all executors share.
"""

from __future__ import annotations

import gc
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the session (``spark.checkpoint.dir``). Only a
    local-mode session without that setting gets a fresh folder of its
    own; a cluster session without it is a configuration error, since a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage "
                "(HDFS, S3, ...) before running iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="tablelens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Folder on shared storage below which jobs write their tables."""
    explicit = spark.conf.get("tablelens.work.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tablelens-work"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class StepTables:
    """The state of an iterative job as a table, each version replacing the one before.

    Checkpoints and shuffle files stay on disk for as long as the session
    holds on to them, which adds up when every step writes the whole state.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{work_dir(spark)}/steps-{uuid.uuid4().hex}"
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df``, return it as read back, and delete the version before, which ``df`` may have read."""
        df.write.parquet(f"{self.folder}/{self.saved + 1}")
        if self.saved:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.saved}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.saved += 1
        return self.spark.read.parquet(f"{self.folder}/{self.saved}")

    def free_shuffles(self) -> None:
        """Let Spark delete shuffle files that no table in use depends on; it does so as plans are collected."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()  # fits run from several threads


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (``mapInPandas``, ``applyInPandas``)
    reference functions of this package; the package is zipped once per
    Spark context and distributed with ``addPyFile``, as ``--py-files``
    would do.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        key = id(sc._jsc)
        if key in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="tablelens-pyfiles-"), "tablelens.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(target)
        _SHIPPED.add(key)
