"""Session helpers: where jobs may write intermediate tables.

Jobs that cut lineage or stage intermediate tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that must
be storage every executor reaches. Only a local-mode session without the
setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when unset.

    The Spark context is pointed at it only if it has no checkpoint folder yet,
    so repeated calls do not create new subfolders.
    """
    sc = spark.sparkContext
    context_dir = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and context_dir.isDefined():
        root = context_dir.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not context_dir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored copy.

    Used where a plan reads one intermediate result twice: the second read
    costs a scan of the stored copy instead of recomputing it (and its
    shuffles), and values such as row positions are fixed once for both reads.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
