"""Spark session settings and the shared work folder.

Jobs that write tables (typed loads, score tables, streaming state and
outputs) put them under the folder named by `spark.checkpoint.dir`, which on a
cluster is shared storage every executor can reach. Only a local session
without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "coursepulse", shuffle_partitions: int | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC, no web UI."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). A
    local session without one gets a new scratch folder; a cluster session must
    name one.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return _strip_scheme(path)
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="coursepulse-")
    sc.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path and the path itself, for any storage that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(work_dir(spark), "coursepulse", *parts)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path
