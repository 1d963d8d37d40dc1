"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import os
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


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is only read.
    In local mode, when it is unset, a fresh temporary folder is created and
    registered so that tests and local runs have somewhere to write.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="riskloom-ckpt-")
    # the setting itself cannot change in a running session; later calls find the folder here
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/riskloom/{name}/{uuid.uuid4().hex}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def staged(df, name: str):
    """Write ``df`` to a new folder under the checkpoint root and return it read back.

    Cuts the lineage for jobs that make several passes over one table, so each
    pass scans Parquet instead of recomputing the plan; the folder lives in the
    shared checkpoint location, so it survives the loss of an executor.
    """
    path = run_folder(df.sparkSession, name) + "/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def latest_run(spark: SparkSession, name: str, marker: str) -> str | None:
    """The newest earlier run folder of job ``name`` that holds ``marker`` (a relative path), if any."""
    root = f"{checkpoint_root(spark)}/riskloom/{name}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    runs = [st for st in fs.listStatus(path) if st.isDirectory()
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath().toString() + "/" + marker))]
    if not runs:
        return None
    return max(runs, key=lambda st: st.getModificationTime()).getPath().toString()
