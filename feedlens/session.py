"""Session helpers: a sensible local session and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so written tables survive the loss of an executor and cut long
lineages.  Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "feedlens") -> SparkSession:
    """A local session tuned for small inputs: UTC clock, AQE, no web UI."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables of this application.

    Reads the directory already set on the context, else
    ``spark.checkpoint.dir``.  A local session without either gets a fresh
    folder under the system temporary directory; a cluster session without
    one is an error, since a machine-local folder is not visible to the
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = sc.getConf().get(CHECKPOINT_CONF, None)
    if base is None:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="feedlens-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def tables_dir(spark: SparkSession) -> str:
    """The shared folder for tables that later applications read again.

    The folder that ``spark.checkpoint.dir`` names, and not this application's
    part of it.  A local session without that setting keeps them in its work folder.
    """
    return (spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or work_dir(spark)).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def files_version(spark: SparkSession, path: str) -> int:
    """A number that changes when files under ``path`` are added, removed or written anew."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = set()
    while files.hasNext():
        f = files.next()
        found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(frozenset(found))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
