"""Where jobs write their tables and checkpoints.

Jobs never pick a machine-local folder on a cluster.  They write under the shared folder the
session names in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder, which is what a test or a laptop run needs.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"
_CHOSEN_KEY = "spark.cartwheel.storageRoot"
# Version of the on-disk layout of written tables and stream state; a change of layout gets
# a new number, so state written by an older layout is never read back as the new one.
LAYOUT = "v4"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from ``spark.checkpoint.dir``.

    Without that setting, the folder already given to ``SparkContext.setCheckpointDir`` is
    used.  Only a local-mode session with neither gets a fresh temporary folder (registered
    as its checkpoint folder); elsewhere the missing setting is an error.  The choice is
    remembered in the session under ``spark.cartwheel.storageRoot``.
    """
    root = spark.conf.get(_ROOT_KEY, None) or spark.conf.get(_CHOSEN_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    f"{_ROOT_KEY} is not set; point it at a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="cartwheel-")
        spark.conf.set(_CHOSEN_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, so reruns on the same input find their output."""
    return hashlib.md5("|".join(paths).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The output folder of one job over given inputs: ``<root>/cartwheel/<layout>/<job>/<tag>``."""
    return f"{storage_root(spark)}/cartwheel/{LAYOUT}/{job}/{input_tag(*inputs)}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A fresh output folder for one run of a job: ``<job folder>/run-<random id>``.

    Jobs whose output is a new table each time write here, so no run ever replaces files
    that an earlier run wrote.
    """
    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """A path and its file system (HDFS, object store or local), as Hadoop objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system."""
    hpath, fs = _located(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder of the cluster file system; none if it does not exist."""
    hpath, fs = _located(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which readers see at once or not at all."""
    hpath, fs = _located(spark, path)
    if not fs.createNewFile(hpath):
        raise FileExistsError(path)
