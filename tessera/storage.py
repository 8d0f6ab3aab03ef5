"""Where jobs put their outputs, checkpoints and intermediate tables.

On a cluster every such folder must live on storage that all executors and the
driver share. The root is taken, in order, from the session setting
``spark.tessera.workDir``, then from ``spark.checkpoint.dir``, the shared folder
the cluster names for checkpoints. Only a local-mode session with neither
setting gets a fresh temporary folder, which then also becomes its checkpoint
folder; a cluster session without them is an error rather than a silent write
to one machine's disk.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.tessera.workDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared root folder for this session's job outputs and state."""
    root = _setting(spark, WORK_DIR_KEY)
    if root:
        return root.rstrip("/")
    checkpoint = _setting(spark, CHECKPOINT_DIR_KEY)
    if checkpoint:
        root = f"{checkpoint.rstrip('/')}/tessera"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    else:
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} or {WORK_DIR_KEY} to a folder shared by the cluster")
    spark.conf.set(WORK_DIR_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint()`` usable, keeping a folder the cluster already names."""
    if spark.sparkContext.getCheckpointDir() is None:
        checkpoint = _setting(spark, CHECKPOINT_DIR_KEY)
        spark.sparkContext.setCheckpointDir(checkpoint or f"{work_root(spark)}/checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the checkpoint folder.

    What was shuffled for it is deleted at once. Spark would keep those files until its
    driver happens to collect garbage, and a job of many steps would fill the disk.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        # The setting holds for queries that are made under it, so df is selected anew.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)


def output_path(spark: SparkSession, name: str) -> str:
    """A new default output folder for a job that was given none."""
    return f"{work_root(spark)}/output/{name}-{uuid.uuid4().hex}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root, for state that must not be shared between runs."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex}"


# A version's folder, as in ``version=12-3f9c``, and the empty file that marks it as complete.
VERSION_PATTERN = re.compile(r"version=(\d+)-[0-9a-f]+")
PUBLISHED = "_PUBLISHED"


def _versions(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """``(number, path)`` of all versions under ``out``, complete or not, in ascending order."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = [status.getPath() for status in fs.listStatus(root)]
    found = [(VERSION_PATTERN.fullmatch(path.getName()), path.toString()) for path in paths]
    return sorted((int(match[1]), path) for match, path in found if match)


def _marker(spark: SparkSession, version: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version, PUBLISHED)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


@contextmanager
def new_version(spark: SparkSession, out: str | None, name: str) -> Iterator[str]:
    """A folder for the next version of the output ``out``, which replaces earlier ones for all readers.

    The version is published when the block ends without an error, so a failed or
    unfinished run never hides the last good result, and several outputs written
    in one block appear together. Earlier versions stay until their owner deletes
    them: jobs reading them go on undisturbed. Without ``out``, the output gets a
    default folder named after the job.
    """
    out = (out or output_path(spark, name)).rstrip("/")
    number = max((number for number, _ in _versions(spark, out)), default=0) + 1
    version = f"{out}/version={number}-{uuid.uuid4().hex}"
    yield version
    fs, marker = _marker(spark, version)
    fs.create(marker).close()


def latest_version(spark: SparkSession, out: str) -> str:
    """The folder of the latest published version of the output ``out``."""
    for _, version in reversed(_versions(spark, out)):
        fs, marker = _marker(spark, version)
        if fs.exists(marker):
            return version
    raise FileNotFoundError(f"{out} holds no published output")
