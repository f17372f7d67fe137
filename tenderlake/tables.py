"""Loading the input tables and locating a shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A task that writes into up to 64 folders keeps their files open and need not sort its rows by folder.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
#: Parquet files are read in parts small enough to be sorted in memory.
SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "16m"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table, ``<root>/<name>.parquet``.

    Parquet keeps the scan prunable: only the columns a report needs are read,
    and filters on them are pushed into the row-group statistics.
    """
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def contract_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cig_rows")


def winner_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "winner_rows")


def work_root(spark: SparkSession) -> str:
    """Shared folder for written intermediates and outputs.

    Uses the cluster's ``spark.checkpoint.dir``; only when the session names
    none (a local run) is a private folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tenderlake-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the work root for one run's output."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings_held(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold session settings for the jobs run inside, then restore them."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write(rows: DataFrame, folder: str, *folders: str) -> None:
    """Write rows, with a folder for each value of the columns ``folders``, and free the disk space of the shuffles behind them at once.

    Spark otherwise keeps these files until the driver happens to collect garbage, so a job of
    many steps would hold the shuffles of all of them.
    """
    with settings_held(rows.sparkSession, {SHUFFLE_CLEANUP: "true"}):
        rows.write.partitionBy(*folders).parquet(folder)


def written(rows: DataFrame, label: str) -> DataFrame:
    """Rows written to the shared work folder and read again, so later steps don't repeat them."""
    folder = fresh_folder(rows.sparkSession, label)
    _write(rows, folder)
    return rows.sparkSession.read.parquet(folder)


class Intermediates:
    """Tables that one job writes for itself and deletes once it reads them no more.

    Only folders that this object has written are ever deleted.
    """

    def __init__(self) -> None:
        self._folders: list[tuple[DataFrame, str]] = []

    def write(self, rows: DataFrame, label: str, *folders: str) -> DataFrame:
        """Like :func:`written`, and remembered; filters on the columns ``folders`` leave files unread."""
        spark = rows.sparkSession
        folder = fresh_folder(spark, label)
        _write(rows, folder, *folders)
        table = spark.read.schema(rows.schema).parquet(folder) if folders else spark.read.parquet(folder)
        self._folders.append((table, folder))
        return table

    def delete(self, *tables: DataFrame) -> None:
        """Delete the given tables. No result that is still to be computed may read them."""
        for table, folder in [pair for pair in self._folders if any(pair[0] is t for t in tables)]:
            fs, path = _filesystem(table.sparkSession, folder)
            fs.delete(path, True)
            self._folders = [pair for pair in self._folders if pair[0] is not table]


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS or object store)."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under a folder on the cluster file system."""
    fs, hpath = _filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
