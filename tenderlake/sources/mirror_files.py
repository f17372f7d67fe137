"""Release archives read straight from the mirror's folder, as a Spark data source.

The folder may lie on any store that Arrow opens by its address: a shared file system, HDFS, or an
object store. Each archive is a partition of its own, and its member is decompressed and parsed
piece by piece, so a task needs no more memory for an archive of many gigabytes than for a small
one. A table of archives that holds their bytes is read by ``archives.archive_records`` instead.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tenderlake.schemas import CONTRACT_COLUMNS, WINNER_COLUMNS
from tenderlake.sources import archives
from tenderlake.sources.stores import opened_store

# Readers travel to the Python workers by value, so the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTRACTS, WINNERS = "contracts", "winners"
#: Files below this size are read at once: to find the directory of a very short one, zipfile seeks
#: to before its start, and doesn't know the error that Arrow's files raise then.
SMALL_BYTES = 1 << 16
KINDS = {
    CONTRACTS: (CONTRACT_COLUMNS, archives.CONTRACT_PREFIXES),
    WINNERS: (WINNER_COLUMNS, archives.WINNER_PREFIXES),
}


@dataclass
class Archive(InputPartition):
    """One archive: its path below the mirror's folder."""

    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, kind: str) -> None:
        self.folder = folder.rstrip("/")
        self.columns, self.prefixes = KINDS[kind]

    def partitions(self) -> list[Archive]:
        store, root = opened_store(self.folder)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        paths = [info.path[len(root) :].lstrip("/") for info in found if info.type == fs.FileType.File]
        # Spark wants one partition at least; an empty path stands for none.
        return [Archive(path) for path in sorted(paths) if archives.is_release(path, self.prefixes)] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, root = opened_store(self.folder)
        with store.open_input_file(f"{root}/{partition.path}") as opened:
            if opened.size() < SMALL_BYTES:
                opened = io.BytesIO(opened.read())
            yield from archives.record_batches(archives.record_rows(opened, partition.path, self.columns), self.columns)


class ReleaseArchives(DataSource):
    """``spark.read.format("release_archives").option("kind", "contracts").load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "release_archives"

    def schema(self) -> T.StructType:
        return archives.record_schema(KINDS[self.options.get("kind", CONTRACTS)][0])

    def reader(self, schema: T.StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("kind", CONTRACTS))


def mirror_records(spark: SparkSession, folder: str, kind: str = CONTRACTS) -> DataFrame:
    """Every record of the mirror's ``contracts`` or ``winners`` archives.

    The rows are those of ``archives.archive_records``: good records with their values, others with
    a reason in ``_reject``. Unfinished downloads are passed over, and a folder without archives
    gives no rows.
    """
    spark.dataSource.register(ReleaseArchives)
    return spark.read.format(ReleaseArchives.name()).option("kind", kind).load(folder)
