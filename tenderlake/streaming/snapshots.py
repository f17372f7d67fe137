"""Take in files that are published again under their old name.

A snapshot keeps its name while its content changes. A ledger holds, for every file name, the
SHA-256 of each edition taken in. A delivery with the content that is held now changes nothing;
any other replaces the rows of the former edition. Rows of other files are not touched.

Each edition's rows lie in a folder of their own, and the ledger's entry is written after them. A
batch that was broken off has no entry, so it is simply done again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake import tables
from tenderlake.sources.stores import sha256_of

LEDGER_SCHEMA = "src string, path string, sha256 string, bytes long, folder string"
Reader = Callable[[SparkSession, str], DataFrame]


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Files as they land below ``landing_dir``, oldest first; each delivery needs a folder of its own."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .drop("content")  # a value holds 2 GB at most, a file may be larger
    )


def ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every edition taken in: ``batch``, ``src`` (the file's name), ``path``, ``sha256``, ``bytes``, ``folder``."""
    folder = os.path.join(table_dir, "ledger")
    if not tables.path_exists(spark, folder):
        return spark.createDataFrame([], LEDGER_SCHEMA + ", batch long")
    return spark.read.schema(LEDGER_SCHEMA + ", batch long").parquet(folder)


def held_editions(editions: DataFrame) -> DataFrame:
    """The latest edition of each file: ``src``, ``sha256`` and ``folder``."""
    latest = F.max_by(F.struct("sha256", "folder"), "batch")
    return editions.groupBy("src").agg(latest.alias("held")).select("src", "held.*")


def with_hash(files: DataFrame) -> DataFrame:
    """Files with the SHA-256 of their content, ``new_sha256``, read a piece at a time."""

    def add_hash(batches):
        for batch in batches:
            hashes = pa.array([sha256_of(path) for path in batch.column("path").to_pylist()], pa.string())
            yield batch.append_column("new_sha256", hashes)

    return files.mapInArrow(add_hash, T.StructType([*files.schema, T.StructField("new_sha256", T.StringType())]))


def take_in(deliveries: DataFrame, batch: int, table_dir: str, read: Reader) -> None:
    """Replace the rows of all files that were delivered with new content.

    Of several deliveries of one file the latest counts. ``read`` gives the rows of a path, which
    must lie on a store that Arrow opens. Also usable without a stream, on a ``binaryFile`` listing
    and with a rising ``batch`` number: that finds files that were overwritten in place.
    """
    spark = deliveries.sparkSession
    name = F.regexp_extract("path", r"([^/]+?)(?:\.[^./]*)?\z", 1)
    file = F.max_by(F.struct("path", "length"), F.struct("modificationTime", "path")).alias("file")
    latest = with_hash(deliveries.groupBy(name.alias("src")).agg(file).select("src", "file.*"))
    held = held_editions(ledger(spark, table_dir).where(F.col("batch") < batch))
    changed = latest.join(held, "src", "left").where("sha256 is null or sha256 <> new_sha256")
    entries = []
    for place, row in enumerate(changed.orderBy("src").collect()):  # one row per delivered file
        folder = os.path.join(table_dir, "editions", f"{batch}-{place}")
        read(spark, row["path"]).write.mode("overwrite").parquet(folder)
        entries.append((row["src"], row["path"], row["new_sha256"], row["length"], folder))
    if entries:
        entered = spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1)
        entered.write.mode("overwrite").parquet(os.path.join(table_dir, "ledger", f"batch={batch}"))


def refresh_stream(source: DataFrame, table_dir: str, checkpoint_dir: str, read: Reader) -> None:
    """Take in everything that has been delivered, then stop; a restart takes in nothing twice."""
    query = (
        source.writeStream.foreachBatch(lambda rows, batch: take_in(rows, batch, table_dir, read))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the edition of each file that is held now."""
    folders = [row["folder"] for row in held_editions(ledger(spark, table_dir)).collect()]  # one row per file name
    if not folders:
        raise FileNotFoundError(f"no edition was taken in under {table_dir}")
    return spark.read.parquet(*folders)
