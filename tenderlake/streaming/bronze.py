"""Convert each newly arrived contract archive to typed bronze rows exactly once.

The source is a stream of archive files (``binaryFile`` over the raw mirror
in production). Each micro-batch is parsed by the archive reader, typed by
``to_bronze`` and written with ``foreachBatch`` into a folder named after the
batch id, replacing whatever a failed attempt of the same batch left there.
The streaming checkpoint records which files each batch holds, so a restart
re-runs an unfinished batch over the same files and never repeats a finished
one: every record lands exactly once. ``availableNow`` makes a run process
what has arrived and stop; a run with nothing new writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.operators.layers import to_bronze
from tenderlake.schemas import ARCHIVE_SCHEMA, CONTRACT_COLUMNS
from tenderlake.sources import archives as A


def archive_table_stream(spark: SparkSession, folder: str, pattern: str = "archives.parquet",
                         files_per_batch: int = 1) -> DataFrame:
    """Archive rows (path, modification_time, length, content) from Parquet files as they land.

    What matches ``pattern`` is a Parquet file, or a folder of them as Spark writes a table.
    """
    either = os.path.join(folder, "{" + pattern + "}")  # a stream reads a single file only by a glob
    return spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(either)


def mirror_stream(spark: SparkSession, mirror_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Raw archives from the mirror as they land, paths relative to the mirror root."""
    listing = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(mirror_dir)
    )
    return A.relative_listing(listing, mirror_dir)


def _write_batch(bronze_dir: str, rejects_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        records = A.archive_records(batch, CONTRACT_COLUMNS, A.CONTRACT_PREFIXES)
        records = records.persist()
        try:
            good = to_bronze(A.good_records(records, CONTRACT_COLUMNS))
            good.write.mode("overwrite").partitionBy("src").parquet(
                os.path.join(bronze_dir, f"batch={batch_id}")
            )
            A.rejected_records(records).write.mode("overwrite").parquet(
                os.path.join(rejects_dir, f"batch={batch_id}")
            )
        finally:
            records.unpersist()

    return write


def ingest_bronze(source: DataFrame, bronze_dir: str, rejects_dir: str, checkpoint_dir: str) -> None:
    """Run the ingestion once over everything that has arrived, then stop."""
    query = (
        source.writeStream.foreachBatch(_write_batch(bronze_dir, rejects_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The bronze rows written so far, in the to_bronze column order."""
    written = spark.read.parquet(bronze_dir)
    return written.select(*[c.lower() for c in CONTRACT_COLUMNS], "src")


def run_ingest_bronze_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the archive table incrementally (run twice: the rerun adds nothing)."""
    folder = tables.fresh_folder(spark, "bronze-stream")
    source = archive_table_stream(spark, root)
    for _ in range(2):
        ingest_bronze(source, folder + "/bronze", folder + "/rejects", folder + "/checkpoint")
    return read_bronze(spark, folder + "/bronze")
