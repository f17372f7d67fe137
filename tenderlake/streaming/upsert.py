"""Upsert release files into the stored current-lot table as they arrive.

The stored table keeps, for every lot and field, the pair (file order, value)
of the latest non-null version, so merging is taking a maximum: it is
associative, commutative and idempotent. A file delivered twice, or files
arriving out of order, give the same table as merging everything at once.

Lots are dealt over buckets by a hash of their id. Each micro-batch adds the
states of its own lots, in a folder named after the batch id, and rewrites no
others; readers take the maximum where several batches hold a lot. A batch is
complete once its ``_SUCCESS`` marker exists. A restart re-runs an unfinished
batch and replaces what it left, so no file is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.functions.membership import likely_among, surely_not_among
from tenderlake.operators.layers import MERGE_EXCLUDED, bronze_main_rows, repeated_lots
from tenderlake.operators.versions import version_key
from tenderlake.schemas import CONTRACT_ROW_SCHEMA

BATCH_PREFIX, BUCKET_PREFIX = "batch=", "bucket="
#: Buckets of a table. Each is written by one task, so large tables need more.
BUCKETS = 64


def field_states(rows: DataFrame) -> DataFrame:
    """Per lot, the (file order, value) state of every field, from typed main rows with their ``bucket``."""
    fields = [c for c in rows.columns if c not in MERGE_EXCLUDED | {"bucket"}]
    vk = F.col("__vk")
    return rows.withColumn("__vk", version_key("src")).groupBy("bucket", "cig").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(vk.alias("k"), F.col(c).alias("v")))).alias(c) for c in fields],
        F.max(vk).alias("latest"),
    )


def current_lots(states: DataFrame) -> DataFrame:
    """The current-lot table (the merged values) from the stored states."""
    fields = [c for c in states.columns if c not in ("cig", "latest")]
    return states.select("cig", *[F.col(c)["v"].alias(c) for c in fields], F.col("latest")["src"].alias("latest_src"))


def bucket_of(cig: str, buckets: int) -> Column:
    """A lot's bucket, with the number of all: a table can't be read with another number by mistake."""
    return F.concat(F.pmod(F.xxhash64(cig), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def stored_buckets(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders of all buckets that complete batches have written."""
    found = []
    for name in tables.list_names(spark, table_dir):
        folder = os.path.join(table_dir, name)
        if name.startswith(BATCH_PREFIX) and tables.path_exists(spark, os.path.join(folder, "_SUCCESS")):
            found += [os.path.join(folder, b) for b in tables.list_names(spark, folder) if b.startswith(BUCKET_PREFIX)]
    return found


def upsert_batch(batch: DataFrame, batch_id: int, table_dir: str, buckets: int = BUCKETS) -> None:
    """Merge contract rows into the table of current lots; ``buckets`` stays the same for a table.

    Rows are shuffled once, as they are, and become states in the task that writes their bucket.
    """
    if any(not folder.endswith(f"-of-{buckets}") for folder in stored_buckets(batch.sparkSession, table_dir)):
        raise ValueError(f"{table_dir} has another number of buckets than {buckets}")
    rows = bronze_main_rows(batch).withColumn("bucket", bucket_of("cig", buckets)).repartition("bucket")
    field_states(rows).write.mode("overwrite").partitionBy("bucket").parquet(
        os.path.join(table_dir, f"{BATCH_PREFIX}{batch_id}"))


def contract_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw contract rows from Parquet files landing under ``landing_dir``."""
    return (
        spark.readStream.schema(CONTRACT_ROW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def upsert_stream(source: DataFrame, table_dir: str, checkpoint_dir: str, buckets: int = BUCKETS) -> None:
    """Apply everything that has arrived to the stored current-lot table, then stop."""
    query = (
        source.writeStream.foreachBatch(lambda rows, batch: upsert_batch(rows, batch, table_dir, buckets))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current_lots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current lots; only those that several batches hold are merged here."""
    folders = stored_buckets(spark, table_dir)
    if not folders:
        raise FileNotFoundError(f"no completed batch under {table_dir}")
    states = spark.read.parquet(*folders)
    repeated = repeated_lots(states)
    merged = likely_among(states, repeated, "cig").groupBy("cig").agg(
        *[F.max(c).alias(c) for c in states.columns if c != "cig"])
    return current_lots(merged.unionByName(surely_not_among(states, repeated, "cig")))
