"""Written intermediates and the disk space they take."""

from __future__ import annotations

import time

from tenderlake.tables import OPEN_FILES, SHUFFLE_CLEANUP, settings_held, written


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = files.mkString("\n").split("\n")
    return {name for name in names if "/shuffle_" in name and name.endswith(".data")}


def test_written_tables_leave_no_shuffle_files(spark):
    setting, before = spark.conf.get(SHUFFLE_CLEANUP), shuffle_files(spark)
    counts = written(spark.range(1000).selectExpr("id % 10 as digit").groupBy("digit").count(), "digits")
    deadline = time.monotonic() + 20  # the files are deleted in the background
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert {row["count"] for row in counts.collect()} == {100}
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_rows_written_into_folders_are_not_sorted(spark, tmp_path):
    rows = spark.range(20, numPartitions=1).selectExpr("id", "id % 2 as folder")
    with settings_held(spark, OPEN_FILES):
        rows.write.partitionBy("folder").parquet(str(tmp_path / "rows"))
    assert spark.conf.get(*OPEN_FILES) == "0"
    assert len(list(tmp_path.glob("rows/folder=*/*.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 20
