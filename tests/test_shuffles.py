"""Rows and columns that a report doesn't need stay out of its shuffles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tenderlake.functions.membership import likely_among, surely_not_among
from tenderlake.operators import layers as L
from tenderlake.operators.profiling import file_overview
from tenderlake.schemas import CONTRACT_ROW_SCHEMA
from tests.test_tables import shuffle_files


@pytest.fixture(scope="module")
def long_lots(spark):
    """2,000 lots with a long text each, of which 20 are in two files."""
    texts = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{part}")), 512) for part in range(8)])
    lots = spark.range(2000).select("id", F.explode(F.expr("if(id < 20, array('a', 'b'), array('a'))")).alias("src"))
    given = {"cig": F.col("id").cast("string"), "src": F.col("src"), "flag_prevalente": F.lit("1"), "oggetto_gara": texts}
    return lots.select(*[given.get(f.name, F.lit(None).cast("string")).alias(f.name) for f in CONTRACT_ROW_SCHEMA])


def shuffled_bytes(spark, rows) -> int:
    before = shuffle_files(spark)
    rows.write.format("noop").mode("overwrite").save()
    return sum(os.path.getsize(file) for file in shuffle_files(spark) - before)


def test_lots_of_one_row_are_merged_without_a_shuffle(spark, long_lots):
    merged = L.merged_lots(long_lots)
    assert shuffled_bytes(spark, merged) < 400_000  # all texts have 2 MB
    assert shuffled_bytes(spark, L.merge_versions(L.bronze_main_rows(long_lots))) < 400_000
    assert merged.count() == merged.select("cig").distinct().count() == 2000
    assert merged.where("latest_src = 'b'").count() == 20


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("key"), "id")
    wanted = rows.where("id % 100 = 0").select("key")
    kept = likely_among(rows, wanted, "key")
    assert kept.columns == ["key", "id"]
    assert kept.join(wanted, "key", "left_semi").count() == 1000
    assert kept.count() < 1100
    assert likely_among(rows, wanted.limit(0), "key").count() == 0
    assert surely_not_among(rows, wanted, "key").exceptAll(rows.exceptAll(kept)).count() == 0
    assert surely_not_among(rows, wanted, "key").count() == 100_000 - kept.count()
    assert surely_not_among(rows, wanted.limit(0), "key").count() == 100_000


def test_overview_counts_lots_once_and_keeps_files_without_name(spark):
    schema = "src string, cig string, flag_prevalente string, data_pubblicazione string"
    rows = spark.createDataFrame(
        [("a", "x", "1", "2025-01-02"), ("a", "x", "0", "2025-01-01"), ("a", None, None, None), (None, "y", "1", None)],
        schema,
    )
    found = {row["file"]: tuple(row)[1:] for row in file_overview(rows).collect()}
    assert found == {"a": (3, 1, 1, "2025-01-01", "2025-01-02"), None: (1, 1, 0, None, None)}
