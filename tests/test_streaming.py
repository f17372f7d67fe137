"""Incremental jobs end where a full rebuild ends, however often they restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tenderlake.operators import layers as L
from tenderlake.operators.versions import version_key
from tenderlake.schemas import CONTRACT_ROW_SCHEMA
from tenderlake.streaming import bronze as B
from tenderlake.streaming import upsert as U


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_stream_in_any_order_with_replays_equals_merge(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(os.path.join(root, "cig_rows.parquet"))
    landing = str(tmp_path / "landing")
    srcs = [r.src for r in rows.select("src").distinct().orderBy(version_key("src").desc()).collect()]
    half = len(srcs) // 2
    # First run: the newer half of the files, newest first; one delivered twice.
    for i, src in enumerate(srcs[:half] + srcs[:1]):
        rows.filter(F.col("src") == src).write.parquet(f"{landing}/{i:03d}")
    source = U.contract_file_stream(spark, landing, files_per_batch=2)
    U.upsert_stream(source, str(tmp_path / "table"), str(tmp_path / "ckpt"))
    # The job stops; the older files land; a restart picks them up.
    for i, src in enumerate(srcs[half:], start=half + 1):
        rows.filter(F.col("src") == src).write.parquet(f"{landing}/{i:03d}")
    U.upsert_stream(source, str(tmp_path / "table"), str(tmp_path / "ckpt"))
    U.upsert_stream(source, str(tmp_path / "table"), str(tmp_path / "ckpt"))
    current = U.read_current_lots(spark, str(tmp_path / "table"))
    expected = L.merged_lots(rows)
    assert same_rows(current.select(*expected.columns), expected)


def test_a_batch_with_one_lot_rewrites_one_bucket(spark, data_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(data_dir, "odd", "cig_rows.parquet"))
    table = str(tmp_path)
    one = rows.filter("flag_prevalente = '1' and cig is not null").select("cig").first()["cig"]
    U.upsert_batch(rows.filter("src not like '2026%'"), 0, table, buckets=8)
    U.upsert_batch(rows.filter(F.col("cig") == one), 1, table, buckets=8)
    assert len([name for name in os.listdir(tmp_path / "batch=1") if name.startswith("bucket=")]) == 1
    for _ in range(2):  # the second time as after a crash
        U.upsert_batch(rows, 2, table, buckets=8)
    expected = L.merged_lots(rows)
    assert same_rows(U.read_current_lots(spark, table).select(*expected.columns), expected)
    with pytest.raises(ValueError):
        U.upsert_batch(rows, 3, table, buckets=9)


def test_a_batch_writes_only_its_own_lots(spark, tmp_path):
    given = {"flag_prevalente": "1", "src": "20260901-cig_csv", "ESITO": "a"}
    rows = spark.createDataFrame(
        [tuple({**given, "cig": str(lot)}.get(c) for c in CONTRACT_ROW_SCHEMA.names) for lot in range(20)], CONTRACT_ROW_SCHEMA)
    U.upsert_batch(rows, 0, str(tmp_path), buckets=1)
    U.upsert_batch(rows.where("cig = '7'").withColumns({"src": F.lit("20261001-cig_csv"), "ESITO": F.lit("b")}), 1, str(tmp_path), buckets=1)
    assert spark.read.parquet(str(tmp_path / "batch=1")).count() == 1
    current = U.read_current_lots(spark, str(tmp_path))
    assert current.count() == 20 and [row["cig"] for row in current.where("esito = 'B'").collect()] == ["7"]
