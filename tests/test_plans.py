"""The jobs end to end: shared scans give the standalone reports; releases hold no personal code."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tenderlake.functions import codes as C
from tenderlake.operators import profiling as P
from tenderlake.operators import versions as Vs
from tenderlake.plans import jobs as J


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profile_job_equals_standalone_reports(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(os.path.join(root, "cig_rows.parquet"))
    listing = {r.table: r.path for r in J.profile_contracts(spark, rows, str(tmp_path / "p")).collect()}
    assert len(listing) == 14
    for name, standalone in (
        ("file_overview", P.file_overview(rows)),
        ("null_rates", P.null_rates(rows)),
        ("cpv_profile", P.cpv_profile(rows)),
        ("field_diff", Vs.field_diff(rows)),
        ("change_kinds", Vs.change_kinds(rows)),
        ("outcome_transitions", Vs.outcome_transitions(rows)),
    ):
        assert same_rows(spark.read.parquet(listing[name]), standalone), name


def test_release_holds_all_loaded_files_that_do_not_fail(spark, data_dir, tmp_path):
    def read(name):
        return spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))

    listing = J.release_build(
        spark, read("archives"), read("manifest"), str(tmp_path), label="test",
        contracts=read("cig_rows"), winners=read("winner_rows"),
    )
    paths = {r.table: r.path for r in listing.collect()}
    lots, checked = spark.read.parquet(paths["lots"]), spark.read.parquet(paths["verification"]).collect()
    failed = [os.path.basename(r.path).removesuffix(".zip") for r in checked if r.status != "ok"]
    main = read("cig_rows").filter("cig IS NOT NULL AND flag_prevalente = '1'").filter(~F.col("src").isin(failed))
    assert main.join(lots, "cig", "left_anti").count() == 0 < main.count()
    for name in ("lots", "recipients", "authority_entities", "company_entities"):
        table = spark.read.parquet(paths[name])
        texts = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
        leaks = table.agg(*[F.count_if(C.is_personal_code(text)).alias(text) for text in texts]).first()
        assert not any(leaks), (name, leaks)


def test_loaded_rows_join_those_of_archives(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "cig string, src string")

    archived = table(("a", "one"), ("new", "one"))
    loaded = table(("a", "one"), ("b", "two"), ("b", "two"), ("c", "bad"), ("d", None))
    failed = J.failed_files(spark.createDataFrame(
        [("x/one.zip", "ok"), ("y/one.zip", "missing"), ("x/bad.zip", "hash_mismatch")], "path string, status string"))
    found = sorted(map(tuple, J.with_loaded_rows(archived, loaded, failed).collect()))
    assert found == [("a", "one"), ("b", "two"), ("b", "two"), ("d", None), ("new", "one")]
