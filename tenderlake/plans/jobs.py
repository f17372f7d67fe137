"""The profiling jobs, the silver rebuild and the stateless release build.

Each job writes its tables under an output folder and returns a small
DataFrame listing what it wrote (name and row count), read back from disk.
Intermediate layers are written and read back, which cuts the lineage:
a lost executor recomputes from the last written layer, not from the raw files.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.operators import gold as G
from tenderlake.operators import history as H
from tenderlake.operators import identifiers as I
from tenderlake.operators import layers as L
from tenderlake.operators import profiling as P
from tenderlake.operators import publish as Pb
from tenderlake.operators import spending as S
from tenderlake.operators import versions as Vs
from tenderlake.operators import winners as W
from tenderlake.operators.families import contract_families
from tenderlake.operators.versions import version_key
from tenderlake.sources import archives as A
from tenderlake.sources import mirror as M

#: What the check of the mirror says of files that a release must not use.
FAILING = ("missing", "unlisted", "size_mismatch", "hash_mismatch")


def _write_all(spark: SparkSession, outputs: dict, out_dir: str) -> DataFrame:
    """Write each named DataFrame as Parquet and list the written tables with their rows."""
    listing = None
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
        )
        listing = counted if listing is None else listing.unionByName(counted)
    return listing


def profile_contracts(spark: SparkSession, rows: DataFrame, out_dir: str,
                      delta: str = Vs.DEFAULT_DELTA) -> DataFrame:
    """The contract profiling job: formats, nulls, categories, amounts, codes, delta comparison.

    Scans are shared: the four per-file reports come from one aggregation,
    written first; the three delta comparisons come from one written set of
    weighted pairs.
    """
    work = os.path.join(out_dir, "_shared")
    P.file_measures(rows).write.mode("errorifexists").parquet(os.path.join(work, "file_measures"))
    Vs.delta_pairs(rows, delta).write.mode("errorifexists").parquet(os.path.join(work, "delta_pairs"))
    measures = spark.read.parquet(os.path.join(work, "file_measures"))
    pairs = spark.read.parquet(os.path.join(work, "delta_pairs"))
    esito = str(Vs.CONTRACT_COLUMNS.index("ESITO"))
    reports = dict(P.file_reports(measures))
    reports.update({
        "value_frequencies": P.value_frequencies(rows),
        "amount_profile": P.amount_profile(rows),
        "main_row_audit": P.main_row_audit(rows),
        "authority_code_kinds": I.authority_code_kinds(rows),
        "validate_company_codes": I.validate_company_codes(rows),
        "delta_years": Vs.delta_years(rows, delta),
        "field_diff": Vs.field_diff_of_pairs(pairs),
        "outcome_transitions": Vs.outcome_transitions_of_pairs(pairs, esito),
        "change_kinds": Vs.change_kinds_of_pairs(pairs),
        "delta_overlap": Vs.delta_overlap(rows),
    })
    return _write_all(spark, reports, out_dir)


def winner_profile_reports(winners: DataFrame, contracts: DataFrame) -> dict:
    return {
        "winner_overview": W.winner_overview(winners),
        "winners_per_lot": W.winners_per_lot(winners),
        "role_counts": W.role_counts(winners),
        "entity_type_counts": W.entity_type_counts(winners),
        "code_kind_shares": W.code_kind_shares(winners),
        "person_entity_types": W.person_entity_types(winners),
        "code_shapes": I.code_shapes(winners),
        "names_per_code": W.names_per_code(winners),
        "joint_ventures": W.joint_ventures(winners),
        "join_coverage": W.join_coverage(winners, contracts),
    }


def profile_winners(spark: SparkSession, winners: DataFrame, contracts: DataFrame, out_dir: str) -> DataFrame:
    """The winner profiling job: code kinds, roles, types, joint ventures, names, coverage."""
    return _write_all(spark, winner_profile_reports(winners, contracts), out_dir)


def build_silver(spark: SparkSession, rows: DataFrame, winners: DataFrame, out_dir: str) -> DataFrame:
    """Full rebuild: bronze, then current lots, category bridge, entities and recipients.

    Bronze is written partitioned by release file and read back; silver is
    built from the written bronze. Current lots are written sorted by lot id.
    """
    bronze_dir = os.path.join(out_dir, "bronze")
    with tables.settings_held(spark, tables.OPEN_FILES):
        L.to_bronze(rows).write.mode("errorifexists").partitionBy("src").parquet(bronze_dir)
    bronze = spark.read.parquet(bronze_dir)
    lots_dir = os.path.join(out_dir, "lots")
    merged = L.merge_versions(bronze.filter(F.col("flag_prevalente")))
    with tables.settings_held(spark, tables.SMALL_PARTS):
        merged.sortWithinPartitions("cig").write.mode("errorifexists").parquet(lots_dir)
    lots = spark.read.parquet(lots_dir)
    listing = _write_all(spark, {
        "cpv_bridge": L.cpv_bridge_typed(bronze, lots),
        "authority_entities": L.authority_entities(rows),
        "company_entities": L.company_entities(winners),
        "recipients": L.recipients(winners),
    }, out_dir)
    for name, path in (("bronze", bronze_dir), ("lots", lots_dir)):
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        listing = counted.unionByName(listing)
    return listing


def failed_files(verification: DataFrame, failing: Collection[str] = FAILING) -> DataFrame:
    """``src`` and ``status`` of the files of which every copy in the mirror has one of the ``failing`` statuses."""
    src = F.regexp_extract("path", r"([^/]*?)(?:\.zip)?\z", 1).alias("src")
    return verification.groupBy(src).agg(
        F.bool_and(F.col("status").isin(*failing)).alias("failed"), F.max("status").alias("status")
    ).filter("failed").select("src", "status")


def with_loaded_rows(archived: DataFrame, loaded: DataFrame, failed: DataFrame) -> DataFrame:
    """Loaded rows without those of failed files, and the archives' rows that are not among them.

    A file may be both loaded and in an archive; its rows then count once. Only rows of such files
    are compared, so all other loaded rows pass without a shuffle.
    """
    kept = loaded.join(F.broadcast(failed.select("src")), "src", "left_anti").select(archived.columns)
    in_both = kept.join(F.broadcast(archived.select("src").distinct()), "src", "left_semi").select(archived.columns)
    return kept.unionByName(archived.exceptAll(in_both))


def manifest_state(manifest: DataFrame) -> str:
    """A fingerprint of what the manifest says, the same for any order and repetition of its lines."""
    lines = manifest.distinct().select(F.sha2(F.to_json(F.struct(*sorted(manifest.columns))), 256).alias("line"))
    halves = [F.conv(F.substring("line", first, 15), 16, 10).cast("decimal(38,0)") for first in (1, 16, 31)]
    found = lines.agg(F.count(F.lit(1)), *[F.sum(half) for half in halves]).first()
    return "-".join(str(value or 0) for value in found)


def release_build(spark: SparkSession, archives: DataFrame, manifest: DataFrame, releases_dir: str,
                  label: str | None = None, contracts: DataFrame | None = None,
                  winners: DataFrame | None = None, previous: str | None = None,
                  failing: Collection[str] = FAILING) -> DataFrame:
    """Stateless release: verify the mirror, rebuild every layer, report quality, publish.

    Everything is rebuilt into a new folder ``<releases_dir>/release=<label>``
    from the raw archives that agree with the manifest, together with the
    rows already loaded from other files (``contracts`` and ``winners``).
    Loaded rows of a file that fails verification, its status being one of
    ``failing``, are left out and counted in ``left_out``; those of files
    that neither the mirror nor the manifest names stay. ``changelog`` compares
    the lots with those of the release whose last file was ``previous``. Nothing from an
    earlier release is read or changed. The verification report, which names
    the files left out, is written before any rebuild starts, and rejected
    archives are listed with their reasons. Raw and typed rows stay in the
    work folder: what is published holds no personal code. The listing
    of published tables is written last, as ``_release`` inside the folder,
    so a release without it is incomplete.
    """
    label = label or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    out = os.path.join(releases_dir, f"release={label}")
    checks = os.path.join(out, "checks")
    listing = _write_all(spark, {"verification": M.verify_mirror(manifest, archives)}, checks)
    verification = spark.read.parquet(os.path.join(checks, "verification"))
    intact = archives.join(verification.filter("status = 'ok'").select("path"), "path", "left_semi")
    work = tables.fresh_folder(spark, "release")
    records = {}
    for name, columns, prefixes in (
        ("contracts", A.CONTRACT_COLUMNS, A.CONTRACT_PREFIXES), ("winners", A.WINNER_COLUMNS, A.WINNER_PREFIXES),
    ):  # each archive is parsed once, for its rows and its rejects
        A.archive_records(intact, columns, prefixes).write.parquet(os.path.join(work, name))
        records[name] = spark.read.parquet(os.path.join(work, name))
    rejected = A.rejected_records(records["contracts"]).unionByName(A.rejected_records(records["winners"]))
    listing = listing.unionByName(_write_all(spark, {"rejected_archives": rejected}, checks))
    failed = failed_files(verification, failing)
    sources, left_out = {}, []
    for name, columns, loaded in (
        ("contracts", A.CONTRACT_COLUMNS, contracts), ("winners", A.WINNER_COLUMNS, winners),
    ):
        sources[name] = A.good_records(records[name], columns)
        if loaded is not None:
            path = os.path.join(work, f"all_{name}")
            with_loaded_rows(sources[name], loaded, failed).write.parquet(path)
            sources[name] = spark.read.parquet(path)
            left_out.append(loaded.join(F.broadcast(failed), "src").groupBy("src", "status").agg(
                F.count(F.lit(1)).alias("rows")).withColumn("loaded_as", F.lit(name)))
    if left_out:
        listing = listing.unionByName(_write_all(spark, {"left_out": reduce(DataFrame.unionByName, left_out)}, checks))
    rows, winners = sources["contracts"].filter(F.col("cig").isNotNull()), sources["winners"]
    build_silver(spark, rows, winners, os.path.join(work, "silver"))
    main = spark.read.parquet(os.path.join(work, "silver", "bronze")).filter("flag_prevalente")
    state = spark.createDataFrame([(manifest_state(manifest),)], "manifest string").select(
        "manifest", main.agg(F.max(version_key("src"))["src"]).scalar().alias("last_file"))
    listing = listing.unionByName(_write_all(spark, {
        "changelog": H.release_changelog(main, previous),
        "withdrawn_values": H.withdrawn_values(main),
        "state": state,
    }, checks))
    listing = listing.unionByName(_write_all(spark, {
        name: I.without_personal_codes(spark.read.parquet(os.path.join(work, "silver", name)))
        for name in ("lots", "cpv_bridge", "authority_entities", "company_entities", "recipients")
    }, os.path.join(out, "silver")))
    lots = spark.read.parquet(os.path.join(work, "silver", "lots"))
    flagged = L.plausibility_flags(lots).withColumn("flagged", F.col("big_direct_award") | F.col("above_tender"))
    entities = spark.read.parquet(os.path.join(out, "silver", "company_entities"))
    company = G.company_totals(flagged, winners)
    listing = listing.unionByName(_write_all(spark, {
        "authority_totals": G.authority_totals(flagged).sortWithinPartitions("authority_key"),
        "municipality_totals": G.municipality_totals(flagged).sortWithinPartitions("luogo_istat"),
        "company_totals": company.sortWithinPartitions("company_key"),
        "top_companies": G.top_companies(company, entities),
        "threshold_breakdown": G.threshold_breakdown(lots),
        "value_concentration": G.value_concentration(lots),
        "peer_indicator": G.peer_indicator(lots),
        "spending_flows": S.spending_flows(flagged, winners),
        "explorer_pages": S.sorted_pages(tables.written(S.explorer_pages(flagged, winners), "pages")),
        "contract_families": contract_families(flagged),
        "quality_report": Pb.quality_report(rows, winners),
    }, os.path.join(out, "gold")))
    regional = Pb.write_regional(lots, os.path.join(out, "gold", "regional"))
    index = Pb.search_index(
        spark.read.parquet(os.path.join(out, "silver", "authority_entities")), entities,
        os.path.join(out, "gold", "search_index"),
    )
    extra = regional.agg(F.sum("lots").cast("long").alias("rows")).select(
        F.lit("regional").alias("table"), "rows", F.lit(os.path.join(out, "gold", "regional")).alias("path")
    ).unionByName(index.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("search_index").alias("table"), "rows", F.lit(os.path.join(out, "gold", "search_index")).alias("path")
    ))
    listing = listing.unionByName(extra)
    listing.coalesce(1).write.mode("errorifexists").json(os.path.join(out, "_release"))
    return spark.read.schema("table string, rows long, path string").json(os.path.join(out, "_release"))


def last_release(spark: SparkSession, releases_dir: str) -> str | None:
    """The folder of the latest complete release, None before the first."""
    names = [name for name in tables.list_names(spark, releases_dir) if name.startswith("release=")]
    folders = [os.path.join(releases_dir, name) for name in sorted(names, reverse=True)]
    return next((f for f in folders if tables.path_exists(spark, os.path.join(f, "_release", "_SUCCESS"))), None)


def publish_verified_release(spark: SparkSession, archives: DataFrame, manifest: DataFrame, releases_dir: str,
                             label: str | None = None) -> str:
    """Publish a release from the verified archives alone, once for each state of the manifest.

    Returns the folder of the latest release: a new one, or the one that is there when the
    manifest says the same as it did then. Labels must rise from one release to the next. A
    release that was broken off is no release; the next run publishes anew.
    """
    last, previous = last_release(spark, releases_dir), None
    if last:
        state = spark.read.parquet(os.path.join(last, "checks", "state")).first()
        if state["manifest"] == manifest_state(manifest):
            return last
        previous = state["last_file"]
    release_build(spark, archives, manifest, releases_dir, label, previous=previous)
    return last_release(spark, releases_dir)


def released_lots(spark: SparkSession, release: str) -> DataFrame:
    """The current lots of a release with their values, outcome and the authority's code, unless that is a person's."""
    return spark.read.parquet(os.path.join(release, "silver", "lots")).select(
        "cig", F.col("cf_amministrazione_appaltante").alias("authority_code"), "importo_lotto", "data_pubblicazione",
        "esito", "latest_src",
    )


def run_profile_contracts(spark: SparkSession, root: str) -> DataFrame:
    return profile_contracts(spark, tables.contract_rows(spark, root), tables.fresh_folder(spark, "contract-profile"))


def run_profile_winners(spark: SparkSession, root: str) -> DataFrame:
    return profile_winners(
        spark, tables.winner_rows(spark, root), tables.contract_rows(spark, root),
        tables.fresh_folder(spark, "winner-profile"),
    )


def run_build_silver(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(
        spark, tables.contract_rows(spark, root), tables.winner_rows(spark, root),
        tables.fresh_folder(spark, "silver"),
    )


def run_release_build(spark: SparkSession, root: str) -> DataFrame:
    return release_build(
        spark, tables.read_table(spark, root, "archives"), tables.read_table(spark, root, "manifest"),
        tables.fresh_folder(spark, "releases"),
        contracts=tables.contract_rows(spark, root), winners=tables.winner_rows(spark, root),
        previous=H.PREVIOUS_RELEASE,
    )


def run_verified_release(spark: SparkSession, root: str) -> DataFrame:
    return released_lots(spark, publish_verified_release(
        spark, tables.read_table(spark, root, "archives"), tables.read_table(spark, root, "manifest"),
        tables.fresh_folder(spark, "verified-releases"),
    ))
