"""Gold summaries over the current lots: totals, thresholds, concentration, peers, links.

Lots are the merged silver rows with their plausibility flags. Implausible
values are shown apart rather than dropped. Every summary is one aggregation
keyed on its output grain with map-side partial aggregation, so a key that
holds a large share of all lots (a central purchasing body) is reduced in
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.functions import codes as C
from tenderlake.functions import values as V
from tenderlake.operators import layers as L

PERSONS_KEY = "PERSONS"


def _totals(lots: DataFrame, keys, value_type: str = "decimal(20,2)") -> DataFrame:
    amount = F.col("importo_lotto")
    flagged = F.col("flagged")
    return lots.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(F.when(~flagged, amount)).cast(value_type).alias("value"),
        F.count_if(flagged).alias("flagged_lots"),
        F.sum(F.when(flagged, amount)).cast(value_type).alias("flagged_value"),
    )


def authority_totals(lots: DataFrame) -> DataFrame:
    """Lots and value per authority key, year and procedure; flagged value apart."""
    keyed = lots.withColumn("authority_key", C.authority_key("cf_amministrazione_appaltante", "codice_ausa"))
    return _totals(
        keyed,
        ["authority_key", F.col("anno_pubblicazione").alias("year"),
         F.col("tipo_scelta_contraente").alias("procedure")],
    )


def municipality_totals(lots: DataFrame) -> DataFrame:
    """Lots and value per municipality code (as published), year and procedure."""
    return _totals(
        lots,
        ["luogo_istat", F.col("anno_pubblicazione").alias("year"),
         F.col("tipo_scelta_contraente").alias("procedure")],
    )


def company_key(recipient) -> F.Column:
    """Company key of a recipient: persons pooled as 'PERSONS', never named."""
    r = F.col(recipient) if isinstance(recipient, str) else recipient
    return F.when(C.has_personal_shape(r), F.lit(PERSONS_KEY)).otherwise(r)


def company_totals(lots: DataFrame, winners: DataFrame) -> DataFrame:
    """Lots won and value received per company, year and procedure.

    Each lot is split equally among its distinct recipients (exact decimal
    division), so over all keys the value equals the unflagged value of the
    lots having a recipient. Recipients of unknown lots are left out.
    """
    rec = L.recipient_counts(winners).select(
        "cig", company_key("recipient").alias("company_key"), "recipients"
    )
    lot_side = lots.select(
        "cig", F.col("anno_pubblicazione").alias("year"),
        F.col("tipo_scelta_contraente").alias("procedure"), "importo_lotto", "flagged",
    )
    joined = rec.join(lot_side, "cig")
    piece = F.col("importo_lotto") / F.col("recipients").cast("decimal(20,0)")
    per_lot = joined.groupBy("company_key", "year", "procedure", "cig", "flagged").agg(
        F.sum(piece).alias("part")
    )
    flagged = F.col("flagged")
    return per_lot.groupBy("company_key", "year", "procedure").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(F.when(~flagged, F.col("part"))).cast("decimal(24,4)").alias("value"),
        F.count_if(flagged).alias("flagged_lots"),
        F.sum(F.when(flagged, F.col("part"))).cast("decimal(24,4)").alias("flagged_value"),
    )


def top_companies(totals: DataFrame, entities: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with the most unflagged value over all years and procedures.

    The k companies are written first. Their keys, bounded by ``k``, are
    broadcast to pick out their names, so no other name is shuffled.
    """
    per_key = (
        totals.filter(F.col("company_key").isNotNull())
        .groupBy("company_key")
        .agg(F.sum("lots").cast("long").alias("lots"), F.sum("value").cast("decimal(24,4)").alias("value"))
    )
    top = per_key.orderBy(F.col("value").desc_nulls_last(), F.col("company_key").asc()).limit(k)
    top = tables.written(top, "top-companies")
    names = entities.select(F.col("company_code").alias("company_key"), "name")
    names = names.join(F.broadcast(top.select("company_key")), "company_key", "left_semi")
    return (
        top.join(names, "company_key", "left")
        .select("company_key", F.when(F.col("company_key") != PERSONS_KEY, F.col("name")).alias("name"),
                "lots", "value")
        .orderBy(F.col("value").desc_nulls_last(), F.col("company_key").asc())
    )


def threshold_breakdown(lots: DataFrame) -> DataFrame:
    """Direct awards against all other procedures: lots, value and lots above thresholds."""
    amount = F.col("importo_lotto")
    group = F.when(V.is_direct_award("tipo_scelta_contraente"), "direct").otherwise("other")
    return lots.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(amount).cast("decimal(20,2)").alias("total"),
        F.count_if(amount > 140_000).alias("over_140k"),
        F.count_if(amount > 1_000_000).alias("over_1m"),
        F.count_if(amount > 100_000_000).alias("over_100m"),
        F.sum(F.when(amount > 100_000_000, amount)).cast("decimal(20,2)").alias("value_over_100m"),
    )


THRESHOLD_BREAKDOWN_SQL = """
WITH l AS (
  SELECT cig, max(CASE WHEN v IS NOT NULL THEN {'r': r, 'p': p, 's': src, 'v': v} END).v AS v,
         max(CASE WHEN t IS NOT NULL THEN {'r': r, 'p': p, 's': src, 'v': t} END).v AS t
  FROM (SELECT cig, src,
      CASE WHEN regexp_full_match(src, 'cig_csv_[0-9]{4}_[0-9]{2}') THEN 0
           WHEN regexp_full_match(src, '[0-9]{6}01-cig_csv') THEN 1 ELSE 2 END AS r,
      CASE WHEN regexp_full_match(src, 'cig_csv_[0-9]{4}_[0-9]{2}') THEN substr(src, 9, 4)::INT * 100 + substr(src, 14, 2)::INT
           WHEN regexp_full_match(src, '[0-9]{6}01-cig_csv') THEN substr(src, 1, 6)::INT ELSE 0 END AS p,
      CASE WHEN regexp_full_match(importo_lotto, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(importo_lotto AS DECIMAL(18,2)) END AS v,
      upper(CASE WHEN NOT regexp_full_match(tipo_scelta_contraente, '\\s*') THEN tipo_scelta_contraente END) AS t
    FROM cig_rows WHERE flag_prevalente = '1')
  GROUP BY cig)
SELECT CASE WHEN starts_with(t, 'AFFIDAMENTO DIRETTO') THEN 'direct' ELSE 'other' END AS "group",
  count(*)::BIGINT AS lots, sum(v)::DECIMAL(20,2) AS total,
  count(*) FILTER (WHERE v > 140000)::BIGINT AS over_140k,
  count(*) FILTER (WHERE v > 1000000)::BIGINT AS over_1m,
  count(*) FILTER (WHERE v > 100000000)::BIGINT AS over_100m,
  sum(v) FILTER (WHERE v > 100000000)::DECIMAL(20,2) AS value_over_100m
FROM l GROUP BY 1
"""


def value_concentration(lots: DataFrame, k: int = 10) -> DataFrame:
    """Value of the k largest lots against the value of all lots.

    The top k come from a bounded top-k (TakeOrderedAndProject); the total is
    a scalar subquery, so no join is needed.
    """
    valued = lots.select("importo_lotto").filter(F.col("importo_lotto").isNotNull())
    top = valued.orderBy(F.col("importo_lotto").desc()).limit(k).agg(
        F.sum("importo_lotto").cast("decimal(20,2)").alias("top_value")
    )
    total = valued.agg(F.sum("importo_lotto").cast("decimal(20,2)"))
    return top.select(
        F.lit(k).cast("int").alias("k"),
        "top_value",
        total.scalar().alias("total_value"),
    ).select(
        "k", "top_value", "total_value",
        F.when(F.col("total_value") != 0, F.col("top_value").cast("double") / F.col("total_value").cast("double"))
        .alias("share"),
    )


def peer_indicator(lots: DataFrame) -> DataFrame:
    """Each authority's direct-award share beside the unweighted mean of its regional peers.

    The region of an authority is the section on most of its lots (ties to
    the smallest). The peer mean is a window over authorities per region, a
    table bounded by the number of authorities.
    """
    keyed = lots.withColumn(
        "authority_key", C.authority_key("cf_amministrazione_appaltante", "codice_ausa")
    ).filter(F.col("authority_key").isNotNull())
    per_region = keyed.groupBy("authority_key", F.col("sezione_regionale").alias("region")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(V.is_direct_award("tipo_scelta_contraente")).alias("direct"),
    )
    best = F.min(F.when(F.col("region").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("region").alias("v"))))
    per_key = per_region.groupBy("authority_key").agg(
        best["v"].alias("region"),
        F.sum("n").cast("long").alias("lots"),
        F.sum("direct").alias("direct"),
    ).withColumn("direct_share", F.col("direct") / F.col("lots"))
    return per_key.select(
        "authority_key", "region", "lots", "direct_share",
        F.avg("direct_share").over(Window.partitionBy("region")).alias("peer_avg"),
    )


def link_lots_winners(lots: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners attached to current lots; a winner code is used only when it validates.

    Lots without winners keep one row with nulls. Winner rows of unknown lots
    are left out. Persons never validate, so no personal code is output.
    """
    pairs = winners.filter(F.col("cig").isNotNull()).select("cig", "codice_fiscale").distinct()
    coded = pairs.select("cig", C.validated_company_code("codice_fiscale").alias("company_code"))
    return lots.select("cig", "importo_lotto").join(coded, "cig", "left").select(
        "cig", "importo_lotto", "company_code", F.col("company_code").isNotNull().alias("linked")
    )


PROJECT_CODE = r"\A[A-Z][0-9]{2}[A-Z][0-9]{11}\z"


def with_project_code(rows: DataFrame) -> DataFrame:
    """``cup`` without white space around it and in upper case; null unless it is a project code."""
    code = F.upper(C.strip_space("cup"))
    return rows.withColumn("cup", F.when(code.rlike(PROJECT_CODE), code))


def project_lots(projects: DataFrame) -> DataFrame:
    """Distinct pairs of a lot (``cig``) and a valid project code (``cup``)."""
    return with_project_code(projects).filter("cup IS NOT NULL").select("cig", "cup").distinct()


def project_records(register: DataFrame) -> DataFrame:
    """The distinct records of funded projects, their grants as amounts."""
    return with_project_code(register).filter("cup IS NOT NULL").distinct().select(
        "cup", "id_programma", "fondo", L.typed("importo_lotto", F.col("importo_finanziato")).alias("importo_finanziato"),
    )


def link_funds(lots: DataFrame, projects: DataFrame, register: DataFrame) -> DataFrame:
    """Current lots with their investment projects and each project's records in the register.

    One row per lot, project and record; lots without a project and projects
    without a record keep a row. Projects meet their records first, so no join
    sees a null key and lots without a project need no partition of their own.
    """
    codes = project_lots(projects)
    records = project_records(register).withColumn("linked", F.lit(True))
    return lots.select("cig").join(codes.join(records, "cup", "left"), "cig", "left").select(
        "cig", "cup", "id_programma", "fondo", "importo_finanziato", F.coalesce("linked", F.lit(False)).alias("linked")
    )


def delegation_flows(lots: DataFrame) -> DataFrame:
    """Lots and value per (delegating authority, delegated authority) pair.

    Keys are validated company codes or placeholders only, so a person acting
    as an authority is never named: such a side is grouped under a null key.
    Only lots naming a delegating or a delegated authority count.
    """
    def key(col):
        c = F.col(col)
        return F.when(C.is_company_code(c) | F.coalesce(c.startswith("CFAVCP-"), F.lit(False)), c)

    delegated = lots.filter(F.col("cf_sa_delegante").isNotNull() | F.col("cf_sa_delegata").isNotNull())
    return delegated.groupBy(
        key("cf_sa_delegante").alias("delegating_key"), key("cf_sa_delegata").alias("delegated_key")
    ).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum("importo_lotto").cast("decimal(20,2)").alias("value"),
        F.count_if(V.is_direct_award("tipo_scelta_contraente")).alias("direct_awards"),
    )


def award_delays(lots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from publication to the outcome notice, per procedure and year, over current lots.

    Median and 90th percentile come from a mergeable quantile sketch, so memory
    per group stays bounded at any size. Notices dated before publication are
    counted apart and left out of the percentiles.
    """
    days = F.datediff(F.col("data_comunicazione_esito"), F.col("data_pubblicazione"))
    dated = lots.select(
        F.col("tipo_scelta_contraente").alias("procedure"), F.col("anno_pubblicazione").alias("year"),
        days.alias("days"),
    )
    valid = F.when(F.col("days") >= 0, F.col("days"))
    return dated.groupBy("procedure", "year").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count(valid).alias("with_notice"),
        F.count_if(F.col("days") < 0).alias("notice_before_publication"),
        F.percentile_approx(valid, [0.5, 0.9], accuracy).alias("q"),
        F.max(valid).alias("max_days"),
    ).select(
        "procedure", "year", "lots", "with_notice", "notice_before_publication",
        F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days"), "max_days",
    )


def run_delegation_flows(spark: SparkSession, root: str) -> DataFrame:
    return delegation_flows(L.merged_lots(tables.contract_rows(spark, root)))


def run_award_delays(spark: SparkSession, root: str) -> DataFrame:
    return award_delays(L.merged_lots(tables.contract_rows(spark, root)))


def run_authority_totals(spark: SparkSession, root: str) -> DataFrame:
    return authority_totals(L.flagged_lots(tables.contract_rows(spark, root))).orderBy(
        F.col("authority_key").asc_nulls_first(), "year", "procedure")


def run_municipality_totals(spark: SparkSession, root: str) -> DataFrame:
    return municipality_totals(L.flagged_lots(tables.contract_rows(spark, root))).orderBy(
        F.col("luogo_istat").asc_nulls_first(), "year", "procedure")


def run_company_totals(spark: SparkSession, root: str) -> DataFrame:
    return company_totals(
        L.flagged_lots(tables.contract_rows(spark, root)), tables.winner_rows(spark, root)
    ).orderBy(F.col("company_key").asc_nulls_first(), "year", "procedure")


def run_top_companies(spark: SparkSession, root: str) -> DataFrame:
    winners = tables.winner_rows(spark, root)
    totals = company_totals(L.flagged_lots(tables.contract_rows(spark, root)), winners)
    return top_companies(totals, L.company_entities(winners))


def run_threshold_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return threshold_breakdown(L.merged_lots(tables.contract_rows(spark, root)))


def run_value_concentration(spark: SparkSession, root: str) -> DataFrame:
    return value_concentration(L.merged_lots(tables.contract_rows(spark, root)))


def run_peer_indicator(spark: SparkSession, root: str) -> DataFrame:
    return peer_indicator(L.merged_lots(tables.contract_rows(spark, root)))


def run_link_lots_winners(spark: SparkSession, root: str) -> DataFrame:
    return link_lots_winners(L.merged_lots(tables.contract_rows(spark, root)), tables.winner_rows(spark, root))


def run_link_funds(spark: SparkSession, root: str) -> DataFrame:
    lots = L.merged_lots(tables.contract_rows(spark, root))
    return link_funds(lots, tables.read_table(spark, root, "cup_rows"), tables.read_table(spark, root, "fund_projects"))
