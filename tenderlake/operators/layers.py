"""Bronze and silver: typed rows, merged current lots, category bridge, entities, recipients.

Bronze is the typed copy of the raw rows. Silver holds one current row per
lot, merged field by field over all file versions so a later blank never
erases an earlier value, plus the entity and recipient tables the gold
summaries join on. Every step is a DataFrame plan; the merge is a single
aggregation keyed on the lot id whose per-field maxima are associative, so the
result does not depend on row order, repeated rows or repeated files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.functions import codes as C
from tenderlake.functions import values as V
from tenderlake.functions.membership import likely_among, surely_not_among
from tenderlake.operators.identifiers import with_authority_key
from tenderlake.operators.versions import version_key

INTEGER_COLUMNS = {"n_lotti_componenti", "anno_pubblicazione", "mese_pubblicazione", "durata_prevista"}
LABEL_COLUMNS = {"oggetto_principale_contratto", "stato", "settore", "esito"}
LABEL_PREFIXES = ("tipo_", "modalita_", "motivo_", "strumento_", "funzioni_", "ipotesi_")
UNCHANGED_COLUMNS = {"cig", "src"}


def typed(name: str, raw: Column) -> Column:
    """Bronze value of one column from its raw text, by the column's name."""
    if name in UNCHANGED_COLUMNS:
        return raw
    v = F.when(F.btrim(raw, F.lit(V.WHITE_SPACE)) != "", raw)
    if name.startswith("importo_"):
        return F.when(V.is_amount(v), v.try_cast("decimal(18,2)"))
    if name in INTEGER_COLUMNS:
        return V.integer_text(v)
    if name.startswith("data_"):
        return V.iso_date(v)
    if name == "flag_prevalente":
        return F.when(v == "1", F.lit(True)).when(v == "0", F.lit(False))
    if name.startswith("cod_"):
        v = F.regexp_replace(v, r"\.0\z", "")
        if name == "cod_cpv":
            return F.when(v.rlike(r"\A[0-9]{8}"), F.substring(v, 1, 8))
        return v
    if name in LABEL_COLUMNS or name.startswith(LABEL_PREFIXES):
        return F.upper(v)
    return v


def to_bronze(rows: DataFrame) -> DataFrame:
    """Typed contract rows, one per input row, column names lower-cased.

    Blank values become null; amounts become decimal(18,2); counts, year and
    month integers ('2' and '02' both give 2); dates real ISO dates; the main
    flag a boolean; codes lose a trailing '.0'; the category code keeps its
    first 8 digits; labels are upper-cased. One projection, fully code-generated.
    """
    return rows.select(*[typed(f.name.lower(), F.col(f"`{f.name}`")).alias(f.name.lower()) for f in rows.schema.fields])


def bronze_main_rows(rows: DataFrame) -> DataFrame:
    """Typed main rows; the raw flag filter is applied first so it reaches the scan."""
    return to_bronze(rows.filter(F.col("flag_prevalente") == "1"))


MERGE_EXCLUDED = {"cig", "flag_prevalente", "src"}


def merge_versions(bronze_main: DataFrame) -> DataFrame:
    """One current row per lot: each field takes its latest non-null value.

    The latest file is the greatest publication-order key of the file name;
    among several main rows of the lot in that file the greatest value wins.
    Each field is the maximum of (file order, value) over its non-null
    versions: a later blank is skipped, and the maximum is the same whatever
    the row order or the number of repeats. ``latest_src`` is the latest file
    holding a main row of the lot. Only lots of several rows are sorted and shuffled.
    """
    repeated = repeated_lots(bronze_main)
    return _merged(likely_among(bronze_main, repeated, "cig")).unionByName(
        _single_versions(surely_not_among(bronze_main, repeated, "cig")))


def repeated_lots(main: DataFrame) -> DataFrame:
    """The ids of lots with more than one main row."""
    return main.groupBy("cig").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("cig")


def _single_versions(bronze_main: DataFrame) -> DataFrame:
    """The current rows of lots that have one main row each."""
    fields = [c for c in bronze_main.columns if c not in MERGE_EXCLUDED]
    return bronze_main.select("cig", *fields, F.col("src").alias("latest_src"))


def _merged(bronze_main: DataFrame) -> DataFrame:
    fields = [c for c in bronze_main.columns if c not in MERGE_EXCLUDED]
    # The file order is computed once per row, not once per merged field.
    keyed = bronze_main.withColumn("__vk", version_key("src"))
    vk = F.col("__vk")
    aggs = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(vk.alias("k"), F.col(c).alias("v"))))["v"].alias(c)
        for c in fields
    ]
    return keyed.groupBy("cig").agg(*aggs, F.max(vk)["src"].alias("latest_src"))


def merged_lots(rows: DataFrame) -> DataFrame:
    """Current lots straight from raw contract rows; each row is typed once."""
    main = rows.filter(F.col("flag_prevalente") == "1")
    repeated = repeated_lots(main)
    return _merged(to_bronze(likely_among(main, repeated, "cig"))).unionByName(
        _single_versions(to_bronze(surely_not_among(main, repeated, "cig"))))


def _merge_sql_columns():
    typed = {
        "importo_lotto": "CASE WHEN regexp_full_match(importo_lotto, '-?[0-9]+(\\.[0-9]+)?') "
                         "THEN TRY_CAST(importo_lotto AS DECIMAL(18,2)) END",
        "data_pubblicazione": "CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                              "THEN try_strptime(data_pubblicazione, '%Y-%m-%d')::DATE END",
        "cf_amministrazione_appaltante": "CASE WHEN NOT regexp_full_match(cf_amministrazione_appaltante, '\\s*') "
                                         "THEN cf_amministrazione_appaltante END",
        "cod_esito": "regexp_replace(CASE WHEN NOT regexp_full_match(COD_ESITO, '\\s*') THEN COD_ESITO END, '\\.0$', '')",
        "esito": "upper(CASE WHEN NOT regexp_full_match(ESITO, '\\s*') THEN ESITO END)",
    }
    return typed


MERGE_VERSIONS_SQL = """
WITH b AS (
  SELECT cig, src,
    CASE WHEN regexp_full_match(src, 'cig_csv_[0-9]{4}_[0-9]{2}') THEN 0
         WHEN regexp_full_match(src, '[0-9]{6}01-cig_csv') THEN 1 ELSE 2 END AS r,
    CASE WHEN regexp_full_match(src, 'cig_csv_[0-9]{4}_[0-9]{2}') THEN substr(src, 9, 4)::INT * 100 + substr(src, 14, 2)::INT
         WHEN regexp_full_match(src, '[0-9]{6}01-cig_csv') THEN substr(src, 1, 6)::INT ELSE 0 END AS p,
""" + ",\n".join(f"    {expr} AS {name}" for name, expr in _merge_sql_columns().items()) + """
  FROM cig_rows WHERE flag_prevalente = '1')
SELECT cig,
""" + ",\n".join(
    f"  max(CASE WHEN {name} IS NOT NULL THEN {{'r': r, 'p': p, 's': src, 'v': {name}}} END).v AS {name}"
    for name in _merge_sql_columns()
) + """,
  max({'r': r, 'p': p, 's': src}).s AS latest_src
FROM b GROUP BY cig
"""


def cpv_bridge_typed(bronze: DataFrame, merged: DataFrame) -> DataFrame:
    """Every (lot, category) pair of typed rows, with the files holding it and the main mark.

    ``is_main`` marks the category the merged lot kept; lots without a main
    row stay in the bridge with ``is_main`` false.
    """
    pairs = (
        bronze.filter(F.col("cod_cpv").isNotNull())
        .groupBy("cig", "cod_cpv")
        .agg(F.countDistinct("src").alias("files"))
    )
    kept = merged.select("cig", F.col("cod_cpv").alias("main_cpv"))
    return pairs.join(kept, "cig", "left").select(
        "cig", "cod_cpv", "files",
        F.coalesce(F.col("cod_cpv") == F.col("main_cpv"), F.lit(False)).alias("is_main"),
    )


def cpv_bridge(rows: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """Bridge of lots to all their categories over all versions, from raw rows."""
    bronze = to_bronze(rows.select("cig", "cod_cpv", "src"))
    return cpv_bridge_typed(bronze, merged if merged is not None else merged_lots(rows))


def most_used_name(named: DataFrame, key: str, name: str) -> DataFrame:
    """Per key: the name on most rows (ties to the smallest), distinct names and rows.

    Rows are first counted per (key, name) with map-side partial
    aggregation, so a key holding a large share of all rows is reduced to a
    few rows per task before it is shuffled.
    """
    per_name = named.groupBy(key, name).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col(name).isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col(name).alias("v"))))
    return per_name.groupBy(key).agg(
        best["v"].alias("name"),
        F.count(F.col(name)).alias("names"),
        F.sum("n").cast("long").alias("rows"),
    )


def authority_entities(rows: DataFrame) -> DataFrame:
    """One row per authority key with its most used name; rows without a key are left out."""
    keyed = with_authority_key(rows.select("cf_amministrazione_appaltante", "codice_ausa",
                                           "denominazione_amministrazione_appaltante"))
    keyed = keyed.filter(F.col("authority_key").isNotNull())
    return most_used_name(keyed, "authority_key", "denominazione_amministrazione_appaltante")


def with_normalized_code(winners: DataFrame, column: str = "codice_fiscale") -> DataFrame:
    n = C.normalized_company_code(column)
    return winners.withColumn("normalized", n["normalized"]).withColumn("status", n["status"])


def company_entities(winners: DataFrame) -> DataFrame:
    """One row per validated company code of winners, with its most used name and lots.

    Only codes that validate (as they are, zero-padded or without an 'IT'
    prefix) count, so personal and foreign codes never become entities.
    """
    valid = with_normalized_code(winners).filter(F.col("status").isin(*C.VALIDATED_STATUSES))
    valid = valid.select(F.col("normalized").alias("company_code"), "denominazione", "cig")
    names = most_used_name(valid, "company_code", "denominazione")
    lots = valid.groupBy("company_code").agg(F.countDistinct("cig").alias("lots"))
    return names.join(lots, "company_code").select("company_code", "name", "names", "rows", "lots")


NOT_RECIPIENT_ROLES = ["IMPRESA AUSILIARIA", "SUBAPPALTATORE QUALIFICANTE"]


def recipient_counts(winners: DataFrame) -> DataFrame:
    """Distinct (lot, recipient) pairs with the lot's recipient count and no-lead mark.

    Firms that only lend qualifications are dropped; null roles stay. The
    recipient is the normalised code (a null code is one recipient). Rows are
    hash-partitioned on the lot id once; the pair aggregation, the per-lot
    counts and the join back all reuse that partitioning.
    """
    role = F.col("ruolo")
    kept = winners.filter(F.col("cig").isNotNull()).filter(
        role.isNull() | ~role.isin(*NOT_RECIPIENT_ROLES)
    )
    kept = kept.select(
        "cig",
        C.normalized_company_code("codice_fiscale")["normalized"].alias("recipient"),
        F.coalesce(role == "MANDANTE", F.lit(False)).alias("member"),
        F.coalesce(role == "MANDATARIA", F.lit(False)).alias("lead"),
    ).repartition("cig")
    pairs = kept.groupBy("cig", "recipient").agg(F.max("member").alias("member"), F.max("lead").alias("lead"))
    per_lot = pairs.groupBy("cig").agg(
        F.count(F.lit(1)).alias("recipients"),
        (F.max("member") & ~F.max("lead")).alias("jv_no_lead"),
    )
    return pairs.join(per_lot, "cig").select("cig", "recipient", "recipients", "jv_no_lead")


def recipients(winners: DataFrame) -> DataFrame:
    """Real recipients of each lot with equal shares and a no-lead joint-venture mark.

    Shares of a lot sum to 1. Repeated rows and files do not change the result.
    """
    return recipient_counts(winners).select(
        "cig", "recipient", (F.lit(1.0) / F.col("recipients")).alias("share"), "jv_no_lead"
    )


DEFAULT_BIG_AWARD = 100_000_000


def plausibility_flags(merged: DataFrame, big: float = DEFAULT_BIG_AWARD) -> DataFrame:
    """Merged lots with two flags; no row is dropped.

    big_direct_award: a direct award above ``big`` euros. above_tender: the
    lot is worth more than its whole tender. A flag needing a null is false.
    """
    amount = F.col("importo_lotto")
    return merged.withColumn(
        "big_direct_award",
        F.coalesce(V.is_direct_award("tipo_scelta_contraente") & (amount > F.lit(big)), F.lit(False)),
    ).withColumn(
        "above_tender", F.coalesce(amount > F.col("importo_complessivo_gara"), F.lit(False))
    )


def flagged_lots(rows: DataFrame, big: float = DEFAULT_BIG_AWARD) -> DataFrame:
    return plausibility_flags(merged_lots(rows), big).withColumn(
        "flagged", F.col("big_direct_award") | F.col("above_tender")
    )


def run_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    return to_bronze(tables.contract_rows(spark, root))


def run_merge_versions(spark: SparkSession, root: str) -> DataFrame:
    return merged_lots(tables.contract_rows(spark, root))


def run_cpv_bridge(spark: SparkSession, root: str) -> DataFrame:
    return cpv_bridge(tables.contract_rows(spark, root))


def run_authority_entities(spark: SparkSession, root: str) -> DataFrame:
    return authority_entities(tables.contract_rows(spark, root))


def run_company_entities(spark: SparkSession, root: str) -> DataFrame:
    return company_entities(tables.winner_rows(spark, root))


def run_recipients(spark: SparkSession, root: str) -> DataFrame:
    return recipients(tables.winner_rows(spark, root))


def run_plausibility_flags(spark: SparkSession, root: str) -> DataFrame:
    return plausibility_flags(merged_lots(tables.contract_rows(spark, root))).select(
        "cig", "importo_lotto", "big_direct_award", "above_tender"
    )
