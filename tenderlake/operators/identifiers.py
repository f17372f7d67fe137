"""Tax-code jobs: validate, classify, normalise and protect whole code columns.

Every check is a native expression evaluated where the rows are; codes are
never fetched to the driver. Reports on distinct codes aggregate map-side
first, so a code held by a third of all rows still costs one partial row per
task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.functions import codes as C
from tenderlake.functions import sqltext as S
from tenderlake.functions import values as V
from tenderlake.schemas import AUTHORITY_CODE_COLUMNS, CONTRACT_COLUMNS, WINNER_COLUMNS


def _long(rows: DataFrame, columns, value_name: str = "code") -> DataFrame:
    """Rows × columns as (column, value) pairs, nulls dropped."""
    return (
        rows.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias(value_name)) for c in columns])
            ).alias("a")
        )
        .select("a.column", f"a.{value_name}")
        .filter(F.col(value_name).isNotNull())
    )


def validate_company_codes(rows: DataFrame, columns=AUTHORITY_CODE_COLUMNS) -> DataFrame:
    """Per authority code column and distinct code: rows holding it and check-digit validity.

    Values of 16 letters or digits (either case) are personal codes and are
    never output.
    """
    long = _long(rows, columns).filter(~F.col("code").rlike(C.SIXTEEN_ANY_CASE_ALNUM))
    return long.groupBy("column", "code").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "valid", C.is_company_code("code")
    )


VALIDATE_COMPANY_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", "{c}" AS code, count(*)::BIGINT AS rows, {S.company_code_ok(f'"{c}"')} AS valid
FROM cig_rows WHERE "{c}" IS NOT NULL AND NOT regexp_full_match("{c}", '[A-Za-z0-9]{{16}}')
GROUP BY "{c}" """
    for c in AUTHORITY_CODE_COLUMNS
)


def _person_counts(rows: DataFrame, table: str, columns) -> DataFrame:
    long = _long(rows, columns)
    code = F.col("code")
    valid = C.is_personal_code(code)
    shaped = code.rlike(C.SIXTEEN_UPPER_ALNUM) & code.rlike(C.HAS_LETTER)
    return long.groupBy(F.concat(F.lit(table + "."), F.col("column")).alias("column")).agg(
        F.count(F.lit(1)).alias("non_null"),
        F.count_if(valid).alias("valid"),
        F.count_if(shaped & ~valid).alias("bad_check"),
    )


def validate_person_codes(contracts: DataFrame, winners: DataFrame) -> DataFrame:
    """Per code column, values that are valid personal codes or personal-shaped with a bad check.

    Only counts leave the job; no code appears in the output. A column with
    no value at all still gets its row of zeros.
    """
    counted = _person_counts(contracts, "cig_rows", AUTHORITY_CODE_COLUMNS).unionByName(
        _person_counts(winners, "winner_rows", ["codice_fiscale"])
    )
    all_columns = [f"cig_rows.{c}" for c in AUTHORITY_CODE_COLUMNS] + ["winner_rows.codice_fiscale"]
    names = contracts.sparkSession.createDataFrame([(c,) for c in all_columns], "column string")
    return names.join(counted, "column", "left").select(
        "column",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["non_null", "valid", "bad_check"]],
    )


VALIDATE_PERSON_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS "column", count("{c}")::BIGINT AS non_null,
  count(*) FILTER (WHERE {S.personal_code_ok(f'"{c}"')})::BIGINT AS valid,
  count(*) FILTER (WHERE regexp_full_match("{c}", '[A-Z0-9]{{16}}') AND regexp_matches("{c}", '[A-Z]')
                   AND NOT {S.personal_code_ok(f'"{c}"')})::BIGINT AS bad_check
FROM {t}"""
    for t, c in [("cig_rows", c) for c in AUTHORITY_CODE_COLUMNS] + [("winner_rows", "codice_fiscale")]
)


def classify_winner_codes(winners: DataFrame, column: str = "codice_fiscale") -> DataFrame:
    """Every winner row with the kind of its tax code (a projection, no join)."""
    return winners.withColumn("kind", C.winner_code_kind(column))


CLASSIFY_WINNER_CODES_SQL = f"""
SELECT *, {S.winner_kind('codice_fiscale')} AS kind FROM winner_rows
"""

HIDDEN = "(hidden)"


def authority_code_kinds(rows: DataFrame, columns=AUTHORITY_CODE_COLUMNS) -> DataFrame:
    """Per authority code column: distinct codes in five kinds, with a safe example.

    The example is the smallest code after any 16-character A-Z0-9 value is
    replaced by '(hidden)', so no personal code can be shown.
    """
    distinct = _long(rows, columns).distinct()
    masked = F.when(F.col("code").rlike(C.SIXTEEN_UPPER_ALNUM), F.lit(HIDDEN)).otherwise(F.col("code"))
    return distinct.groupBy("column", C.authority_code_kind("code").alias("kind")).agg(
        F.count(F.lit(1)).alias("distinct_codes"),
        F.min(masked).alias("example"),
    )


AUTHORITY_CODE_KINDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", kind, count(*)::BIGINT AS distinct_codes,
  min(CASE WHEN regexp_full_match(code, '[A-Z0-9]{{16}}') THEN '(hidden)' ELSE code END) AS example
FROM (SELECT DISTINCT "{c}" AS code, CASE
    WHEN {S.company_code_ok(f'"{c}"')} THEN '11 digits, valid check'
    WHEN regexp_full_match("{c}", '[0-9]{{11}}') THEN '11 digits, bad check'
    WHEN regexp_full_match("{c}", '[0-9]{{1,10}}') THEN 'under 11 digits'
    WHEN regexp_full_match("{c}", '[A-Z]{{6}}[0-9]{{2}}[A-Z][0-9]{{2}}[A-Z][0-9]{{3}}[A-Z]')
         THEN '16 chars, personal pattern'
    ELSE 'other' END AS kind
  FROM cig_rows WHERE "{c}" IS NOT NULL)
GROUP BY kind"""
    for c in AUTHORITY_CODE_COLUMNS
)


def code_shape(c) -> F.Column:
    """ASCII letters to 'A', then ASCII digits to '9'; other characters kept."""
    return F.regexp_replace(F.regexp_replace(c, "[A-Za-z]", "A"), "[0-9]", "9")


def code_shapes(winners: DataFrame, column: str = "codice_fiscale", k: int = 12) -> DataFrame:
    """Most common shapes of foreign, malformed or too-short winner codes."""
    codes = winners.select(F.col(column).alias("code")).filter(F.col("code").isNotNull()).distinct()
    odd = codes.filter(C.winner_code_kind("code").isin(C.KIND_OTHER, C.KIND_SHORT_INVALID))
    return (
        odd.groupBy(code_shape(F.col("code")).alias("shape"))
        .agg(F.count(F.lit(1)).alias("distinct_codes"))
        .orderBy(F.col("distinct_codes").desc(), F.col("shape").asc())
        .limit(k)
    )


CODE_SHAPES_SQL = f"""
SELECT regexp_replace(regexp_replace(code, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*)::BIGINT AS distinct_codes
FROM (SELECT DISTINCT codice_fiscale AS code FROM winner_rows WHERE codice_fiscale IS NOT NULL)
WHERE ({S.winner_kind('code')}) IN ('other (foreign or malformed)', 'under 11 digits, invalid')
GROUP BY shape ORDER BY distinct_codes DESC, shape ASC LIMIT 12
"""


def normalize_company_codes(winners: DataFrame, column: str = "codice_fiscale") -> DataFrame:
    """Distinct winner codes with their normalised form and status."""
    codes = winners.select(F.col(column).alias("code")).filter(F.col("code").isNotNull()).distinct()
    n = C.normalized_company_code("code")
    return codes.select("code", n["normalized"].alias("normalized"), n["status"].alias("status"))


NORMALIZE_COMPANY_CODES_SQL = f"""
SELECT code, {S.normalized_code('code')} AS normalized, {S.normalized_status('code')} AS status
FROM (SELECT DISTINCT codice_fiscale AS code FROM winner_rows WHERE codice_fiscale IS NOT NULL)
"""


def protect_persons(winners: DataFrame, column: str = "codice_fiscale") -> DataFrame:
    """Blank personal codes, detected by shape whatever the check letter, label or role."""
    person = C.has_personal_shape(column)
    return (
        winners.withColumn("is_person", person)
        .withColumn(column, F.when(F.col("is_person"), F.lit(None).cast("string")).otherwise(F.col(column)))
    )


PROTECT_PERSONS_SQL = f"""
SELECT cig, ruolo, CASE WHEN {S.person_shape('codice_fiscale')} THEN NULL ELSE codice_fiscale END AS codice_fiscale,
       denominazione, tipo_soggetto, id_aggiudicazione, src,
       {S.person_shape('codice_fiscale')} AS is_person
FROM winner_rows
"""


# Columns of contract rows that can hold a person's tax code, in lower case.
CONTRACT_CODE_COLUMNS = ("cf_amministrazione_appaltante", "cf_sa_delegante", "cf_sa_delegata")
WINNER_CODE_COLUMNS = ("codice_fiscale", "company_code", "recipient")


def without_personal_codes(rows: DataFrame, columns=CONTRACT_CODE_COLUMNS + WINNER_CODE_COLUMNS) -> DataFrame:
    """Rows fit to publish: personal codes in the given columns become null.

    ``codes_removed`` counts them per row. Columns that the rows lack are passed over.
    """
    held = [name for name in rows.columns if name.lower() in columns]
    removed = F.lit(0)
    for name in held:
        removed = removed + C.has_personal_shape(name).cast("int")
    counted = rows.withColumn("codes_removed", removed)
    return counted.withColumns({name: F.when(~C.has_personal_shape(name), F.col(name)) for name in held})


def with_authority_key(rows: DataFrame, cf="cf_amministrazione_appaltante", ausa="codice_ausa",
                       name="authority_key") -> DataFrame:
    return rows.withColumn(name, C.authority_key(cf, ausa))


def authority_keys(rows: DataFrame) -> DataFrame:
    """Rows, distinct tax codes and distinct publisher ids behind each authority key.

    Rows are first reduced to distinct (key, code, id) triples with their
    counts, so the distinct counts run over a small, pre-aggregated input.
    """
    keyed = with_authority_key(rows)
    triples = keyed.groupBy("authority_key", "cf_amministrazione_appaltante", "codice_ausa").agg(
        F.count(F.lit(1)).alias("n")
    )
    return triples.groupBy("authority_key").agg(
        F.sum("n").cast("long").alias("rows"),
        F.countDistinct("cf_amministrazione_appaltante").alias("distinct_cf"),
        F.countDistinct("codice_ausa").alias("distinct_ausa"),
    )


AUTHORITY_KEYS_SQL = f"""
SELECT {S.authority_key('cf_amministrazione_appaltante', 'codice_ausa')} AS authority_key,
  count(*)::BIGINT AS rows, count(DISTINCT cf_amministrazione_appaltante)::BIGINT AS distinct_cf,
  count(DISTINCT codice_ausa)::BIGINT AS distinct_ausa
FROM cig_rows GROUP BY 1
"""


def _personal_values(rows: DataFrame, table: str) -> DataFrame:
    columns = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in columns])
    hits = F.filter(entries, lambda e: C.has_personal_shape(e["raw"]))
    return (
        rows.select(F.explode(hits).alias("h"))
        .select(F.lit(table).alias("table"), "h.column", F.upper(C.strip_space(F.col("h.raw"))).alias("value"))
    )


def privacy_audit(contracts: DataFrame, winners: DataFrame) -> DataFrame:
    """Where personal-shaped codes occur in any text column of either table.

    Each row emits only the person-shaped values it holds, so the shuffle is
    proportional to the personal data found, not to the table. Codes never
    leave the aggregation.
    """
    hits = _personal_values(contracts, "cig_rows").unionByName(_personal_values(winners, "winner_rows"))
    per_value = hits.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table", "column").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


PRIVACY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{c}' AS "column", count(*)::BIGINT AS rows, count(DISTINCT v)::BIGINT AS distinct_values
FROM (SELECT upper(regexp_replace("{c}", '^\\s+|\\s+$', '', 'g')) AS v FROM {t})
WHERE regexp_full_match(v, '[A-Z0-9]{{16}}') HAVING count(*) > 0"""
    for t, columns in (("cig_rows", CONTRACT_COLUMNS + ["src"]), ("winner_rows", WINNER_COLUMNS + ["src"]))
    for c in columns
)


def run_validate_company_codes(spark: SparkSession, root: str) -> DataFrame:
    return validate_company_codes(tables.contract_rows(spark, root))


def run_validate_person_codes(spark: SparkSession, root: str) -> DataFrame:
    return validate_person_codes(tables.contract_rows(spark, root), tables.winner_rows(spark, root))


def run_classify_winner_codes(spark: SparkSession, root: str) -> DataFrame:
    return classify_winner_codes(tables.winner_rows(spark, root))


def run_authority_code_kinds(spark: SparkSession, root: str) -> DataFrame:
    return authority_code_kinds(tables.contract_rows(spark, root))


def run_code_shapes(spark: SparkSession, root: str) -> DataFrame:
    return code_shapes(tables.winner_rows(spark, root))


def run_normalize_company_codes(spark: SparkSession, root: str) -> DataFrame:
    return normalize_company_codes(tables.winner_rows(spark, root))


def run_protect_persons(spark: SparkSession, root: str) -> DataFrame:
    return protect_persons(tables.winner_rows(spark, root))


def run_authority_keys(spark: SparkSession, root: str) -> DataFrame:
    return authority_keys(tables.contract_rows(spark, root))


def run_privacy_audit(spark: SparkSession, root: str) -> DataFrame:
    return privacy_audit(tables.contract_rows(spark, root), tables.winner_rows(spark, root))
