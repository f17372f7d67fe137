"""Release-file order and comparisons between a delta and earlier files.

Files are ordered by their names alone: the yearly monthly files
``cig_csv_YYYY_MM`` by month, then the monthly deltas ``YYYYMM01-cig_csv`` by
date, then any other name. The order is a sortable column expression, so
merges compare versions without joining a lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.functions import codes as C
from tenderlake.functions.membership import likely_among
from tenderlake.operators.profiling import main_rows
from tenderlake.schemas import CONTRACT_COLUMNS

MONTHLY_NAME = r"\Acig_csv_([0-9]{4})_([0-9]{2})\z"
DELTA_NAME = r"\A([0-9]{4})([0-9]{2})01-cig_csv\z"
DEFAULT_DELTA = "20260901-cig_csv"


def source_kind(src="src") -> Column:
    s = F.col(src) if isinstance(src, str) else src
    return (
        F.when(s.rlike(MONTHLY_NAME), "monthly")
        .when(s.rlike(DELTA_NAME), "delta")
        .otherwise("other")
    )


def source_period(src="src") -> Column:
    s = F.col(src) if isinstance(src, str) else src

    def ym(pattern):
        return (
            F.regexp_extract(s, pattern, 1).cast("int") * 100
            + F.regexp_extract(s, pattern, 2).cast("int")
        )

    return F.when(s.rlike(MONTHLY_NAME), ym(MONTHLY_NAME)).when(s.rlike(DELTA_NAME), ym(DELTA_NAME))


def version_key(src="src") -> Column:
    """Sortable publication order of a file: (kind rank, period, name).

    Monthly files rank before deltas, deltas before other names; ties break
    on the name, so the key is unique per file.
    """
    s = F.col(src) if isinstance(src, str) else src
    rank = F.when(s.rlike(MONTHLY_NAME), 0).when(s.rlike(DELTA_NAME), 1).otherwise(2)
    return F.struct(
        rank.alias("rank"), F.coalesce(source_period(s), F.lit(0)).alias("period"), s.alias("src")
    )


def source_order(rows: DataFrame) -> DataFrame:
    """Each release file with its kind, period and 1-based publication rank.

    The window runs over the distinct file names only, a set bounded by the
    number of published files.
    """
    files = rows.select("src").distinct()
    order = Window.orderBy(version_key("src"))
    return files.select(
        "src",
        source_kind("src").alias("kind"),
        source_period("src").alias("period"),
        F.row_number().over(order).alias("version"),
    )


SOURCE_ORDER_SQL = """
WITH f AS (SELECT DISTINCT src FROM cig_rows),
k AS (SELECT src,
  CASE WHEN regexp_full_match(src, 'cig_csv_[0-9]{4}_[0-9]{2}') THEN 'monthly'
       WHEN regexp_full_match(src, '[0-9]{6}01-cig_csv') THEN 'delta' ELSE 'other' END AS kind
  FROM f)
SELECT src, kind,
  CASE WHEN kind = 'monthly' THEN (substr(src, 9, 4)::INT * 100 + substr(src, 14, 2)::INT)
       WHEN kind = 'delta' THEN (substr(src, 1, 4)::INT * 100 + substr(src, 5, 2)::INT) END AS period,
  row_number() OVER (ORDER BY CASE kind WHEN 'monthly' THEN 0 WHEN 'delta' THEN 1 ELSE 2 END,
                     coalesce(period, 0), src)::INT AS version
FROM k
"""


def delta_years(rows: DataFrame, delta: str = DEFAULT_DELTA) -> DataFrame:
    """For one delta, its main rows per publication year as published (text)."""
    return (
        main_rows(rows)
        .filter(F.col("src") == delta)
        .groupBy(F.col("anno_pubblicazione").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


DELTA_YEARS_SQL = """
SELECT anno_pubblicazione AS year, count(*)::BIGINT AS n FROM cig_rows
WHERE src = '20260901-cig_csv' AND flag_prevalente = '1' GROUP BY 1
"""


def delta_pairs(rows: DataFrame, delta: str = DEFAULT_DELTA, columns=None) -> DataFrame:
    """Main rows of a delta joined on equal lot id with main rows of every other file.

    Each side's column c is renamed to d<i> / m<i>. Every matching pair
    counts, so a lot repeated on a side multiplies; instead of emitting those
    pairs, identical rows are first collapsed with their count and each joined
    pair carries the weight ``w`` = product of the two counts. Both sides are
    hash-partitioned on the lot id once, and the collapse and the join reuse
    that partitioning. The source filters reach the scan, and rows of lots that
    the delta doesn't have are left out before the shuffle.
    """
    columns = list(columns or CONTRACT_COLUMNS)
    mains = main_rows(rows)

    def side(chosen, prefix):
        picked = chosen.select(
            F.col("cig").alias("key"), *[F.col(c).alias(f"{prefix}{i}") for i, c in enumerate(columns)]
        )
        return picked.repartition("key").groupBy(picked.columns).agg(F.count(F.lit(1)).alias(f"n_{prefix}"))

    changed = mains.filter(F.col("src") == delta)
    others = mains.filter(F.col("src") != delta)
    d = side(changed, "d")
    m = side(likely_among(others, changed, "cig"), "m")
    return d.join(m, "key").withColumn("w", F.col("n_d") * F.col("n_m")).drop("n_d", "n_m")


def _long_counts(wide: DataFrame, columns, measures, keep=()):
    """Turn one wide row of '<measure>_<i>' counts into a row per column."""
    rows = []
    for i, c in enumerate(columns):
        rows.append(F.struct(F.lit(c).alias("column"), *[F.col(f"{m}_{i}").alias(m) for m in measures]))
    return wide.select(*keep, F.explode(F.array(*rows)).alias("r")).select(*keep, "r.*")


def field_diff(rows: DataFrame, delta: str = DEFAULT_DELTA, columns=None) -> DataFrame:
    """Per published column, pairs whose raw text differs between a delta and earlier files.

    Two nulls are equal; a null and a value differ; text compares exactly.
    All columns are counted in one aggregation over the joined pairs.
    """
    columns = list(columns or CONTRACT_COLUMNS)
    return field_diff_of_pairs(delta_pairs(rows, delta, columns), columns)


def field_diff_of_pairs(pairs: DataFrame, columns=None) -> DataFrame:
    """field_diff over weighted pairs already computed by ``delta_pairs``."""
    columns = list(columns or CONTRACT_COLUMNS)
    w = F.col("w")
    wide = pairs.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("pairs"),
        *[F.coalesce(F.sum(F.when(~F.col(f"d{i}").eqNullSafe(F.col(f"m{i}")), w)), F.lit(0)).alias(f"differing_{i}")
          for i in range(len(columns))],
    )
    return (
        _long_counts(wide, columns, ["differing"], keep=["pairs"])
        .filter(F.col("differing") > 0)
        .select("column", "differing", "pairs")
    )


FIELD_DIFF_SQL = """
WITH d AS (SELECT * FROM cig_rows WHERE src = '20260901-cig_csv' AND flag_prevalente = '1'),
m AS (SELECT * FROM cig_rows WHERE src <> '20260901-cig_csv' AND flag_prevalente = '1'),
p AS (SELECT count(*) AS n FROM d JOIN m USING (cig)),
c AS (""" + "\n  UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE d."{c}" IS DISTINCT FROM m."{c}") AS differing
      FROM d JOIN m ON d.cig = m.cig"""
    for c in CONTRACT_COLUMNS
) + """)
SELECT "column", differing::BIGINT AS differing, n::BIGINT AS pairs FROM c, p WHERE differing > 0
"""


def outcome_transitions(rows: DataFrame, delta: str = DEFAULT_DELTA, k: int = 8) -> DataFrame:
    """Most common (earlier, delta) outcome pairs; a null outcome is a value of its own."""
    return outcome_transitions_of_pairs(delta_pairs(rows, delta, ["ESITO"]), "0", k)


def outcome_transitions_of_pairs(pairs: DataFrame, slot: str, k: int = 8) -> DataFrame:
    """outcome_transitions over weighted pairs; ``slot`` is the outcome's column index."""
    return (
        pairs.groupBy(F.col("m" + slot).alias("monthly"), F.col("d" + slot).alias("delta"))
        .agg(F.sum("w").alias("n"))
        .orderBy(F.col("n").desc(), F.col("monthly").asc_nulls_first(), F.col("delta").asc_nulls_first())
        .limit(k)
    )


OUTCOME_TRANSITIONS_SQL = """
WITH d AS (SELECT * FROM cig_rows WHERE src = '20260901-cig_csv' AND flag_prevalente = '1'),
m AS (SELECT * FROM cig_rows WHERE src <> '20260901-cig_csv' AND flag_prevalente = '1')
SELECT m.ESITO AS monthly, d.ESITO AS delta, count(*)::BIGINT AS n
FROM d JOIN m ON d.cig = m.cig GROUP BY ALL
ORDER BY n DESC, monthly ASC NULLS FIRST, delta ASC NULLS FIRST LIMIT 8
"""

INTEGER_FORM = r"\A[0-9]+(\.0)?\z"


def _integer_canonical(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"\.0\z", ""), r"\A0+(?=[0-9])", "")


def format_equal(a: Column, b: Column) -> Column:
    """Equal after trimming white space, and as integers when both are digits (optionally '.0')."""
    ta, tb = C.strip_space(a), C.strip_space(b)
    both_int = ta.rlike(INTEGER_FORM) & tb.rlike(INTEGER_FORM)
    return F.when(both_int, _integer_canonical(ta) == _integer_canonical(tb)).otherwise(ta == tb)


def change_kinds(rows: DataFrame, delta: str = DEFAULT_DELTA, columns=None) -> DataFrame:
    """Split differences between earlier files and a delta into five kinds per column.

    added (earlier null, delta not), removed (the reverse), case_only (equal
    once upper-cased), format_only (equal once trimmed, or as integers), and
    changed (any other difference). Equal pairs count nowhere. Only the
    differing (column, earlier, delta) values of each pair are emitted, and
    they are counted with map-side partial aggregation per column.
    """
    columns = list(columns or CONTRACT_COLUMNS)
    return change_kinds_of_pairs(delta_pairs(rows, delta, columns), columns)


def change_kinds_of_pairs(pairs: DataFrame, columns=None) -> DataFrame:
    """change_kinds over weighted pairs already computed by ``delta_pairs``."""
    columns = list(columns or CONTRACT_COLUMNS)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("m"), F.col(f"d{i}").alias("d"))
        for i, c in enumerate(columns)
    ])
    differing = F.filter(cells, lambda x: ~x["m"].eqNullSafe(x["d"]))
    long = pairs.select("w", F.explode(differing).alias("x")).select("w", "x.column", "x.m", "x.d")
    m, d, w = F.col("m"), F.col("d"), F.col("w")
    both = m.isNotNull() & d.isNotNull()
    case_only = both & (F.upper(m) == F.upper(d))
    format_only = both & (F.upper(m) != F.upper(d)) & format_equal(m, d)

    def weighted(condition):
        return F.coalesce(F.sum(F.when(condition, w)), F.lit(0)).cast("long")

    return long.groupBy("column").agg(
        weighted(m.isNull() & d.isNotNull()).alias("added"),
        weighted(m.isNotNull() & d.isNull()).alias("removed"),
        weighted(case_only).alias("case_only"),
        weighted(format_only).alias("format_only"),
        weighted(both & ~case_only & ~format_only).alias("changed"),
    )


def delta_overlap(rows: DataFrame) -> DataFrame:
    """For each delta: its lots, and how many also appear in an earlier delta or a monthly file.

    Rows are hash-partitioned on the lot id once; the distinct (lot, file)
    pairs and the per-lot window then reuse that partitioning.
    """
    pairs = (
        main_rows(rows)
        .select("cig", "src")
        .repartition("cig")
        .distinct()
        .withColumn("kind", source_kind("src"))
    )
    per_lot = Window.partitionBy("cig")
    marked = pairs.select(
        "cig", "src", "kind",
        F.min(F.when(F.col("kind") == "delta", F.col("src"))).over(per_lot).alias("first_delta"),
        F.max((F.col("kind") == "monthly").cast("int")).over(per_lot).alias("in_monthly"),
    )
    return (
        marked.filter(F.col("kind") == "delta")
        .groupBy(F.col("src").alias("file"))
        .agg(
            F.count(F.lit(1)).alias("cigs"),
            F.count_if(F.col("first_delta") < F.col("src")).alias("in_earlier_delta"),
            F.count_if(F.col("in_monthly") == 1).alias("in_monthly"),
        )
    )


DELTA_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT cig, src FROM cig_rows WHERE flag_prevalente = '1'),
d AS (SELECT * FROM p WHERE regexp_full_match(src, '[0-9]{6}01-cig_csv'))
SELECT d.src AS file, count(*)::BIGINT AS cigs,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d e WHERE e.cig = d.cig AND e.src < d.src))::BIGINT
      AS in_earlier_delta,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p e WHERE e.cig = d.cig
      AND regexp_full_match(e.src, 'cig_csv_[0-9]{4}_[0-9]{2}')))::BIGINT AS in_monthly
FROM d GROUP BY d.src
"""


def run_source_order(spark: SparkSession, root: str) -> DataFrame:
    return source_order(tables.contract_rows(spark, root))


def run_delta_years(spark: SparkSession, root: str) -> DataFrame:
    return delta_years(tables.contract_rows(spark, root))


def run_field_diff(spark: SparkSession, root: str) -> DataFrame:
    return field_diff(tables.contract_rows(spark, root))


def run_outcome_transitions(spark: SparkSession, root: str) -> DataFrame:
    return outcome_transitions(tables.contract_rows(spark, root))


def run_change_kinds(spark: SparkSession, root: str) -> DataFrame:
    return change_kinds(tables.contract_rows(spark, root))


def run_delta_overlap(spark: SparkSession, root: str) -> DataFrame:
    return delta_overlap(tables.contract_rows(spark, root))
