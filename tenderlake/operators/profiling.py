"""Contract-file profiling: what each release file holds and how clean it is.

Every report is one declarative aggregation over the raw, all-text contract
rows. Measures that share a scan are computed in one wide ``agg`` (never a job
per column), and long-form results are produced by ``unpivot`` of the wide
row, so each report costs one scan and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import tables
from tenderlake.functions import values as V
from tenderlake.schemas import CONTRACT_COLUMNS

MAIN_FLAG = "1"


def is_main(flag="flag_prevalente"):
    """Main category row: the flag is exactly '1' (no trimming)."""
    return F.coalesce(F.col(flag) == MAIN_FLAG, F.lit(False))


def main_rows(rows: DataFrame) -> DataFrame:
    """Keep each lot's main product-category rows, repeats included.

    Lots are then counted and summed once per file. Rows are not
    deduplicated across or within files.
    """
    return rows.filter(F.col("flag_prevalente") == MAIN_FLAG)  # in this plain form it reaches the Parquet scan


MAIN_ROWS_SQL = """
SELECT * FROM cig_rows WHERE flag_prevalente = '1'
"""


def row_count(rows: DataFrame) -> DataFrame:
    """Number of rows in the published table (a footer-only count on Parquet)."""
    return rows.agg(F.count(F.lit(1)).alias("rows"))


ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows FROM cig_rows
"""


def lots_by_procedure(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k procedure labels with the most rows, as the public explorer shows them.

    All rows count, secondary category rows and every file included; null is
    a group. Ties go to the smaller label, null first.
    """
    return (
        rows.groupBy("tipo_scelta_contraente")
        .agg(F.count(F.lit(1)).alias("lots"))
        .orderBy(F.col("lots").desc(), F.col("tipo_scelta_contraente").asc_nulls_first())
        .limit(k)
    )


LOTS_BY_PROCEDURE_SQL = """
SELECT tipo_scelta_contraente, count(*)::BIGINT AS lots
FROM cig_rows GROUP BY ALL
ORDER BY lots DESC, tipo_scelta_contraente ASC NULLS FIRST LIMIT 10
"""

DEFAULT_REGION = "SEZIONE REGIONALE ALTOPIANO"


def top_authorities(rows: DataFrame, region: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    """In one regional section, the k authority names with the most lot value.

    Euros are the exact decimal sum of the parseable lot amounts, rounded to
    whole euros (halves away from zero); null when nothing parses. The filter
    on the section is pushed into the Parquet scan.
    """
    return (
        rows.filter(F.col("sezione_regionale") == region)
        .groupBy(F.col("denominazione_amministrazione_appaltante").alias("authority"))
        .agg(
            F.sum(V.amount_exact("importo_lotto")).alias("exact"),
            F.count(F.lit(1)).alias("lots"),
        )
        .select(
            "authority",
            F.round("exact", 0).cast("double").alias("euros"),
            "lots",
        )
        .orderBy(F.col("euros").desc_nulls_last(), F.col("authority").asc_nulls_first())
        .limit(k)
    )


TOP_AUTHORITIES_SQL = """
SELECT denominazione_amministrazione_appaltante AS authority,
       round(sum(CASE WHEN regexp_full_match(importo_lotto, '-?[0-9]+(\\.[0-9]+)?')
                      THEN importo_lotto::DECIMAL(38,6) END), 0)::DOUBLE AS euros,
       count(*)::BIGINT AS lots
FROM cig_rows WHERE sezione_regionale = 'SEZIONE REGIONALE ALTOPIANO'
GROUP BY ALL
ORDER BY euros DESC NULLS LAST, authority ASC NULLS FIRST LIMIT 10
"""


def file_overview(rows: DataFrame) -> DataFrame:
    """Per release file: rows, distinct lots, secondary rows, first and last date.

    Publication dates compare as text, whatever their form.
    """
    return _per_file(rows, _overview_measures()).select("file", *OVERVIEW_COLUMNS)


def _per_file(rows: DataFrame, measures) -> DataFrame:
    """The measures of each file and ``cigs``, its distinct lots.

    Lots are counted on their own: beside other measures, Spark would shuffle a row of all of
    them for each lot. The two results have one row per file.
    """
    file = F.col("src").alias("file")
    lots = rows.groupBy(F.col("src").alias("lots_of")).agg(F.countDistinct("cig").alias("cigs"))
    measured = rows.groupBy(file).agg(*measures)
    return measured.join(lots, F.col("file").eqNullSafe(F.col("lots_of"))).drop("lots_of")


def _overview_measures():
    flag = F.col("flag_prevalente")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag.isNotNull() & (flag != MAIN_FLAG)).alias("secondary_cpv_rows"),
        F.min("data_pubblicazione").alias("first_published"),
        F.max("data_pubblicazione").alias("last_published"),
    ]


OVERVIEW_COLUMNS = ["rows", "cigs", "secondary_cpv_rows", "first_published", "last_published"]


FILE_OVERVIEW_SQL = """
SELECT src AS file, count(*)::BIGINT AS rows, count(DISTINCT cig)::BIGINT AS cigs,
       count(*) FILTER (WHERE flag_prevalente IS NOT NULL AND flag_prevalente <> '1')::BIGINT
           AS secondary_cpv_rows,
       min(data_pubblicazione) AS first_published, max(data_pubblicazione) AS last_published
FROM cig_rows GROUP BY src
"""


def _bad(c, pattern):
    col = F.col(c)
    return col.isNotNull() & ~col.rlike(pattern)


def format_checks(rows: DataFrame) -> DataFrame:
    """Per release file, rows breaking the published formats, and broken characters.

    A null is not bad for the lot id, the category code or the place code,
    but a null publication date is. A final line break makes a value bad.
    """
    return rows.groupBy(F.col("src").alias("file")).agg(*_format_measures())


def _format_measures():
    date = F.col("data_pubblicazione")
    fffd = V.REPLACEMENT_CHAR
    broken = (
        F.coalesce(F.col("cig").contains(fffd), F.lit(False))
        | F.coalesce(F.col("oggetto_lotto").contains(fffd), F.lit(False))
        | F.coalesce(F.col("TIPO_APPALTO_RISERVATO").contains(fffd), F.lit(False))
    )
    return [
        F.count_if(_bad("cig", V.CIG_FORMAT)).alias("bad_cig"),
        F.count_if(_bad("cod_cpv", V.CPV_WITH_CHECK)).alias("bad_cpv"),
        F.count_if(_bad("luogo_istat", V.ISTAT_FORMAT)).alias("bad_istat"),
        F.count_if(F.col("luogo_istat").isNull()).alias("null_istat"),
        F.count_if(V.iso_date(date).isNull()).alias("bad_date"),
        F.count_if(broken).alias("replacement_chars"),
    ]


FORMAT_COLUMNS = ["bad_cig", "bad_cpv", "bad_istat", "null_istat", "bad_date", "replacement_chars"]


FORMAT_CHECKS_SQL = """
SELECT src AS file,
  count(*) FILTER (WHERE cig IS NOT NULL AND NOT regexp_full_match(cig, '[0-9A-Z]{10}'))::BIGINT AS bad_cig,
  count(*) FILTER (WHERE cod_cpv IS NOT NULL AND NOT regexp_full_match(cod_cpv, '[0-9]{8}-[0-9]'))::BIGINT AS bad_cpv,
  count(*) FILTER (WHERE luogo_istat IS NOT NULL AND NOT regexp_full_match(luogo_istat, '[0-9]{6}'))::BIGINT AS bad_istat,
  count(*) FILTER (WHERE luogo_istat IS NULL)::BIGINT AS null_istat,
  count(*) FILTER (WHERE data_pubblicazione IS NULL
      OR NOT regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      OR try_strptime(data_pubblicazione, '%Y-%m-%d') IS NULL)::BIGINT AS bad_date,
  count(*) FILTER (WHERE contains(coalesce(cig, ''), chr(65533))
      OR contains(coalesce(oggetto_lotto, ''), chr(65533))
      OR contains(coalesce(TIPO_APPALTO_RISERVATO, ''), chr(65533)))::BIGINT AS replacement_chars
FROM cig_rows GROUP BY src
"""


def null_rates(rows: DataFrame, columns=None) -> DataFrame:
    """Percent of nulls per published column and file, over main rows.

    One wide aggregation counts the nulls of every column in a single scan;
    ``unpivot`` then turns the one row per file into one row per column.
    Empty strings are values, not nulls.
    """
    columns = list(columns or CONTRACT_COLUMNS)
    counted = main_rows(rows).groupBy(F.col("src").alias("file")).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    return _null_rates_long(counted, columns)


def _null_measures(columns):
    """Main-row and per-column null counts, for scans that also read non-main rows."""
    main = is_main()
    return [F.count_if(main).alias("__rows")] + [
        F.count_if(main & F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)
    ]


def _null_rates_long(counted: DataFrame, columns) -> DataFrame:
    names = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(f"n{i}"), F.lit(c))])
    long = counted.filter(F.col("__rows") > 0).unpivot(
        ["file", "__rows"], [f"n{i}" for i in range(len(columns))], "slot", "nulls"
    )
    return long.select(
        "file",
        F.element_at(names, F.col("slot")).alias("column"),
        V.share_pct("nulls", "__rows").alias("pct_null"),
    )


def amount_profile(rows: DataFrame, columns=("importo_lotto", "importo_complessivo_gara")) -> DataFrame:
    """Lot and tender amounts over main rows: bad values and interpolated percentiles.

    Each column is one group of a single aggregation over the unpivoted main
    rows. Percentiles interpolate linearly at position (n-1)*p; they and the
    maximum are rounded to whole euros, halves away from zero.
    """
    long = main_rows(rows).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns])
        ).alias("a")
    ).select("a.column", "a.text")
    v = V.amount_double("text")
    stats = long.groupBy("column").agg(
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.count_if(F.col("text").isNotNull() & ~V.is_amount("text")).alias("unparseable"),
        F.count_if(v == 0).alias("zero"),
        F.count_if(v < 0).alias("negative"),
        F.count_if(v >= 1e9).alias("ge_1e9"),
        F.max(v).alias("mx"),
    )
    quantiles = exact_percentiles(
        long.select("column", v.alias("v")).filter(F.col("v").isNotNull()), "column", "v",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return stats.join(quantiles, "column", "left").select(
        "column", "nulls", "unparseable", "zero", "negative", "ge_1e9",
        *[V.round_whole(n).alias(n) for n in ["p50", "p90", "p99"]],
        V.round_whole("mx").alias("max"),
    )


def exact_percentiles(values: DataFrame, group: str, value: str, percentiles: dict,
                      partitions: int | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles per group, without a single-task buffer.

    The value at position (n-1)*p in ascending order, interpolating between
    neighbours. Values are first reduced to distinct (group, value, count)
    rows, then range-partitioned on (group, value): each partition holds a
    contiguous slice of the order. A table of partition sizes, bounded by
    groups x partitions rows and broadcast, gives each partition its starting
    rank; a running count inside each partition then locates the ranks needed.
    No task ever holds more than its own range slice.
    """
    spark = values.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    # Written once: a second shuffle could draw other boundaries than the first.
    folder = tables.fresh_folder(spark, "ranged-values")
    counted.repartitionByRange(partitions, group, value).withColumn("__pid", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)
    sizes = ranged.groupBy(group, "__pid").agg(F.sum("__c").alias("__size"))
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "__pid",
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy(group)).alias("__n"),
    )
    running = Window.partitionBy(group, "__pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    located = ranged.join(F.broadcast(offsets), [group, "__pid"]).withColumn(
        "__upto", F.col("__offset") + F.sum("__c").over(running)
    ).withColumn("__from", F.col("__upto") - F.col("__c"))
    aggs = []
    for name, p in percentiles.items():
        position = (F.col("__n") - 1) * F.lit(p)
        for side, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            hit = (F.col("__from") <= rank) & (rank < F.col("__upto"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"{name}__{side}"))
        aggs.append(F.max(position - F.floor(position)).alias(f"{name}__frac"))
    picked = located.groupBy(group).agg(*aggs)
    return picked.select(
        group,
        *[
            (F.col(f"{n}__lo") + F.col(f"{n}__frac") * (F.col(f"{n}__hi") - F.col(f"{n}__lo"))).alias(n)
            for n in percentiles
        ],
    )


AMOUNT_PROFILE_SQL = """
WITH m AS (SELECT * FROM cig_rows WHERE flag_prevalente = '1'),
l AS (
  SELECT 'importo_lotto' AS "column", importo_lotto AS text FROM m
  UNION ALL SELECT 'importo_complessivo_gara', importo_complessivo_gara FROM m),
p AS (SELECT "column", text, CASE WHEN regexp_full_match(text, '-?[0-9]+(\\.[0-9]+)?')
                              THEN text::DOUBLE END AS v FROM l)
SELECT "column",
  count(*) FILTER (WHERE text IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE text IS NOT NULL AND v IS NULL)::BIGINT AS unparseable,
  count(*) FILTER (WHERE v = 0)::BIGINT AS zero,
  count(*) FILTER (WHERE v < 0)::BIGINT AS negative,
  count(*) FILTER (WHERE v >= 1e9)::BIGINT AS ge_1e9,
  round(quantile_cont(v, 0.5)) AS p50, round(quantile_cont(v, 0.9)) AS p90,
  round(quantile_cont(v, 0.99)) AS p99, round(max(v)) AS max
FROM p GROUP BY "column"
"""

NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT src AS file, '{c}' AS "column",
  ((count(*) FILTER (WHERE "{c}" IS NULL) * 2000 + count(*)) // (2 * count(*))) / 10.0 AS pct_null
FROM cig_rows WHERE flag_prevalente = '1' GROUP BY src"""
    for c in CONTRACT_COLUMNS
)

FREQUENCY_COLUMNS = (
    "tipo_scelta_contraente", "oggetto_principale_contratto", "settore", "stato", "ESITO",
)


def value_frequencies(rows: DataFrame, columns=FREQUENCY_COLUMNS, k: int = 15) -> DataFrame:
    """Most frequent values, with shares, of the category columns over main rows.

    A lot counts once per file. Shares are of all main rows and are taken
    before the limit. The per-value counts are aggregated map-side, so the
    shuffle carries one row per distinct value per task.
    """
    long = main_rows(rows).select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("(null)")).alias("value"))
                for c in columns
            ])
        ).alias("a")
    ).select("a.column", "a.value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    by_column = Window.partitionBy("column")
    ranked = counts.select(
        "column", "value", "n",
        V.share_pct("n", F.sum("n").over(by_column)).alias("pct"),
        F.row_number().over(by_column.orderBy(F.col("n").desc(), F.col("value").asc())).alias("rank"),
    )
    return ranked.filter(F.col("rank") <= k).drop("rank")


def main_row_audit(rows: DataFrame) -> DataFrame:
    """Per release file: lots with no, one or several main rows, and extra main rows."""
    per_lot = rows.groupBy("src", "cig").agg(F.count_if(is_main()).alias("mains"))
    m = F.col("mains")
    return per_lot.groupBy(F.col("src").alias("file")).agg(
        F.count(F.lit(1)).alias("cigs"),
        F.count_if(m == 0).alias("no_main"),
        F.count_if(m == 1).alias("one_main"),
        F.count_if(m >= 2).alias("several_main"),
        F.coalesce(F.sum(F.when(m > 1, m - 1)), F.lit(0)).cast("long").alias("extra_main_rows"),
    )


MAIN_ROW_AUDIT_SQL = """
WITH per_lot AS (
  SELECT src, cig, count(*) FILTER (WHERE flag_prevalente = '1') AS mains
  FROM cig_rows GROUP BY src, cig)
SELECT src AS file, count(*)::BIGINT AS cigs,
  count(*) FILTER (WHERE mains = 0)::BIGINT AS no_main,
  count(*) FILTER (WHERE mains = 1)::BIGINT AS one_main,
  count(*) FILTER (WHERE mains >= 2)::BIGINT AS several_main,
  coalesce(sum(CASE WHEN mains > 1 THEN mains - 1 END), 0)::BIGINT AS extra_main_rows
FROM per_lot GROUP BY src
"""


def cpv_profile(rows: DataFrame) -> DataFrame:
    """Per release file, how category codes are written.

    with_check + bare + sentinel + other + missing = rows.
    """
    return rows.groupBy(F.col("src").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *_cpv_measures()
    )


def _cpv_measures():
    cpv = F.col("cod_cpv")
    with_check = F.coalesce(cpv.rlike(V.CPV_WITH_CHECK), F.lit(False))
    eight = F.coalesce(cpv.rlike(V.EIGHT_DIGITS), F.lit(False))
    sentinel = F.coalesce(cpv == V.NOT_AVAILABLE_CPV, F.lit(False))
    return [
        F.count_if(with_check).alias("with_check"),
        F.count_if(eight & ~sentinel).alias("bare"),
        F.count_if(sentinel).alias("sentinel"),
        F.count_if(cpv.isNotNull() & ~with_check & ~eight).alias("other"),
        F.count_if(cpv.isNull()).alias("missing"),
        F.count_if(F.col("descrizione_cpv").isNull()).alias("no_description"),
    ]


CPV_COLUMNS = ["with_check", "bare", "sentinel", "other", "missing", "no_description"]


def file_measures(rows: DataFrame, columns=None) -> DataFrame:
    """Every per-file measure of four reports.

    The overview, format checks, category-code profile and null rates all
    group by file; computing them together reads the wide rows once. The
    result has one row per file and is small.
    """
    columns = list(columns or CONTRACT_COLUMNS)
    return _per_file(rows, [*_overview_measures(), *_format_measures(), *_cpv_measures(), *_null_measures(columns)])


def file_reports(measures: DataFrame, columns=None) -> dict:
    """The four per-file reports projected from ``file_measures``."""
    columns = list(columns or CONTRACT_COLUMNS)
    return {
        "file_overview": measures.select("file", *OVERVIEW_COLUMNS),
        "format_checks": measures.select("file", *FORMAT_COLUMNS),
        "cpv_profile": measures.select("file", "rows", *CPV_COLUMNS),
        "null_rates": _null_rates_long(
            measures.select("file", "__rows", *[f"n{i}" for i in range(len(columns))]), columns
        ),
    }


CPV_PROFILE_SQL = """
SELECT src AS file, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE regexp_full_match(cod_cpv, '[0-9]{8}-[0-9]'))::BIGINT AS with_check,
  count(*) FILTER (WHERE regexp_full_match(cod_cpv, '[0-9]{8}') AND cod_cpv <> '99999999')::BIGINT AS bare,
  count(*) FILTER (WHERE cod_cpv = '99999999')::BIGINT AS sentinel,
  count(*) FILTER (WHERE cod_cpv IS NOT NULL AND NOT regexp_full_match(cod_cpv, '[0-9]{8}-[0-9]')
                   AND NOT regexp_full_match(cod_cpv, '[0-9]{8}'))::BIGINT AS other,
  count(*) FILTER (WHERE cod_cpv IS NULL)::BIGINT AS missing,
  count(*) FILTER (WHERE descrizione_cpv IS NULL)::BIGINT AS no_description
FROM cig_rows GROUP BY src
"""


def amount_quantiles_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of lot values per file, for very large inputs.

    Uses Spark's mergeable quantile sketch: each task summarises its share,
    so memory per file is bounded by ``accuracy``, not by the row count.
    The relative rank error is at most 1/accuracy.
    """
    v = V.amount_double("importo_lotto")
    return (
        main_rows(rows)
        .select(F.col("src").alias("file"), v.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select("file", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def distinct_counts_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lots and authority codes per file, cheap at any size.

    HyperLogLog++ sketches merge across tasks in fixed memory; with rsd=0.01
    an estimate is within 5% of the exact count far more often than 95%.
    """
    return rows.groupBy(F.col("src").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cig", rsd).alias("cigs_est"),
        F.approx_count_distinct("cf_amministrazione_appaltante", rsd).alias("authorities_est"),
    )


# Entry points over an input folder holding the tables.

def run_main_rows(spark: SparkSession, root: str) -> DataFrame:
    return main_rows(tables.contract_rows(spark, root))


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(tables.contract_rows(spark, root))


def run_lots_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    return lots_by_procedure(tables.contract_rows(spark, root))


def run_top_authorities(spark: SparkSession, root: str) -> DataFrame:
    return top_authorities(tables.contract_rows(spark, root))


def run_file_overview(spark: SparkSession, root: str) -> DataFrame:
    return file_overview(tables.contract_rows(spark, root))


def run_format_checks(spark: SparkSession, root: str) -> DataFrame:
    return format_checks(tables.contract_rows(spark, root))


def run_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return null_rates(tables.contract_rows(spark, root))


def run_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    return amount_profile(tables.contract_rows(spark, root))


def run_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return value_frequencies(tables.contract_rows(spark, root))


def run_main_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return main_row_audit(tables.contract_rows(spark, root))


def run_cpv_profile(spark: SparkSession, root: str) -> DataFrame:
    return cpv_profile(tables.contract_rows(spark, root))


def run_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return amount_quantiles_approx(tables.contract_rows(spark, root))


def run_distinct_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_counts_approx(tables.contract_rows(spark, root))
