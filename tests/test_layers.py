"""Bronze typing, the field-wise merge, recipients, flags and gold laws on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tenderlake.functions import codes as C
from tenderlake.operators import gold as G
from tenderlake.operators import layers as L
from tenderlake.schemas import CONTRACT_COLUMNS, CONTRACT_ROW_SCHEMA, WINNER_ROW_SCHEMA


def contract_rows(spark, rows):
    """Contract rows from dicts; unspecified columns are null."""
    data = [tuple(r.get(c) for c in CONTRACT_COLUMNS + ["src"]) for r in rows]
    return spark.createDataFrame(data, CONTRACT_ROW_SCHEMA)


def winner_rows(spark, rows):
    return spark.createDataFrame(rows, WINNER_ROW_SCHEMA)


def test_bronze_typing_rules(spark):
    raw = contract_rows(spark, [
        {"cig": "A000000001", "src": "cig_csv_2025_02", "importo_lotto": "1234.5", "mese_pubblicazione": "2",
         "anno_pubblicazione": "2025.0", "data_pubblicazione": "2025-02-30", "flag_prevalente": "1",
         "cod_tipo_scelta_contraente": "23.0", "cod_cpv": "45000000-7", "stato": "attivo",
         "oggetto_lotto": "   ", "tipo_scelta_contraente": "affidamento diretto", "n_lotti_componenti": "4.0"},
        {"cig": "A000000002", "src": "20260901-cig_csv", "importo_lotto": "n/a", "mese_pubblicazione": "02",
         "data_pubblicazione": "2025-02-28", "flag_prevalente": "0", "cod_cpv": "99999999",
         "importo_complessivo_gara": "-5", "oggetto_lotto": ""},
        {"cig": "A000000003", "src": "20260901-cig_csv", "importo_lotto": "1e5", "data_pubblicazione": "30/01/2025",
         "flag_prevalente": None, "cod_cpv": "4500000", "mese_pubblicazione": "7.5"},
    ])
    b = {r.cig: r for r in L.to_bronze(raw).collect()}
    first, second, third = b["A000000001"], b["A000000002"], b["A000000003"]
    assert first.importo_lotto == Decimal("1234.50") and first.mese_pubblicazione == 2
    assert first.anno_pubblicazione == 2025 and first.n_lotti_componenti == 4
    assert first.data_pubblicazione is None and first.flag_prevalente is True
    assert first.cod_tipo_scelta_contraente == "23" and first.cod_cpv == "45000000"
    assert first.stato == "ATTIVO" and first.tipo_scelta_contraente == "AFFIDAMENTO DIRETTO"
    assert first.oggetto_lotto is None
    assert second.importo_lotto is None and second.mese_pubblicazione == 2
    assert second.data_pubblicazione == dt.date(2025, 2, 28) and second.flag_prevalente is False
    assert second.cod_cpv == "99999999" and second.importo_complessivo_gara == Decimal("-5.00")
    assert second.oggetto_lotto is None
    assert third.importo_lotto is None and third.data_pubblicazione is None
    assert third.flag_prevalente is None and third.cod_cpv is None and third.mese_pubblicazione is None
    assert L.to_bronze(raw).columns == [c.lower() for c in CONTRACT_COLUMNS] + ["src"]


def merge_input(spark):
    return contract_rows(spark, [
        {"cig": "L1", "src": "cig_csv_2025_01", "flag_prevalente": "1", "ESITO": "AGGIUDICATA",
         "importo_lotto": "100.00", "cf_amministrazione_appaltante": "81000160465"},
        {"cig": "L1", "src": "20260901-cig_csv", "flag_prevalente": "1", "ESITO": None,
         "importo_lotto": "120.00", "cf_amministrazione_appaltante": "03108560925"},
        {"cig": "L1", "src": "20260401-cig_csv", "flag_prevalente": "1", "ESITO": "ANNULLATA",
         "importo_lotto": "110.00"},
        {"cig": "L1", "src": "20261001-cig_csv", "flag_prevalente": "0", "ESITO": "DESERTA",
         "importo_lotto": "999.00"},
        {"cig": "L2", "src": "cig_csv_2025_03", "flag_prevalente": "1", "importo_lotto": "5.00", "ESITO": "B"},
        {"cig": "L2", "src": "cig_csv_2025_03", "flag_prevalente": "1", "importo_lotto": "7.00", "ESITO": "A"},
        {"cig": "L3", "src": "cig_csv_2025_03", "flag_prevalente": "0", "importo_lotto": "1.00"},
    ])


def test_later_blank_keeps_earlier_value(spark):
    merged = {r.cig: r for r in L.merged_lots(merge_input(spark)).collect()}
    assert set(merged) == {"L1", "L2"}
    lot = merged["L1"]
    assert lot.esito == "ANNULLATA"
    assert lot.importo_lotto == Decimal("120.00")
    assert lot.cf_amministrazione_appaltante == "03108560925"
    assert lot.latest_src == "20260901-cig_csv"
    assert merged["L2"].importo_lotto == Decimal("7.00") and merged["L2"].esito == "B"


def test_merge_ignores_order_and_repeats(spark):
    rows = merge_input(spark)
    shuffled = rows.unionByName(rows).unionByName(rows.orderBy(F.desc("src"))).repartition(5)
    a = L.merged_lots(rows)
    b = L.merged_lots(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cpv_bridge_marks_kept_category(spark):
    rows = contract_rows(spark, [
        {"cig": "L1", "src": "cig_csv_2025_01", "flag_prevalente": "1", "cod_cpv": "45000000-7"},
        {"cig": "L1", "src": "cig_csv_2025_01", "flag_prevalente": "0", "cod_cpv": "71000000-8"},
        {"cig": "L1", "src": "20260901-cig_csv", "flag_prevalente": "0", "cod_cpv": "71000000"},
        {"cig": "L9", "src": "cig_csv_2025_01", "flag_prevalente": "0", "cod_cpv": "30000000-9"},
    ])
    got = {(r.cig, r.cod_cpv): (r.files, r.is_main) for r in L.cpv_bridge(rows).collect()}
    assert got == {("L1", "45000000"): (1, True), ("L1", "71000000"): (2, False), ("L9", "30000000"): (1, False)}


def test_recipients_shares_and_joint_ventures(spark):
    w = winner_rows(spark, [
        ("L1", "MANDATARIA", "81000160465", "A", None, "1", "f1"),
        ("L1", "MANDANTE", "3108560925", "B", None, "1", "f1"),
        ("L1", "MANDANTE", "3108560925", "B", None, "1", "f2"),
        ("L1", "IMPRESA AUSILIARIA", "99999999999", "C", None, "1", "f1"),
        ("L2", "MANDANTE", "81000160465", "A", None, "2", "f1"),
        ("L2", None, None, None, None, "2", "f1"),
        ("L3", "SUBAPPALTATORE QUALIFICANTE", "81000160465", "A", None, "3", "f1"),
        (None, "MANDANTE", "81000160465", "A", None, "4", "f1"),
    ])
    got = {(r.cig, r.recipient): (r.share, r.jv_no_lead) for r in L.recipients(w).collect()}
    assert got == {
        ("L1", "81000160465"): (0.5, False),
        ("L1", "03108560925"): (0.5, False),
        ("L2", "81000160465"): (0.5, True),
        ("L2", None): (0.5, True),
    }


def test_company_totals_reconcile_and_hide_persons(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(os.path.join(root, "cig_rows.parquet"))
    winners = spark.read.parquet(os.path.join(root, "winner_rows.parquet"))
    lots = L.flagged_lots(rows)
    totals = G.company_totals(lots, winners)
    total_value = totals.agg(F.sum("value")).first()[0]
    with_recipient = L.recipients(winners).select("cig").distinct()
    expected = lots.join(with_recipient, "cig").filter(~F.col("flagged")).agg(F.sum("importo_lotto")).first()[0]
    assert abs(total_value - expected) < Decimal("0.01")
    keys = totals.select("company_key").filter(F.col("company_key").isNotNull())
    assert keys.filter(C.has_personal_shape("company_key") & (F.col("company_key") != G.PERSONS_KEY)).count() == 0


def test_plausibility_flags_keep_rows(spark):
    rows = contract_rows(spark, [
        {"cig": "L1", "src": "cig_csv_2025_01", "flag_prevalente": "1", "importo_lotto": "200000000",
         "tipo_scelta_contraente": "AFFIDAMENTO DIRETTO", "importo_complessivo_gara": "300000000"},
        {"cig": "L2", "src": "cig_csv_2025_01", "flag_prevalente": "1", "importo_lotto": "50",
         "importo_complessivo_gara": "10"},
        {"cig": "L3", "src": "cig_csv_2025_01", "flag_prevalente": "1", "importo_lotto": None},
    ])
    got = {r.cig: (r.big_direct_award, r.above_tender) for r in L.plausibility_flags(L.merged_lots(rows)).collect()}
    assert got == {"L1": (True, False), "L2": (False, True), "L3": (False, False)}
