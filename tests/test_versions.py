"""Delta comparisons against a brute-force pandas version that emits every pair."""

from __future__ import annotations

import os
import re

import pandas as pd

from tenderlake.operators import versions as Vs
from tenderlake.schemas import CONTRACT_COLUMNS

DELTA = "20260901-cig_csv"
INTEGER = re.compile(r"[0-9]+(\.0)?")
SPACE = re.compile(r"^\s+|\s+$")


def brute_force_change_kinds(pdf):
    main = pdf[pdf.flag_prevalente == "1"]
    d = main[main.src == DELTA]
    m = main[main.src != DELTA]
    pairs = d.merge(m, on="cig", suffixes=("_d", "_m"))
    out = {}
    for c in CONTRACT_COLUMNS:
        a, b = (pairs["cig"], pairs["cig"]) if c == "cig" else (pairs[c + "_m"], pairs[c + "_d"])
        counts = [0, 0, 0, 0, 0]
        for mv, dv in zip(a, b):
            mv = None if pd.isna(mv) else mv
            dv = None if pd.isna(dv) else dv
            if mv == dv:
                continue
            if mv is None:
                counts[0] += 1
            elif dv is None:
                counts[1] += 1
            elif mv.upper() == dv.upper():
                counts[2] += 1
            else:
                tm, td = SPACE.sub("", mv), SPACE.sub("", dv)
                if INTEGER.fullmatch(tm) and INTEGER.fullmatch(td):
                    same = int(tm.removesuffix(".0")) == int(td.removesuffix(".0"))
                else:
                    same = tm == td
                counts[3 if same else 4] += 1
        if any(counts):
            out[c] = tuple(counts)
    return out


def test_change_kinds_brute_force(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        root = os.path.join(data_dir, folder)
        rows = spark.read.parquet(os.path.join(root, "cig_rows.parquet"))
        got = {r.column: (r.added, r.removed, r.case_only, r.format_only, r.changed)
               for r in Vs.change_kinds(rows, DELTA).collect()}
        expected = brute_force_change_kinds(pd.read_parquet(os.path.join(root, "cig_rows.parquet")))
        assert got == expected


def test_repeated_copies_are_weighted_not_emitted(spark):
    from tenderlake.schemas import CONTRACT_ROW_SCHEMA

    def row(src, esito):
        values = {c: None for c in CONTRACT_COLUMNS}
        values.update(cig="A000000001", flag_prevalente="1", ESITO=esito)
        return tuple(values[c] for c in CONTRACT_COLUMNS) + (src,)

    data = [row(DELTA, None)] * 30 + [row("cig_csv_2025_01", "AGGIUDICATA")] * 40
    rows = spark.createDataFrame(data, CONTRACT_ROW_SCHEMA)
    got = {r.column: (r.differing, r.pairs) for r in Vs.field_diff(rows, DELTA).collect()}
    assert got == {"ESITO": (1200, 1200)}
    transitions = [tuple(r) for r in Vs.outcome_transitions(rows, DELTA).collect()]
    assert transitions == [("AGGIUDICATA", None, 1200)]
