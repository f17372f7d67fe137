"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, ``crc32(doc_id as text) mod folds``: stable whatever else is in the table."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` of the rows, drawn by a hash of ``key``; all rows if there are fewer."""
    share = min(1.0, bound / max(1, rows.count()))
    return rows if share == 1.0 else rows.where(F.shiftrightunsigned(F.xxhash64(key, F.lit(7)), 1) < int(share * 2**63))
