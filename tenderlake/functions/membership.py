"""A filter of fixed size that keeps rows from a shuffle they are not needed in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that goes to all tasks: at most 2**19 rows of 64 bits, whatever the input.
FILTER_BITS = 1 << 25


def _marked(rows: DataFrame, wanted: DataFrame, key: str, how: str) -> tuple[DataFrame, Column]:
    """Rows joined with the filter of the wanted keys, and whether a row's key may be among them."""
    place = F.xxhash64(key).bitwiseAND(F.lit(FILTER_BITS - 1))
    group = F.shiftright(place, 6).alias("bit_group")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    groups = wanted.select(group, bit.alias("bit")).groupBy("bit_group").agg(F.bit_or("bit").alias("bits"))
    joined = rows.withColumn("bit_group", group).join(F.broadcast(groups), "bit_group", how)
    return joined, F.coalesce(F.col("bits"), F.lit(0)).bitwiseAND(bit) != 0


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others, without a shuffle of ``rows``.

    The more keys are wanted, the more others pass; no wanted row is ever lost, so an exact join
    may follow at any size.
    """
    joined, among = _marked(rows, wanted, key, "inner")
    return joined.where(among).select(rows.columns)


def surely_not_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows that :func:`likely_among` leaves out."""
    joined, among = _marked(rows, wanted, key, "left")
    return joined.where(~among).select(rows.columns)
