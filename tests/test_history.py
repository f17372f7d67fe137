"""Families, withdrawn values, changelogs and corrections against plain Python versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from tenderlake.functions.components import connected_components
from tenderlake.operators import layers as L
from tenderlake.operators.versions import version_key


def union_find(pairs) -> dict:
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in parent}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def rows(request, spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, request.param, "cig_rows.parquet"))


@pytest.fixture(scope="module")
def versions(rows):
    """Typed main rows by lot, oldest file first: (order of the file, its name, values)."""
    typed = L.bronze_main_rows(rows).withColumn("file_order", version_key("src"))
    found = defaultdict(list)
    for row in typed.collect():
        values = row.asDict()
        found[values.pop("cig")].append((tuple(values.pop("file_order")), values.pop("src"), values))
    for held in found.values():
        held.sort(key=lambda version: version[0])
    return found


def merged(held) -> dict:
    """Each column's latest value, the greatest one of a file, with its file."""
    found = {}
    for column in held[0][2]:
        values = [(order, values[column], src) for order, src, values in held if values[column] is not None]
        found[column] = max(values)[1:] if values and column != "flag_prevalente" else (None, None)
    return found


def test_components_of_chains_stars_and_texts(spark):
    pick = random.Random(3)
    pairs = [(f"n{i:04}", f"n{i + 1:04}") for i in range(1000)] + [("star", f"s{i:03}") for i in range(100)]
    pairs += [(f"r{pick.randrange(90)}", f"r{pick.randrange(90)}") for _ in range(60)] + pairs[:5]
    found = connected_components(spark.createDataFrame([*pairs, ("alone", "alone"), ("x", None)], "a string, b string"))
    expected = union_find(pair for pair in pairs if pair[0] != pair[1])
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
