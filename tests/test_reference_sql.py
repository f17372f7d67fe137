"""Every query that has reference SQL returns what DuckDB computes from that SQL.

Runs on the mid-size tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tenderlake.operators import  layers

from .conftest import duck_views, normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    columns = ["cig", "importo_lotto", "data_pubblicazione", "cf_amministrazione_appaltante",
               "cod_esito", "esito", "latest_src"]
    got = normalized(tuple(r) for r in layers.run_merge_versions(spark, root).select(*columns).collect())
    expected = normalized(duck_views(root).sql(layers.MERGE_VERSIONS_SQL).fetchall())
    assert got == expected
