"""Each query with reference SQL returns the same rows as that SQL on the same tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import electricity, forecast, library, market
from quarry.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck_tables

QUERIES = {}
for module in (electricity, market, library, forecast):
    for name in reference_sql():
        if hasattr(module, name) and name not in QUERIES:
            QUERIES[name] = getattr(module, name)

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert name in QUERIES, f"no query function for {name}"
    con = duck_tables(data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir), con, reference_sql()[name])
