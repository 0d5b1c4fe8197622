"""Queries against DuckDB statements of what they return, on clean and odd data."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_result
from galphot import queries
from galphot.oracles import ORACLE_SQL

# grid_nodes has millions of rows; it is compared on the smallest folder only.
NAMES = sorted(n for n in ORACLE_SQL if n != "grid_nodes")


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle(spark, sf001, name):
    actual = getattr(queries, name)(spark, sf001).toPandas()
    expected = duckdb_result(sf001, ORACLE_SQL[name])
    assert_same(actual, expected)


@pytest.mark.parametrize("name", [ "catalog_duplicate_report",
                                  "pixel_catalog_summary", "flux_scale", "line_widths", "late_delivery_report",
                                  "read_curve", "read_numbered_library", "read_named_library",
                                  "curve_library_summary", "validate_band_config", "select_bands",
                                  "grid_axis_centres"])
def test_query_matches_oracle_on_odd_rows(spark, odd, name):
    actual = getattr(queries, name)(spark, odd).toPandas()
    expected = duckdb_result(odd, ORACLE_SQL[name])
    assert_same(actual, expected)


def test_grid_nodes_match_oracle(spark, sf0001):
    actual = queries.grid_nodes(spark, sf0001).toPandas()
    expected = duckdb_result(sf0001, ORACLE_SQL["grid_nodes"])
    assert_same(actual, expected)
