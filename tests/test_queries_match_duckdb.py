"""Every query with a DuckDB statement returns the same rows as it, on the
smallest tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

from collections import Counter

import pytest

from tagtrail.plans import queries
from tagtrail.plans.duckdb_sql import STATEMENTS
from tests.compare import diff, duckdb_rows, spark_rows

# Estimates are checked against their stated error bound elsewhere.
EXACT = sorted(n for n in STATEMENTS)


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_statement(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = spark_rows(getattr(queries, name)(spark, data_dir))
    want = duckdb_rows(data_dir, STATEMENTS[name])
    assert Counter(got) == Counter(want), diff(got, want)
