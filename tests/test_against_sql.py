"""Every catalog query with reference SQL returns the same rows as that SQL in DuckDB,
on the small data folder and on the folder of odd rows (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from optsense.plans import catalog
from optsense.plans.oracle import ORACLE_SQL

from conftest import assert_same_rows, duck

ORDERED = {"order_by_date", "phase_series", "roc_curve"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_small(spark, small_dir, name):
    actual = getattr(catalog, name)(spark, small_dir)
    assert_same_rows(actual, duck(small_dir, ORACLE_SQL[name]), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_rows(spark, odd_dir, name):
    actual = getattr(catalog, name)(spark, odd_dir)
    assert_same_rows(actual, duck(odd_dir, ORACLE_SQL[name]), ordered=name in ORDERED)
