"""Every job with a DuckDB restatement returns the same rows as that SQL.

Jobs are found by convention: a plan function ``name`` beside a constant
``NAME_SQL``. Both the regular tables and the odd copy (nulls, repeated rows,
repeated keys) are checked.
"""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_matches

MODULES = ["ingest", "items", "inventory", "pricing", "rates", "sales", "customers", "timeseries", "exports", "studies",
           "purchases"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"hallmark.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql(spark, root, job, sql):
    assert_matches(job(spark, root), sql, root, rel=1e-6)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_matches(job(spark, odd_root), sql, odd_root, rel=1e-6)
