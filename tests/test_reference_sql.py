"""Every job with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import importlib

import pytest

from quillstat.plans.oracle import reference_sql
from tests.compare import assert_same, duck

MODULES = ["authors", "analysis", "tables", "text", "models", "crawl", "insights"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"quillstat.plans.{m}")
        for candidate in (name, f"{name}_table"):
            fn = getattr(mod, candidate, None)
            if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, name, which, request):
    tables_dir = request.getfixturevalue(f"{which}_dir")
    df = job(name)(spark, tables_dir)
    cols, expected = duck(tables_dir, reference_sql()[name])
    assert df.columns == cols
    assert_same([tuple(r) for r in df.collect()], expected)
