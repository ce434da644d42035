"""Each job with reference SQL matches it, as a multiset of rows, on real tables."""

from __future__ import annotations

import importlib

import pytest

from compare import duck, rows_of, same_rows

MODULES = ["trades", "audits", "store", "ingest", "streams", "flows", "series", "repair"]


def _cases():
    cases = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"candleworks.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                job = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    cases.append(pytest.param(mod_name, job, id=job))
    return cases


@pytest.mark.parametrize("mod_name,job", _cases())
def test_job_matches_reference_sql(spark, sf001, mod_name, job):
    mod = importlib.import_module(f"candleworks.plans.{mod_name}")
    got = rows_of(getattr(mod, job)(spark, sf001))
    want = duck(sf001, getattr(mod, f"{job.upper()}_SQL"))
    ok, msg = same_rows(got, want, 15)
    assert ok, msg
