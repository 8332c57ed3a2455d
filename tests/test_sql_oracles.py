"""Every report that has check SQL returns what the SQL returns.

Reports are found by convention: a module-level ``run_<name>`` function and a
``<NAME>_SQL`` constant in the same module.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_matches_sql

MODULES = ["reports", "activity", "purchases", "navigation", "quality", "visits", "journeys", "history", "compaction", "monitoring", "recommendations"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"shoptrail.plans.{m}")
        except ImportError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, f"run_{name}"):
                    out.append(pytest.param(mod, name, id=f"{m}.{name}"))
    return out


@pytest.mark.parametrize("mod,name", _pairs())
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_check_sql(spark, request, mod, name, where):
    tables = request.getfixturevalue(where)
    result = getattr(mod, f"run_{name}")(spark, tables)
    assert_matches_sql(result, getattr(mod, f"{name.upper()}_SQL"), tables, tol=1e-9)
