"""Physical plans: no row-at-a-time Python UDFs, and scans read only the columns they need."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import quarry.plans
from quarry.plans import playlog
from tests.conftest import data_root


def _sql_jobs():
    out = []
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, id=f"{mod.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn", _sql_jobs())
def test_no_row_at_a_time_python(spark, fn):
    root = os.path.join(data_root(), "sf0.001")
    plan = fn(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


def test_flagship_prunes_and_pushes_down(spark):
    root = os.path.join(data_root(), "sf0.001")
    plan = playlog.songs_between_home_visits(spark, root)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("user_agent" not in s and "artist" not in s for s in scans)
    assert all("PushedFilters: [" in s and "Home" in s for s in scans)
