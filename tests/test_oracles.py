"""Every job that states its result in SQL is compared with DuckDB on two data sets.

A job ``name`` in ``quarry.plans.<module>`` is checked when the module holds a
constant ``NAME_SQL``.  The "odd" data set carries NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import quarry.plans
from tests.oracle import assert_same


# Modules whose small data sets miss a branch (the GDP files first appear at sf0.1).
ALSO_AT_SF01 = {"indicators"}


def _cases():
    out = []
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    for dataset in ["sf0.01", "odd"] + (["sf0.1"] if mod.name in ALSO_AT_SF01 else []):
                        out.append(pytest.param(fn, getattr(module, attr), dataset,
                                                id=f"{dataset}-{mod.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql,dataset", _cases())
def test_matches_sql(spark, fn, sql, dataset):
    from tests.conftest import data_root
    import os
    root = os.path.join(data_root(), dataset)
    assert_same(fn(spark, root), root, sql)
