"""Every report that keeps a DuckDB statement beside it must return the same rows as that statement.

Run on the smallest scale and on the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

MODULES = [
    "staffwise.operators.pipeline",
    "staffwise.operators.recruiting",
    "staffwise.operators.sales",
    "staffwise.operators.delivery",
    "staffwise.operators.quality",
    "staffwise.operators.constraints",
    "staffwise.operators.scorecards",
    "staffwise.operators.upkeep",
    "staffwise.operators.journeys",
    "staffwise.operators.forecast",
    "staffwise.operators.history",
    "staffwise.operators.anomalies",
    "staffwise.operators.cubes",
    "staffwise.operators.retention",
    "staffwise.operators.spellings",
    "staffwise.operators.transfers",
    "staffwise.plans.refresh",
    "staffwise.streaming.live_counts",
    "staffwise.streaming.alerts",
]


def pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((attr[: -len("_SQL")].lower(), fn, getattr(mod, attr)))
    return out


PAIRS = pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_its_statement(spark, root, folder, name, fn, sql):
    path = f"{root}/{folder}"
    got = rows_of_spark(fn(spark, path))
    want = rows_of_duck(duck(path), sql)
    assert_same_rows(got, want)
