"""Every job that has expected-result SQL must return exactly the rows DuckDB returns.

The pairs are found in the job modules: a function ``name`` and a constant
``NAME_SQL`` beside it. Each pair runs on the regular tables and on the small
tables with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from tests.compare import assert_same, data_dir, duck

MODULES = ["ingest", "commerce", "ads", "behavior", "traffic", "security", "payments", "sensors",
           "marketing", "text", "journeys", "streams", "reports"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventlens.plans.{m}")
        for attr in dir(mod):
            fn = getattr(mod, attr[:-4].lower(), None)
            if attr.endswith("_SQL") and callable(fn) and fn.__module__ == mod.__name__:
                out.append((m, attr[:-4].lower()))
    return out


PAIRS = _pairs()
_CONNECTIONS = {}


def _duck(name):
    if name not in _CONNECTIONS:
        _CONNECTIONS[name] = duck(data_dir(name))
    return _CONNECTIONS[name]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m}.{n}" for m, n in PAIRS])
def test_matches_expected_sql(spark, module, name, dataset):
    mod = importlib.import_module(f"eventlens.plans.{module}")
    df = getattr(mod, name)(spark, data_dir(dataset))
    assert_same(df, _duck(dataset), getattr(mod, f"{name.upper()}_SQL"))


def test_every_job_module_is_covered():
    assert len(PAIRS) >= 70
