"""Every query with a SQL statement of its result agrees with it, row for row."""

import importlib
import os

import pytest

from tests.compare import diff, duck
from tidemark.plans.oracles import ORACLE_SQL

PLAN_MODULES = ["prices", "events", "oil", "dimensions", "marts", "quality"]


def query(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_dir), request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, tables, name):
    root, con = tables
    d = diff(query(name)(spark, root), con, ORACLE_SQL[name])
    assert d == "", d
