"""Every job with reference SQL returns the same rows as DuckDB, on clean and on dirty tables."""

import pytest

from cartwheel.plans import audit, features, ingest, recommend, segments, streams
from cartwheel.plans.oracles import ORACLE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

MODULES = [audit, features, recommend, segments, ingest, streams]


def _job(name):
    for m in MODULES:
        if callable(getattr(m, name, None)):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    con = duck(path)
    assert_same(_job(name)(spark, path), con, ORACLE_SQL[name])
