"""The reference SQL of every job that has one, keyed by job name.

A job ``name`` in a plan module may carry a constant ``NAME_SQL`` beside it: DuckDB SQL over
the shop tables (registered as views under their names, in a UTC session) that states the
same result.  Tests run both and compare.
"""

from __future__ import annotations

from cartwheel.plans import audit, features, ingest, recommend, segments, streams

PLAN_MODULES = [audit, features, recommend, segments, ingest, streams]


def reference_sql(modules=PLAN_MODULES) -> dict[str, str]:
    out = {}
    for module in modules:
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            if callable(getattr(module, name, None)):
                out[name] = getattr(module, attr)
    return out


ORACLE_SQL = reference_sql()
