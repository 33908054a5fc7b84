"""Collects the expected-result SQL constants that sit beside each job.

A constant named ``<QUERY>_SQL`` in a plans module is the DuckDB statement
stating what the job ``<query>`` returns; tests run both and compare.
"""

from __future__ import annotations

import importlib

PLAN_MODULES = ("fx", "timeseries", "rollups", "quality", "ingest", "geo", "search", "graph", "streams")


def all_expected_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"tidemark.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                name = attr[:-4].lower()
                if name in getattr(mod, "__all_jobs__", ()) or hasattr(mod, name):
                    out[name] = value
    return out
