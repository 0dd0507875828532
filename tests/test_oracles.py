"""Every query that has a DuckDB statement beside it returns the same rows.

Runs over the sf0.001 tables and the small table set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows, source_dir

MODULES = [
    "panelwash.plans.panel",
    "panelwash.plans.panel_quality",
    "panelwash.plans.panel_trends",
    "panelwash.plans.panel_studies",
    "panelwash.plans.revisions",
    "panelwash.plans.views",
    "panelwash.plans.sales",
    "panelwash.plans.sales_reports",
    "panelwash.plans.entities",
    "panelwash.plans.assessments",
    "panelwash.streaming.panel_stream",
]


def _pairs():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.startswith("run_") and hasattr(module, attr[4:].upper() + "_SQL"):
                yield pytest.param(module, attr[4:], id=f"{name.rsplit('.', 1)[1]}.{attr[4:]}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", list(_pairs()))
def test_query_matches_its_sql(spark, module, query, scale):
    folder = source_dir(scale)
    df = getattr(module, "run_" + query)(spark, folder)
    assert_same_rows(df, getattr(module, query.upper() + "_SQL"), folder)
