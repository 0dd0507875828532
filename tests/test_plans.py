"""Plan checks over every runner: no Python UDF, no Cartesian product and no
nested-loop join."""

from __future__ import annotations

import importlib

import pytest

from conftest import source_dir
from test_oracles import MODULES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def _runners():
    for name in MODULES + ["panelwash.plans.ingest", "panelwash.streaming.ingest_stream"]:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.startswith("run_"):
                yield pytest.param(getattr(module, attr), id=f"{name.rsplit('.', 1)[1]}.{attr[4:]}")


@pytest.mark.parametrize("runner", list(_runners()))
def test_plan_has_no_slow_path(spark, runner):
    df = runner(spark, source_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [word for word in FORBIDDEN if word in plan]
    assert not found, plan
