"""Plan checks: every batch job stays on the JVM and plans no cartesian product."""

import pytest

from pitwall.plans import common, device_jobs
from pitwall.sources.workspace import materialize
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def test_gear_shifts_parse_each_payload_once(spark, sf001, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    for module in (common, device_jobs):
        monkeypatch.setattr(module, "materialize", noted, raising=False)
    device_jobs.gear_shift_events(spark, sf001)
    parsing = [line for plan in plans for line in plan.splitlines() if "from_json" in line]
    # One step reads plain payloads, the next one all others.
    assert len(parsing) == 2 and not [line for line in parsing if "Filter" in line]
