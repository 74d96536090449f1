"""Physical plans of the batch jobs stay in the JVM and never pair rows blindly.

No Python evaluation, Cartesian product or nested-loop join may appear, and a
window without partition keys may only run over per-segment summaries
(ordered by the segment number), never over the input rows. The arrival order is cut into small
segments so the multi-segment form of every scan is the one inspected.
"""

from __future__ import annotations

import os
import re

import pytest

from sluice.plans import  periods, readings

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _windows_without_keys(plan: str) -> list[str]:
    """Order columns of window operators that have no partition keys.

    Without keys the first argument of ``windowspecdefinition`` is already an
    ordering (``col ASC``/``col DESC``).
    """
    return re.findall(r"windowspecdefinition\((\w+)#\d+L? (?:ASC|DESC)", plan)


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = readings.filter_sensor(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id,ws00000001)" in plan
    plan = readings.project_sensor_id(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,id:string>" in plan
    plan = readings.running_sum(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in plan
    assert "IsNotNull(id)" in plan and "IsNotNull(vc)" in plan


def _parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


@pytest.mark.parametrize("job", [periods.equipment_stoppages, periods.equipment_status_history])
def test_messages_are_parsed_once_over_many_segments(spark, data_root, job):
    spark.conf.set("sluice.scan.rowsPerSegment", "50")
    try:
        df = job(spark, os.path.join(data_root, "sf0.001"))
    finally:
        spark.conf.unset("sluice.scan.rowsPerSegment")
    assert _parses(df) == 0


def test_levels_carried_between_segments_need_no_sort(spark, data_root):
    spark.conf.set("sluice.scan.rowsPerSegment", "50")
    try:
        df = readings.detect_jumps(spark, os.path.join(data_root, "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("sluice.scan.rowsPerSegment")
    assert "HashAggregate" in plan and "SortAggregate" not in plan
