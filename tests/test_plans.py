"""Physical plan checks: typed models stay on the JVM, filters reach the scan,
small lookups are broadcast."""

from __future__ import annotations

import contextlib
import io

import pytest

from snaplake.plans import damage_types, fields, history, quality, stat_types, weapons
from snaplake.session import prepare
from snaplake.sources.staged import DAMAGE_TYPE, load_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def formatted_plan(df) -> str:
    """The physical plan as ``explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


physical_plan = formatted_plan


@pytest.mark.parametrize("job", [
    weapons.weapon_catalog_all_snapshots, weapons.weapon_catalog_diff,
    weapons.dangling_item_refs, history.snapshot_churn, history.entity_history,
    quality.raw_violations, quality.component_snapshot_counts,
])
def test_models_have_no_python(spark, data_dir, job):
    plan = physical_plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_typed_rows_have_no_python(spark, data_dir):
    prepare(spark)
    raw = load_raw(spark, f"{data_dir}/sf0.001", [DAMAGE_TYPE], [1])
    for df in (damage_types.typed_rows(raw), stat_types.typed_rows(raw)):
        assert not any(node in physical_plan(df) for node in PYTHON_NODES)


def test_weapon_filters_reach_the_scan_and_lookups_broadcast(spark, data_dir):
    prepare(spark)
    df = weapons.catalog_from_raw(weapons.catalog_raw(spark, f"{data_dir}/sf0.001", [4]))
    plan = formatted_plan(df)
    assert "PushedFilters: [" in plan and "EqualTo(snapshot_id,4)" in plan
    assert "EqualTo(component,InventoryItemDefinition)" in plan
    assert "ReadSchema: struct<component:string,snapshot_id:bigint,id:bigint,json:string>" in plan
    assert plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("job", [fields.payload_path_profile, fields.payload_schema_drift])
def test_field_jobs_parse_each_payload_once(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
