"""The command-line runner runs a job by name and writes its result."""

from __future__ import annotations

from snaplake.__main__ import _value, main
from snaplake.jobs import JOBS


def test_values_are_typed():
    assert _value("4") == 4 and _value("1,2,3") == [1, 2, 3] and _value("en") == "en"


def test_runs_a_job_and_writes_parquet(spark, data_dir, workspace):
    out = f"{workspace}/out"
    assert main(["weapons_by_release", f"{data_dir}/sf0.01", "--out", out,
                 "--param", "snapshot=3"]) == 0
    from snaplake.plans import weapons
    expected = weapons.weapons_by_release(spark, f"{data_dir}/sf0.01", snapshot=3)
    assert spark.read.parquet(out).count() == expected.count()
    assert "weapon_catalog" in JOBS
