"""Every job runs on empty input tables and returns no rows, but for a load of a missing manifest."""

from __future__ import annotations

import pytest

from snaplake.jobs import JOBS
from snaplake.sources.tables import SCHEMAS


def test_every_job_on_empty_tables(spark, workspace):
    base = f"{workspace}/empty"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    jobs = dict(JOBS)
    with pytest.raises(ValueError, match="manifest 5"):
        jobs.pop("incremental_load")(spark, base)
    counts = {name: job(spark, base).count() for name, job in jobs.items()}
    # The typed tables of a catalog exist even if nothing has landed.
    assert counts == {name: 3 if name == "catalog_refresh" else 0 for name in jobs}
