"""Each query with DuckDB SQL returns exactly what DuckDB computes from the
same tables, on the regular tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from conftest import duck_rows, spark_rows
from snaplake.plans import as_of, damage_types, history, lake, manifests, quality, stat_types, weapons
from snaplake.streaming import damage_type_stream, freshness_stream

CASES = [
    (weapons.weapon_catalog, weapons.WEAPON_CATALOG_SQL),
    (weapons.weapon_catalog_all_snapshots, weapons.WEAPON_CATALOG_ALL_SNAPSHOTS_SQL),
    (weapons.dangling_item_refs, weapons.DANGLING_ITEM_REFS_SQL),
    (weapons.weapon_release_timeline, weapons.WEAPON_RELEASE_TIMELINE_SQL),
    (weapons.weapon_stats, weapons.WEAPON_STATS_SQL),
    (weapons.weapons_by_release, weapons.WEAPONS_BY_RELEASE_SQL),
    (weapons.damage_type_weapon_counts, weapons.DAMAGE_TYPE_WEAPON_COUNTS_SQL),
    (weapons.item_release_versions, weapons.ITEM_RELEASE_VERSIONS_SQL),
    (damage_types.damage_type_build, damage_types.DAMAGE_TYPE_BUILD_SQL),
    (damage_types.damage_type_merge, damage_types.DAMAGE_TYPE_MERGE_SQL),
    (damage_types.damage_type_sync, damage_types.DAMAGE_TYPE_SYNC_SQL),
    (damage_types.damage_type_history, damage_types.DAMAGE_TYPE_HISTORY_SQL),
    (stat_types.stat_type_build, stat_types.STAT_TYPE_BUILD_SQL),
    (stat_types.stat_type_merge, stat_types.STAT_TYPE_MERGE_SQL),
    (stat_types.stat_type_sync, stat_types.STAT_TYPE_SYNC_SQL),
    (stat_types.stat_type_history, stat_types.STAT_TYPE_HISTORY_SQL),
    (quality.raw_violations, quality.RAW_VIOLATIONS_SQL),
    (quality.id_hash_mismatch, quality.ID_HASH_MISMATCH_SQL),
    (quality.stat_cast_check, quality.STAT_CAST_CHECK_SQL),
    (quality.component_snapshot_counts, quality.COMPONENT_SNAPSHOT_COUNTS_SQL),
    (quality.late_line_audit, quality.LATE_LINE_AUDIT_SQL),
    (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    (history.snapshot_churn, history.SNAPSHOT_CHURN_SQL),
    (history.approx_snapshot_overlap, history.APPROX_SNAPSHOT_OVERLAP_SQL),
    (manifests.manifest_components, manifests.MANIFEST_COMPONENTS_SQL),
    (manifests.manifest_url_changes, manifests.MANIFEST_URL_CHANGES_SQL),
    (manifests.incremental_ingest, manifests.INCREMENTAL_INGEST_SQL),
    (manifests.outdated_downloads, manifests.OUTDATED_DOWNLOADS_SQL),
    (as_of.weapon_catalog_as_of, as_of.WEAPON_CATALOG_AS_OF_SQL),
    (quality.staging_coverage, quality.STAGING_COVERAGE_SQL),
    (manifests.ledger_last_success, manifests.LEDGER_LAST_SUCCESS_SQL),
    (lake.raw_table_names, lake.RAW_TABLE_NAMES_SQL),
    (lake.file_integrity_report, lake.FILE_INTEGRITY_REPORT_SQL),
    (freshness_stream.stream_freshness_alerts, freshness_stream.STREAM_FRESHNESS_ALERTS_SQL),
    (damage_type_stream.stream_damage_type_sync, damage_type_stream.STREAM_DAMAGE_TYPE_SYNC_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    df = job(spark, base)
    assert spark_rows(df) == duck_rows(base, sql, df.columns)


def test_entity_latest_snapshots(spark, data_dir):
    base = f"{data_dir}/odd"
    df = history.entity_latest(spark, base).select("component", "id", "snapshot_id")
    assert spark_rows(df) == duck_rows(base, history.ENTITY_LATEST_SNAPSHOTS_SQL, df.columns)
