"""Every job by name, for the command line."""

from __future__ import annotations

from snaplake.plans import (
    as_of, catalog, damage_types, fields, history, lake, manifests, patches, quality, references, search,
    stat_types, typed, weapons,
)
from snaplake.streaming import (
    damage_type_stream, file_stream, freshness_stream, late_line_stream, ledger_stream, line_stream,
)

JOBS = {
    "weapon_catalog": weapons.weapon_catalog,
    "weapon_catalog_all_snapshots": weapons.weapon_catalog_all_snapshots,
    "weapon_catalog_landed": weapons.weapon_catalog_landed,
    "weapon_catalog_diff": weapons.weapon_catalog_diff,
    "weapon_release_timeline": weapons.weapon_release_timeline,
    "weapon_stats": weapons.weapon_stats,
    "dangling_item_refs": weapons.dangling_item_refs,
    "weapons_by_release": weapons.weapons_by_release,
    "damage_type_weapon_counts": weapons.damage_type_weapon_counts,
    "item_release_versions": weapons.item_release_versions,
    "weapon_catalog_as_of": as_of.weapon_catalog_as_of,
    "weapon_dependencies": references.weapon_dependencies,
    "weapon_documents": references.weapon_documents,
    "component_load_order": references.component_load_order,
    "damage_type_build": damage_types.damage_type_build,
    "damage_type_merge": damage_types.damage_type_merge,
    "damage_type_sync": damage_types.damage_type_sync,
    "damage_type_merge_landed": damage_types.damage_type_merge_landed,
    "damage_type_history": damage_types.damage_type_history,
    "stat_type_build": stat_types.stat_type_build,
    "stat_type_merge": stat_types.stat_type_merge,
    "stat_type_sync": stat_types.stat_type_sync,
    "stat_type_merge_landed": stat_types.stat_type_merge_landed,
    "stat_type_history": stat_types.stat_type_history,
    "raw_violations": quality.raw_violations,
    "id_hash_mismatch": quality.id_hash_mismatch,
    "stat_cast_check": quality.stat_cast_check,
    "component_snapshot_counts": quality.component_snapshot_counts,
    "late_line_audit": quality.late_line_audit,
    "staging_coverage": quality.staging_coverage,
    "snapshot_diff": history.snapshot_diff,
    "snapshot_patch": patches.snapshot_patch,
    "snapshot_churn": history.snapshot_churn,
    "entity_latest": history.entity_latest,
    "entity_history": history.entity_history,
    "approx_distinct_entities": history.approx_distinct_entities,
    "approx_payload_size_quantiles": history.approx_payload_size_quantiles,
    "approx_snapshot_overlap": history.approx_snapshot_overlap,
    "manifest_components": manifests.manifest_components,
    "manifest_url_changes": manifests.manifest_url_changes,
    "ledger_last_success": manifests.ledger_last_success,
    "outdated_downloads": manifests.outdated_downloads,
    "redundant_downloads": manifests.redundant_downloads,
    "incremental_ingest": manifests.incremental_ingest,
    "incremental_load": manifests.incremental_load,
    "raw_table_names": lake.raw_table_names,
    "json_normalize": lake.json_normalize,
    "payload_path_profile": fields.payload_path_profile,
    "catalog_search": search.catalog_search,
    "hash_reference_map": fields.hash_reference_map,
    "payload_schema_drift": fields.payload_schema_drift,
    "file_integrity_report": lake.file_integrity_report,
    "stage_component_files": lake.stage_component_files,
    "staging_csv_roundtrip": lake.staging_csv_roundtrip,
    "load_raw_lake": lake.load_raw_lake,
    "catalog_refresh": catalog.catalog_refresh,
    "typed_lake": typed.typed_lake,
    "raw_lake_diff": lake.raw_lake_diff,
    "raw_lake_load_report": lake.raw_lake_load_report,
    "stream_raw_ingest": line_stream.stream_raw_ingest,
    "stream_stage_files": file_stream.stream_stage_files,
    "stream_damage_type_sync": damage_type_stream.stream_damage_type_sync,
    "stream_freshness_alerts": freshness_stream.stream_freshness_alerts,
    "stream_ledger_status": ledger_stream.stream_ledger_status,
    "stream_late_line_audit": late_line_stream.stream_late_line_audit,
}
