"""snaplake: keyed JSON catalog snapshots to typed tables, on Spark.

A game's content catalog is published as snapshots of keyed JSON files, one per
entity type ("component").  snaplake stages those files into entity lines,
validates them into raw tables, flattens the schemaless payloads into strictly
typed tables, enriches them with lookup joins, and keeps the typed tables
current with full rebuilds, guarded merges and create-or-merge refreshes.

Everything is expressed as DataFrame plans so that Catalyst and adaptive query
execution choose the physical strategy.

Packages:

* ``snaplake.functions`` - Column expressions over JSON payloads and names.
* ``snaplake.sources``   - input tables, staged lines, component files,
  manifests, staging CSV and the fetch ledger.
* ``snaplake.operators`` - field projection, lookup joins, merges, table
  publishing, validation, snapshot comparison and profiling.
* ``snaplake.plans``     - the typed tables and the catalog reports, each as a
  job taking ``(spark, base_dir)``.
* ``snaplake.streaming`` - Structured Streaming versions of the ingest and
  refresh jobs.
"""

__version__ = "0.1.0"
