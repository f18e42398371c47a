"""Structured Streaming jobs: continuous raw ingest, file staging, damage type
refresh, ledger status and the late-line audit."""
