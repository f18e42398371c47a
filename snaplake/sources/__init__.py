"""Inputs: Parquet tables, staged entity lines, landed component files,
manifests, staging CSV files and the fetch ledger."""
