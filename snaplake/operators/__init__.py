"""Operators over DataFrames: field projection, lookup joins, merges, table
publishing, validation, snapshot comparison and payload profiling."""
