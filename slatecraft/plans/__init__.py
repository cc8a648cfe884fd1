"""Idempotent end-to-end jobs that take DataFrames and an output directory."""
