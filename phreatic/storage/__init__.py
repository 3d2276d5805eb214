"""Parquet folders on shared storage: scratch space, and tables with idempotent writes."""
