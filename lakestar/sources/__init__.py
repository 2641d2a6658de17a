"""Readers for the raw inputs: Parquet tables, positional CSV lookups,
repair of hand-made lookup lines, and landing of sources in the lake."""
