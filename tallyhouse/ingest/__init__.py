"""Ingestion of CSV extracts into the bronze layer: routing, validation, and loading each file at most once."""
