"""Schemaless profiling of document contents, used to keep schemas and mappings up to date."""
