"""Continuous and incremental ingestion of weekly files."""
