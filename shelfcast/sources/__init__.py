"""Declared schemas, table readers and writers, and ingestion jobs."""
