"""Structured Streaming jobs that keep day-partitioned tables current with ``foreachBatch`` upserts."""
