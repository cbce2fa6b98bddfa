"""Execution utilities: shared scratch storage, lineage truncation and parallelism."""
