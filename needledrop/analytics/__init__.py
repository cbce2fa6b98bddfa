"""Batch reports on the catalog, the event archives and the topics."""
