"""Data sinks: result tables with atomic writes."""
