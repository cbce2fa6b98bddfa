"""Data sources: Parquet tables, topics and relational databases."""
