"""Predefined queries: each takes a SparkSession and a folder of tables and returns a DataFrame.

Streaming queries process all available data in the folder and return the final output.
Intermediate files go to a new directory under `spark.checkpoint.dir`. To run a job continuously,
or to choose its source and sink, call its `start_*` function in `needledrop.streaming`.
"""
