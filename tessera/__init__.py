"""Spark-native text, clustering, trip-stream and record-table analytics.

The package is organised by role:

* ``tessera.functions``: column expressions (tokenizers, path fields, parsers).
* ``tessera.sources``: readers that turn files and tables into DataFrames.
* ``tessera.sinks``: writers for the plain-text layouts the jobs exchange.
* ``tessera.operators``: DataFrame-to-DataFrame building blocks.
* ``tessera.plans``: end-to-end batch jobs over a folder of Parquet tables.
* ``tessera.streaming``: Structured Streaming jobs over trip files.
"""

__version__ = "0.1.0"
