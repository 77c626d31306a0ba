"""tessera: batch and streaming analytics jobs written on the Spark DataFrame, ML and
Structured Streaming APIs.

Layout:
  sources/    readers and writers (Parquet tables, CSV exports, text, message folders)
  functions/  column-level building blocks (strict number reading, hashing, tokenizing)
  operators/  DataFrame-to-DataFrame operators grouped by domain
  plans/      end-to-end jobs taking (spark, data_dir) and returning a DataFrame
  streaming/  Structured Streaming jobs and the keyed document store
"""

__version__ = "0.1.0"
