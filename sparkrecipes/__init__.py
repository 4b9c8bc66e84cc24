"""Composable PySpark DataFrame operators for everyday large-scale data work.

Sub-packages:

* ``functions`` -- Column expressions shared by the operators (tokenisers,
  time buckets, vector arithmetic, Bloom filter bits).
* ``operators`` -- DataFrame-in, DataFrame-out operators: counts, statistics,
  top-k, joins, sessions, set operations, text indexes, PageRank, vectors,
  cleaning of messy and nested records.
* ``sources`` -- readers and writers: named tables, text lines, validated
  file ingest.
* ``plans`` -- ready-made jobs over the music-service tables; each takes a
  SparkSession and a folder of tables and returns a lazy DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
