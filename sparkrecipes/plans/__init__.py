"""Ready-made jobs over the music-service tables.

Every job is a function `(spark, folder) -> DataFrame` that reads the tables
it needs from `folder` (see `sparkrecipes.sources.tables`) and returns a
lazy result. Where a job's result can be stated in SQL, the module holds that
statement as a constant named after what it computes; the tests run it in
DuckDB over the same parquet files and compare.
"""
