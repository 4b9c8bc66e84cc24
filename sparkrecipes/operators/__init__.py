"""DataFrame-in, DataFrame-out operators.

Every operator takes column names as arguments, returns a lazy DataFrame,
uses built-in Spark expressions (so Catalyst prunes columns, pushes filters
and plans partial aggregation), and never collects data to the driver.
"""
