"""meadow: batch and streaming analytics over tables, built on Spark SQL and MLlib.

The library covers text statistics, lookup enrichment, table exploration and
profiling, PageRank over link lists, CSV intake, and MLlib pipelines for
classification and clustering, plus streaming versions of the counting jobs.
Every operator is a plain function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
