"""tessera: labelled feature tables, linear classifiers and link graphs on Spark.

The library turns raw exports of a web portal (profile records, reading logs,
page-link lines, LIBSVM text and a registry of saved linear models) into
DataFrames, and runs the portal's analyses on them as Spark jobs:

* ``tessera.sources``   parse raw tables into typed rows, with quarantines
* ``tessera.functions`` column expressions shared by the operators
* ``tessera.operators`` statistics, splits, training, scoring, metrics, graphs
* ``tessera.plans``     named jobs of ``(spark, data_dir)`` over the raw tables
* ``tessera.streaming`` the same jobs fed by Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
