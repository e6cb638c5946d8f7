"""Spark-native cleaning, reporting and publishing of building-registry data.

Subpackages:

* ``functions``  column expressions that read dirty text fields;
* ``sources``    UTF-16 CSV decoding, stored tables and JDBC loads;
* ``operators``  DataFrame operators: cleaning, reports, duplicates,
  change-feed merges, quality checks, clustering and models;
* ``plans``      whole jobs, such as the daily full refresh, and the
  named jobs that run them over a folder of registry tables;
* ``streaming``  Structured Streaming ingest and running counts.
"""

__version__ = "0.1.0"
