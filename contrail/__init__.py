"""contrail: airline on-time analytics and data conversion jobs on Spark.

The package is organised by role:

* ``functions`` - column expressions (lenient casts, padding, keys, text lines).
* ``sources``   - readers and writers (raw flight lines, XML, Avro, SequenceFile,
  zip archives, keyed stores, catalog tables, downloads).
* ``operators`` - DataFrame-to-DataFrame transformations (projections, joins,
  aggregates, windows, ordering, graph search, linear algebra, classifiers).
* ``plans``     - runnable jobs: each takes ``(spark, data_dir)`` and returns the
  job's result as a DataFrame, reading the tables stored under ``data_dir``.
* ``streaming`` - Structured Streaming and incremental (per-delivery) jobs.
"""

__version__ = "0.1.0"
