"""rankforge: prepare, score and blend wide tabular data with a binary label on Spark.

The package is organised by role:

* ``functions``  column expressions shared by every job (missing markers, seeded hashes).
* ``sources``    readers and writers: parquet tables, typed scans, CSV submissions, manifests.
* ``operators``  DataFrame-to-DataFrame building blocks: profiling, cleaning, encoding,
  sampling, exact ROC AUC, models, tuning and ensembling.
* ``plans``      end-to-end jobs that read the input tables from a folder and return a result.
* ``streaming``  Structured Streaming versions of the jobs that follow arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
