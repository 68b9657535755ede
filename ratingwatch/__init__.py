"""ratingwatch: Spark jobs that watch the data behind a rating recommender.

The library prepares and validates user-item ratings, splits them by time,
ingests weekly batches from files or streams, detects rating drift
(two-sample Kolmogorov-Smirnov, mean and spread), measures model error
(MAE, RMSE), decides when to retrain, builds item features, trains and
scores a collaborative-filtering model, and reports on all of it.

Layout:

* ``operators``: pure DataFrame -> DataFrame transforms.
* ``functions``: reusable column expressions.
* ``sources``: table store, files, CSV and JDBC connectors.
* ``plans``: jobs that read tables from a folder, run operators, and
  write results back; every job has a ``(spark, data_dir)`` entry point.
* ``streaming``: the incremental forms of ingestion, drift and scoring.
"""

__version__ = "0.1.0"
