"""Churn analytics for music-streaming activity logs, built on Spark.

The package turns a raw event log into per-user churn features, charts,
profiles and churn reports, measures listener similarity, clusters
listeners, and trains, tunes, evaluates and applies churn classifiers.
Every operator is a ``DataFrame -> DataFrame`` function that Spark plans
and runs in full on the cluster.

Layout:

* ``sources``   -- reading and writing logs, feature tables, models.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- table-level transformations and reports.
* ``models``    -- encoding, training, evaluation and scoring.
* ``streaming`` -- continuously maintained versions of the reports.
* ``plans``     -- runnable jobs that bind operators to stored tables.
"""

__version__ = "0.1.0"
