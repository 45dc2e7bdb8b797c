"""shopstream: session analytics and online purchase-model learning on Spark.

The package turns a web shop's raw event stream into windowed session
features, trains a logistic-regression purchase model one batch at a time,
keeps every model version in a table and scores sessions and prediction
requests, with the same DataFrame operators for tables and streams.

Layout:

* ``sources``   readers for the broker dump / Kafka topic, the ingest log, the
  model state-store log and the prediction log, plus the writers (sinks).
* ``functions`` Column-level helpers: JSON kind checks, the logistic function,
  query-string parsing, sample keys, epoch arithmetic.
* ``operators`` DataFrame -> DataFrame building blocks (decode, validate,
  session features, sampling, gradients, model state, as-of joins, scoring).
* ``plans``     the named jobs that read the tables of one folder and return
  the result DataFrame.
* ``live``      Structured Streaming versions of the jobs, with checkpoints.
"""

__all__ = ["session"]
