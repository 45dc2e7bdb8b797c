"""Named jobs. Each takes ``(spark, folder)`` -- the folder holding the
shop's Parquet logs -- and returns the result DataFrame."""
