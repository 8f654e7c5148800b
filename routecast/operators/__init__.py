"""DataFrame operators missing from Spark, such as nearest joins, resampling and connected components."""
