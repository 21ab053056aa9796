"""Read-only queries against a store. Each takes ``(spark, location)`` and returns a DataFrame."""
