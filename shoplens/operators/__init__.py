"""DataFrame operators. Each takes DataFrames and returns a lazy DataFrame built from Spark's
built-in expressions; none collects rows to the driver."""
