"""Named jobs: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Stream jobs run a real Structured Streaming query into a sink with its own
checkpoint under the session's shared folder, drain the available input,
and return the written result read back under its schema.
"""
