"""Data quality and revenue analytics for loyalty and purchase feeds, on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
building blocks), ``sources`` and ``sinks`` (reading inputs, writing zones),
``plans`` (queries and whole runs) and ``streaming`` (Structured Streaming
jobs).
"""
