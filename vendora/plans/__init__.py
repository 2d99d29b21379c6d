"""Jobs: read the input tables, run the operators, write and register layers.

Every public job here takes ``(spark, directory)`` where ``directory`` holds the
input tables as Parquet files; optional keyword arguments carry the other
parameters (dates, warehouse location).
"""
