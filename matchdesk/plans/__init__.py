"""Job entry points. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables accept ``target``, the output directory, which defaults to a new directory
under ``spark.checkpoint.dir``. Rerunning a job on the same target is always safe.
"""
