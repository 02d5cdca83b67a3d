"""Job entry points.

A *query* takes a SparkSession and the directory of input tables, and returns a DataFrame. Any
output is written under ``output_dir``, which defaults to a new directory inside the checkpoint
directory. The ``run_`` functions run the same jobs on DataFrames from any source.
"""
