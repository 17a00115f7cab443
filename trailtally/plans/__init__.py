"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables save them under ``output_dir``, in a subdirectory named after the job, and return
the written data. If ``output_dir`` is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
