"""Runnable jobs that connect operators to an input directory and, if they write data, an output directory.

A job is a function ``(spark, input_dir, ...)`` that returns its main result as a DataFrame. Jobs that
write tables, exports or reports also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Functions that take a ``Run`` are steps shared between jobs.
"""
