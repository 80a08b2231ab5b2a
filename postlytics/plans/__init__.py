"""Batch jobs that take a Spark session and an input directory, compose operators and return the result.

Jobs that write tables also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
