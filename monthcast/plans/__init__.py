"""Jobs composed from operators, sources and sinks.

Functions that take ``(spark, data_dir)`` run a job on the tables in a data directory and return its result. Jobs
that write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
