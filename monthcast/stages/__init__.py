"""Intermediate results of the daily job, each exposed as a function of ``(spark, data_dir)``.

Use these to trace an unexpected published value or check result to the step that caused it. They call the
same operators as the job, but stop at an intermediate step.
"""
