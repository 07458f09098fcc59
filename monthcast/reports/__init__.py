"""Reports that explain the forecast, evaluate it, and audit its source data.

Functions that take ``(spark, data_dir)`` build a report from the tables in a data directory.
"""
